"""Benchmark decontamination by template canonicalisation.

Numbers, names and units in a text become typed placeholders, so a question
keeps its template when its values change.  A document holds a leaked item if
it has most of the item's five-word template windows and the values in the
placeholders map consistently, as they do when a question was copied or only
re-parameterised.  As capitals tell which words are names, both texts are also
compared in lower case, where names stay words: that finds copies in another
letter case.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripstream.llm.common import stored, words
from tripstream.operators.joins import bounded_broadcast

WINDOW = 5
LEAST_COVERED = 0.8
# Values of the item or of the document, whichever are fewer, over distinct pairs of the two: 1 if each value has one
# counterpart on the other side.
LEAST_CONSISTENT = 0.8

PUNCTUATION = ".,;:!?\"'()[]{}*$%&#|~`_=+/\\-–—…«»“”„‘’¿¡"
# Units of measure and currencies, recognised after a number.
UNITS = (
    "mm", "cm", "m", "km", "in", "ft", "yd", "mi", "inches", "feet", "miles", "meters", "metres", "kilometers",
    "mg", "g", "kg", "lb", "oz", "pounds", "grams", "kilograms", "ml", "l", "liters", "litres", "gallons",
    "s", "ms", "min", "h", "seconds", "minutes", "hours", "days", "weeks", "months", "years",
    "usd", "eur", "gbp", "dollars", "cents", "euros", "percent",
)


def _plain_words(text: Column) -> Column:
    return words(F.lower(F.translate(text, PUNCTUATION, "")))


def template_words(text: Column) -> Column:
    """Lower-case words with ``<number>``, ``<unit>`` and ``<name>`` in place of values.

    A name is a capitalised word that neither opens the text nor follows a
    line break or the end of a sentence.  Words keep their positions.
    """
    numbers = F.regexp_replace(F.coalesce(text, F.lit("")), r"[0-9]+(?:[.,:/][0-9]+)*", "<number>")
    units = F.regexp_replace(numbers, rf"<number>([ -]?)(?:{'|'.join(UNITS)})(?!\p{{L}})", "<number>$1<unit>")
    return _plain_words(F.regexp_replace(units, r"\p{Lu}(?<=[^\s.!?:] .)\p{L}+", "<name>"))


def _windows(template: str) -> Column:
    """A hash per window of template words; none for shorter texts."""
    starts = F.when(F.size(template) >= WINDOW, F.sequence(F.lit(0), F.size(template) - WINDOW))
    return F.transform(
        F.coalesce(starts, F.array().cast("array<int>")), lambda i: F.xxhash64(*[F.get(template, i + k) for k in range(WINDOW)])
    )


def _rarest_windows(items: DataFrame) -> DataFrame:
    """Per item, so many of its windows, rare ones first, that no leak can miss them all."""
    each = items.select("item", F.explode(F.array_distinct("item_windows")).alias("window"))
    rarity = each.groupBy("window").agg(F.count("*").alias("items"))
    ranked = each.join(rarity, "window").groupBy("item").agg(F.sort_array(F.collect_list(F.struct("items", "window"))).alias("ranked"))
    needed = F.floor(F.size("ranked") * (1 - LEAST_COVERED) + 1e-9).cast("int") + 1
    return ranked.select("item", F.explode(F.slice("ranked", 1, needed)).alias("w")).select("item", "w.window")


def find_leaks(docs: DataFrame, items: DataFrame, doc_key: Column) -> DataFrame:
    """One row per document and leaked item: ``key``, ``item_id``, ``covered`` and ``consistent``.

    ``docs`` has ``text``, ``items`` has ``item_id`` and ``text``, and
    ``doc_key`` names a document.  Repeated rows give one result.  Null or
    empty texts, and items of fewer than five words, never match.
    """
    both = items.select("item_id", "text", F.explode(F.array(F.lit(True), F.lit(False))).alias("cased"))
    as_read = F.when(F.col("cased"), F.col("text")).otherwise(F.lower("text"))
    templates = both.select(
        F.xxhash64("item_id", "text", "cased").alias("item"), "item_id", "cased",
        template_words(as_read).alias("item_template"), _plain_words(F.coalesce("text", F.lit(""))).alias("item_values"),
    ).withColumn("item_windows", _windows("item_template")).where(F.size("item_windows") > 0).dropDuplicates(["item"])
    templates = stored(templates, "benchmark-templates")
    index = bounded_broadcast(stored(_rarest_windows(templates), "benchmark-windows"))

    texts = docs.select(doc_key.alias("key"), "text")
    read = texts.select("key", template_words(F.col("text")).alias("template"), template_words(F.lower("text")).alias("lower_template"))
    windows = read.select("key", F.explode(F.array_union(_windows("template"), _windows("lower_template"))).alias("window"))
    found = stored(windows.join(index, "window").select("key", "item").distinct(), "benchmark-candidates")

    near = texts.join(bounded_broadcast(found), "key").join(bounded_broadcast(templates), "item")
    compared = near.select(
        "key", "item_id", "item_template", "item_values", "item_windows",
        template_words(as_read).alias("template"), _plain_words(F.coalesce("text", F.lit(""))).alias("values"),
    ).withColumn("windows", _windows("template"))
    # Written first, as the comparison looks into these arrays once per window.
    compared = stored(compared, "benchmark-compared")
    shared = F.size(F.array_intersect("item_windows", "windows"))
    covered = compared.withColumn("covered", shared / F.size(F.array_distinct("item_windows"))).where(F.col("covered") >= LEAST_COVERED)

    # The place of an item's word in the document is where its window starts there.
    slots = F.filter(F.transform("item_windows", lambda w, i: F.when(
        F.get("item_template", i).startswith("<"),
        F.struct(F.get("item_values", i).alias("item"), F.get("values", (F.array_position("windows", w) - 1).cast("int")).alias("doc")),
    )), lambda s: s["doc"].isNotNull())
    known = F.least(*[F.size(F.array_distinct(slots.getField(side))) for side in ("item", "doc")])
    judged = covered.withColumn("consistent", F.coalesce(known / F.nullif(F.size(F.array_distinct(slots)), F.lit(0)), F.lit(1.0)))
    leaks = judged.where(F.col("consistent") >= LEAST_CONSISTENT)
    # An item can be found both as written and in lower case; the better match counts.
    best = leaks.groupBy("key", "item_id").agg(F.max(F.struct("covered", "consistent")).alias("best"))
    return best.select("key", "item_id", "best.covered", "best.consistent")


def drop_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, unchanged."""
    own = F.xxhash64("doc_id", "text")
    leaked = bounded_broadcast(stored(find_leaks(docs, items, own).select("key").distinct(), "benchmark-leaks"))
    return docs.select(F.struct("*").alias("doc"), own.alias("key")).join(leaked, "key", "left_anti").select("doc.*")

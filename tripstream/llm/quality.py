"""Quality rules: fixed limits, then robust multivariate outliers per language and source.

Each text becomes a short vector of transformed statistics.  Per group, the
centre and scatter are those of the most concentrated half of its documents
(minimum covariance determinant, reached by concentration steps), so junk
can't hide by pulling the average towards itself.  A document too far from
its group's centre in Mahalanobis distance is rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripstream.llm.common import SPACE_RUN, stored, words
from tripstream.operators.joins import bounded_broadcast

SYMBOLS = "#*$%&|<>"
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50

STATISTICS = ("word_length", "symbols", "repeated_lines", "repeated_words")
# The smallest spread taken for real in each statistic, so uniform groups don't reject harmless variation.
LEAST_SPREAD = (0.05, 0.05, 0.05, 0.1)
# Documents at which a source's own estimate and its language's weigh the same.
PRIOR_DOCUMENTS = 100
# Squared Mahalanobis distance: beyond five standard deviations a text is junk. Among clean texts of the least spread, symbols or
# repeated lines for 6 % of the words, a quarter of the words repeated, or words longer by 28 % reach it, each alone.
MOST_DISTANCE = 25.0


def with_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Every row with ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``.

    Null, empty and blank texts count as having no words.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda line: F.btrim(line, F.lit(" \t\x0b\x0c\r")) != "")
    counted = docs.select(
        "*",
        words(F.col(text)).alias("word_list"),
        F.length(F.regexp_replace(whole, SPACE_RUN, "")).cast("long").alias("word_chars"),
        (F.length(whole) - F.length(F.translate(whole, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        lines.alias("line_list"),
    ).select(
        "*",
        F.size("word_list").cast("long").alias("n_words"),
        (F.size("line_list") - F.size(F.array_distinct("line_list"))).cast("long").alias("n_dup_lines"),
    )
    return _with_repeated_words(counted.drop("line_list")).drop("word_list")


def _with_repeated_words(df: DataFrame) -> DataFrame:
    """``n_repeat_words``: words inside three-word windows that occur more than once in the text.

    Window hashes carry their position in the low bits, so sorting plain
    numbers brings equal windows together; neighbours are compared word by
    word before they count.
    """
    wide = F.expr("shiftleft(1L, length(bin(size(word_list))))")
    starts = F.when(F.size("word_list") > 2, F.sequence(F.lit(0), F.size("word_list") - 3)).otherwise(F.array().cast("array<int>"))
    word = lambda i: F.get("word_list", i)
    hashed = df.withColumn("wide", wide).withColumn("windows", F.transform(
        starts, lambda i: F.xxhash64(word(i), word(i + 1), word(i + 2)).bitwiseAND(-F.col("wide")).bitwiseOR(i.cast("long"))
    ))
    place = lambda x: x.bitwiseAND(F.col("wide") - 1).cast("int")

    def same(x: Column, y: Column) -> Column:
        near = x.bitwiseAND(-F.col("wide")) == y.bitwiseAND(-F.col("wide"))
        return F.coalesce(near & F.forall(F.array(*map(F.lit, range(3))), lambda k: word(place(x) + k) == word(place(y) + k)), F.lit(False))

    ordered = hashed.withColumn("windows", F.sort_array("windows"))
    repeated = F.filter("windows", lambda x, i: same(x, F.get("windows", i - 1)) | same(x, F.get("windows", i + 1)))
    covered = F.flatten(F.transform(repeated, lambda x: F.array(place(x), place(x) + 1, place(x) + 2)))
    return ordered.withColumn("n_repeat_words", F.size(F.array_distinct(covered)).cast("long")).drop("windows", "wide")


def base_failed() -> Column:
    return (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))


def _vector() -> list[Column]:
    """Transformed statistics, each about the same for clean prose of any length."""
    n = F.col("n_words") + 10.0
    return [
        F.log((F.col("word_chars") + 50.0) / n),
        F.sqrt(F.col("n_symbols") / n),
        F.sqrt(F.col("n_dup_lines") / n),
        F.sqrt(F.col("n_repeat_words") / n),
    ]


def _moments(rows: DataFrame, group: list[str]) -> DataFrame:
    p = len(STATISTICS)
    return rows.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n"),
        *[F.avg(f"x{i}").alias(f"m{i}") for i in range(p)],
        *[F.covar_pop(f"x{i}", f"x{j}").alias(f"c{i}{j}") for i in range(p) for j in range(i + 1)],
    )


def _with_distance(rows: DataFrame, model: DataFrame, group: list[str]) -> DataFrame:
    """Rows with their squared Mahalanobis ``distance`` by the model of their group.

    The covariance is factored into a triangle and the deviation solved
    against it, column by column.
    """
    p = len(STATISTICS)
    for i in range(p):
        for j in range(i + 1):
            rest = F.col(f"c{i}{j}") - sum((F.col(f"l{i}{k}") * F.col(f"l{j}{k}") for k in range(j)), F.lit(0.0))
            cell = F.sqrt(F.greatest(rest, F.lit(LEAST_SPREAD[i] ** 2))) if i == j else rest / F.col(f"l{j}{j}")
            model = model.withColumn(f"l{i}{j}", cell)
    model = stored(model.select(*[F.col(g).alias(f"of_{g}") for g in group], *[c for c in model.columns if c[0] in "ml" and c[1:].isdigit()]), "quality-model")
    same = [rows[g].eqNullSafe(model[f"of_{g}"]) for g in group]
    solved = rows.join(bounded_broadcast(model), same)
    for i in range(p):
        known = sum((F.col(f"l{i}{k}") * F.col(f"y{k}") for k in range(i)), F.lit(0.0))
        solved = solved.withColumn(f"y{i}", (F.col(f"x{i}") - F.col(f"m{i}") - known) / F.col(f"l{i}{i}"))
    return solved.select(*rows.columns, sum((F.col(f"y{i}") ** 2 for i in range(p)), F.lit(0.0)).alias("distance"))


def _concentrated(rows: DataFrame, group: list[str], steps: int) -> DataFrame:
    """Centre and scatter of the most concentrated half of each group."""
    p = len(STATISTICS)
    half = lambda c: F.percentile_approx(c, 0.5, 10_000)
    medians = rows.groupBy(*group).agg(F.count(F.lit(1)).alias("n"), *[half(f"x{i}").alias(f"m{i}") for i in range(p)], *[
        (half(F.col(f"x{i}") * 1.0) - F.percentile_approx(f"x{i}", 0.25, 10_000)).alias(f"q{i}") for i in range(p)
    ])
    model = medians.select(*group, "n", *[f"m{i}" for i in range(p)], *[
        ((F.col(f"q{i}") / 0.6745) ** 2 if i == j else F.lit(0.0)).alias(f"c{i}{j}") for i in range(p) for j in range(i + 1)
    ])
    for _ in range(steps):
        near = _with_distance(rows, model, group)
        cut = bounded_broadcast(stored(near.groupBy(*[F.col(g).alias(f"of_{g}") for g in group]).agg(half("distance").alias("cut")), "quality-cut"))
        model = _moments(near.join(cut, [near[g].eqNullSafe(cut[f"of_{g}"]) for g in group]).where("distance <= cut"), group)
    return model


def _group_models(rows: DataFrame, steps: int) -> DataFrame:
    """Per language and source: its own estimate blended with its language's by number of documents."""
    own = _concentrated(rows, ["lang", "source"], steps)
    wide = _concentrated(rows, ["lang"], steps)
    wide = wide.select(*[F.col(c).alias(f"w_{c}") for c in wide.columns])
    share = F.col("n") / (F.col("n") + F.lit(float(PRIOR_DOCUMENTS)))
    names = [c for c in own.columns if c not in ("lang", "source", "n")]
    return own.join(wide, own["lang"].eqNullSafe(wide["w_lang"])).select(
        "lang", "source", *[(F.col(c) * share + F.col(f"w_{c}") * (1 - share)).alias(c) for c in names]
    )


def judge_quality(docs: DataFrame, carry: list[str] | None = None, steps: int = 3) -> DataFrame:
    """Every row, with the columns in ``carry`` (default: all) and with its text statistics, ``base_failed``, ``distance`` and ``kept``.

    ``docs`` needs ``text``, ``lang`` and ``source``; null languages and
    sources are groups of their own.  Documents that fail the fixed limits are
    rejected and take no part in the estimates; their distance is null.
    Input columns with the names of the new ones are replaced.
    """
    new = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "distance", "kept")
    kept = [c for c in carry or docs.columns if c not in new]
    rows = with_statistics(docs.select(F.struct(*kept).alias("row"), "text", "lang", "source")).drop("text")
    rows = stored(rows.withColumn("base_failed", base_failed()).select("*", *[x.alias(f"x{i}") for i, x in enumerate(_vector())]), "quality")
    judged = ["lang", "source", *[f"x{i}" for i in range(len(STATISTICS))]]
    model = _group_models(rows.where("not base_failed").select(*judged), steps)
    passed = _with_distance(rows.where("not base_failed"), model, ["lang", "source"])
    failed = rows.where("base_failed").withColumn("distance", F.lit(None).cast("double"))
    return passed.unionByName(failed).select(
        "row.*", *new[:-2], "distance", (~F.col("base_failed") & (F.col("distance") <= MOST_DISTANCE)).alias("kept")
    )

"""Encoding of position messages to JSON and decoding of raw topic records.

Decoding is expressed with Spark's JSON reader so it runs in whole-stage
code generation on executors, for batch and streaming input alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.schemas import EVENT_FIELDS
from .timefn import MAX_EPOCH_MILLIS

_CORRUPT = "_corrupt_record"
_OPTS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _CORRUPT, "allowNonNumericNumbers": "true"}
_FIELDS = [name for name, _ in EVENT_FIELDS]
_ALL_DOUBLE = ", ".join(f"`{n}` DOUBLE" for n in _FIELDS) + f", `{_CORRUPT}` STRING"
_INTEGRAL = {"vendor_id", "day_of_week"}

# Reasons a record cannot be served, in the order they are checked.
REASONS = ["empty", "not_utf8", "not_json", "no_timestamp", "bad_timestamp"]


def encode_event(cols: list[Column] | None = None) -> Column:
    """One UTF-8 JSON object per row with all eight message fields, nulls explicit."""
    cols = cols or [F.col(n) for n in _FIELDS]
    text = F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})
    # Spark quotes these numbers; all fields are numeric, so no text can hold them.
    return F.regexp_replace(text, r'"(NaN|-?Infinity)"', "$1")


def _one_field(text: Column, name: str) -> Column:
    """Parse a single field as a JSON number; NULL if missing, null or not a number."""
    parsed = F.from_json(text, f"`{name}` DOUBLE, `{_CORRUPT}` STRING", _OPTS)
    return F.when(parsed[_CORRUPT].isNull(), _number(text, name, parsed[name]))


def _number(text: Column, name: str, parsed: Column) -> Column:
    """``parsed`` unless it came from a quoted ``"NaN"`` or ``"Infinity"``, which is a string and no number.

    Read as text, a number that isn't finite keeps its quotes and a string doesn't.
    """
    as_text = F.from_json(text, f"`{name}` STRING", {"allowNonNumericNumbers": "true"})[name]
    return F.when(F.abs(parsed) < float("inf"), parsed).when(parsed.isNotNull() & as_text.startswith('"'), parsed)


def is_json_object(text: Column) -> Column:
    """Whether a text is exactly one JSON object.

    Spark's reader stops after the first value and tolerates what follows, so
    the text is read as the first of two list elements; anything that breaks
    out of its place leaves the second one unreadable.  The reader also takes
    numbers such as ``+1``, ``+Infinity`` and ``-INF``, which JSON writers don't use.
    """
    return _is_whole(text, _listed(text))


def _listed(text: Column) -> Column:
    return F.from_json(
        F.concat(F.lit("["), text, F.lit(',{"__end":true}]')), "array<struct<__end:boolean>>",
        {"allowSingleQuotes": "false", "allowNonNumericNumbers": "true"},
    )


def _is_whole(text: Column, listed: Column) -> Column:
    unquoted = F.regexp_replace(text, r'(?s)"[^"\\]*+(?:\\.[^"\\]*+)*+"', '""')
    foreign = (text.contains("INF") | text.contains("+")) & unquoted.rlike(r"(?<![eE])\+|INF")
    whole = (F.size(listed) == 2) & F.get(listed, 1)["__end"] & text.rlike(r"^\s*\{") & ~foreign
    return F.coalesce(whole, F.lit(False))


def decode_frame(df: DataFrame, value: str = "value", fields: list[str] | None = None) -> DataFrame:
    """Add ``reason``, ``ok`` and the typed message fields for the binary column ``value``.

    reason is the first of: 'empty' (NULL or zero bytes), 'not_utf8',
    'not_json' (not a JSON object; NaN and Infinity are number tokens),
    'no_timestamp' (missing, null or not a JSON number), 'bad_timestamp'
    (not finite or its floor outside 0..253402300799999); NULL when usable.
    Fields are NULL unless the record is usable.

    The work is staged in separate projections so each JSON parse runs once
    per record: most records parse in one pass, and only those with a
    non-numeric field or a structural problem are re-read field by field.
    """
    wanted = fields if fields is not None else _FIELDS
    v = F.col(value)
    empty = v.isNull() | (F.octet_length(v) == 0)
    staged = df.withColumn("_dec_empty", empty).withColumn("_dec_utf8", F.is_valid_utf8(v))
    staged = staged.withColumn("_dec_text", F.when(~F.col("_dec_empty") & F.col("_dec_utf8"), v.cast("string")))
    text = F.col("_dec_text")
    parsed = staged.withColumn("_dec_parsed", F.from_json(text, _ALL_DOUBLE, _OPTS)).withColumn("_dec_listed", _listed(text))
    # One row each. Spark moves filters on what follows, such as ``ok``, down to here but not further, where they would repeat every parse.
    once = F.struct(F.col("_dec_parsed").alias("_dec_full"), _is_whole(text, F.col("_dec_listed")).alias("_dec_obj"))
    staged = parsed.select("*", F.inline(F.array(once)))
    full = F.col("_dec_full")
    staged = staged.withColumn("_dec_clean", full.isNotNull() & full[_CORRUPT].isNull())
    clean = F.col("_dec_clean")
    obj = F.col("_dec_obj")
    staged = staged.select(
        "*", *[F.when(obj & clean, _number(text, n, full[n])).otherwise(F.when(obj, _one_field(text, n))).alias(f"_dec_{n}") for n in _FIELDS]
    )
    ts = F.col("_dec_timestamp")
    reason = (
        F.when(F.col("_dec_empty"), "empty")
        .when(~F.col("_dec_utf8"), "not_utf8")
        .when(~obj, "not_json")
        .when(ts.isNull(), "no_timestamp")
        .when(~((ts >= F.lit(0.0)) & (ts < F.lit(float(MAX_EPOCH_MILLIS + 1)))), "bad_timestamp")
    )
    staged = staged.withColumn("reason", reason).withColumn("ok", F.col("reason").isNull())
    ok = F.col("ok")
    outputs = []
    for n in wanted:
        raw = F.col(f"_dec_{n}")
        if n == "timestamp":
            typed = F.floor(raw).cast("long")
        elif n in _INTEGRAL:
            integral = (
                raw.isNotNull()
                & ~F.isnan(raw)
                & (F.floor(raw) == raw)
                & (raw >= F.lit(-2147483648.0))
                & (raw <= F.lit(2147483647.0))
            )
            typed = F.when(integral, raw).cast("int")
        else:
            typed = raw
        outputs.append(F.when(ok, typed).alias(n))
    helper = [c for c in staged.columns if c.startswith("_dec_")]
    return staged.select("*", *outputs).drop(*helper)

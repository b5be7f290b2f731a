"""Landed CSV lines -> typed readings, with a reason for every rejected line.

Line rules: split at every comma without quoting and drop trailing empty fields.
A line is accepted when it then has at least five fields and fields 2 to 5, ignoring
surrounding spaces, tabs and carriage returns, are an integer in 64-bit range
(``ts_ms``), two finite decimal numbers (voltage, current) and an integer from -32768
to 32767 (``charge_status``).  Further fields are ignored; ``vin`` is field 1 as
written.  A rejected line gets the first failing check as its reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltaic import schema as S
from voltaic.functions.numbers import (
    INT16_MAX,
    INT16_MIN,
    is_finite,
    parse_finite_double,
    parse_long,
    parse_short,
)
from voltaic.functions.text import split_fields

_BLANKS = "[ \\t\\r]*"
_INT = "[+-]?[0-9]+"
_DEC = "[+-]?(?:[0-9]+(?:[.][0-9]*)?|[.][0-9]+)(?:[eE][+-]?[0-9]+)?"
# A well-formed line: vin, integer, decimal, decimal, integer, then any further fields.
# A line matches exactly when its split fields pass the syntax checks of the rules.
WELL_FORMED = (
    f"(?s)^([^,]*),{_BLANKS}({_INT}){_BLANKS},{_BLANKS}({_DEC}){_BLANKS},"
    f"{_BLANKS}({_DEC}){_BLANKS},{_BLANKS}({_INT}){_BLANKS}(?:,.*)?\\z"
)
# One regular-expression pass rewrites a well-formed line to its four numbers and the
# vin, separated by NUL and led by SOH; other lines come back unchanged.
_MARK, _SEP = "\u0001", "\u0000"
_REWRITE = f"{_MARK}$2{_SEP}$3{_SEP}$4{_SEP}$5{_SEP}$1"


def _first_failure(value: Column) -> Column:
    """The first failing check of a line, field by field (used for rejected lines only)."""
    fields = split_fields(value)
    ts = parse_long(F.get(fields, 1))
    v = parse_finite_double(F.get(fields, 2))
    c = parse_finite_double(F.get(fields, 3))
    st = parse_short(F.get(fields, 4))
    return (
        F.when(F.size(fields) < 5, F.lit("too_few_fields"))
        .when(ts.isNull(), F.lit("bad_timestamp"))
        .when(v.isNull(), F.lit("bad_voltage"))
        .when(c.isNull(), F.lit("bad_current"))
        .when(st.isNull(), F.lit("bad_status"))
        .otherwise(F.lit("bad_status"))
    )


def parse_line_column(df: DataFrame, value: str) -> DataFrame:
    """Add the five reading fields and ``reason`` (null when the line is accepted).

    Accepted lines are recognised by one regular-expression pass plus range checks;
    the field-by-field diagnosis naming the first failing check runs only for the
    lines that are rejected.  Each step is its own projection so that every
    intermediate value is computed once per line.
    """
    line = F.col(value)
    cols = [F.col(c) for c in df.columns]
    step = df.select(*cols, F.regexp_replace(line, WELL_FORMED, _REWRITE).alias("_r0"))
    # A raw line that itself starts with the marker is re-checked against the pattern.
    matched = F.startswith(F.col("_r0"), F.lit(_MARK)) & (
        ~F.startswith(line, F.lit(_MARK)) | line.rlike(WELL_FORMED)
    )
    step = step.select(*cols, F.when(matched, F.col("_r0")).alias("_rw"))
    step = step.select(
        *cols, "_rw", F.split(F.substring("_rw", 2, 1 << 30), _SEP, 5).alias("_p")
    )

    def part(i: int) -> Column:
        return F.get(F.col("_p"), i)

    step = step.select(
        *cols, "_rw",
        part(4).alias(S.VIN),
        part(0).try_cast("bigint").alias(S.TS),
        part(1).try_cast("double").alias("_v"),
        part(2).try_cast("double").alias("_c"),
        part(3).try_cast("bigint").alias("_s"),
    )
    step = step.select(
        *cols, "_rw", S.VIN, S.TS,
        F.when(is_finite(F.col("_v")), F.col("_v")).alias(S.VOLTAGE),
        F.when(is_finite(F.col("_c")), F.col("_c")).alias(S.CURRENT),
        F.when(F.col("_s").between(INT16_MIN, INT16_MAX), F.col("_s").cast("smallint")).alias(S.STATUS),
    )
    ok = F.col("_rw").isNotNull()
    for name in (S.TS, S.VOLTAGE, S.CURRENT, S.STATUS):
        ok = ok & F.col(name).isNotNull()
    step = step.withColumn("_ok", ok)
    return step.select(
        *cols,
        *[F.when(F.col("_ok"), F.col(n)).alias(n) for n in (S.VIN, S.TS, S.VOLTAGE, S.CURRENT, S.STATUS)],
        F.when(~F.col("_ok"), _first_failure(line)).alias("reason"),
    )


def judge_lines(df: DataFrame, value: str = "value") -> DataFrame:
    """Keep every input column and add the parsed fields and ``reason``."""
    return parse_line_column(df, value)


def keep_where(judged: DataFrame, accepted: bool, columns: list[str]) -> DataFrame:
    """Rows whose acceptance matches, via ``explode`` of a zero- or one-element array.

    A filter would be pushed below the projections and re-run the parsing for every
    column it reads; a generator keeps the parse to one evaluation per line.
    """
    cond = F.col("reason").isNull() if accepted else F.col("reason").isNotNull()
    row = F.struct(*[F.col(c) for c in columns])
    return judged.select(F.explode(F.when(cond, F.array(row))).alias("_r")).select("_r.*")


def accepted_readings(lines: DataFrame, value: str = "value") -> DataFrame:
    """Typed readings of the accepted lines, ``seq`` being the line's ``seq``."""
    return keep_where(judge_lines(lines.select(S.SEQ, value), value), True, S.READING_FIELDS)


def rejected_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """Every rejected line with the first reason it fails."""
    cols = [S.SEQ, "file_name", "line_no", "value", "reason"]
    return keep_where(judge_lines(lines, value), False, cols)


def file_report(lines: DataFrame) -> DataFrame:
    """Per file: lines, accepted, rejected, vehicles, and first and last ``ts_ms`` accepted.

    Takes the stored lines or those that ``text.landed_lines`` reads from a folder.
    """
    judged = judge_lines(lines.select("file_name", "value"))
    per_vehicle = judged.groupBy("file_name", S.VIN).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("reason").isNull()).alias("ok"),
        F.min(S.TS).alias("first"), F.max(S.TS).alias("last"),
    )
    return per_vehicle.groupBy("file_name").agg(
        F.sum("n").alias("lines"), F.sum("ok").alias("accepted"), (F.sum("n") - F.sum("ok")).alias("rejected"),
        F.count(S.VIN).alias("vehicles"), F.min("first").alias("first_ts_ms"), F.max("last").alias("last_ts_ms"),
    )


def csv_table(lines: DataFrame) -> DataFrame:
    """Lines read against a declared five-column schema, tolerating bad fields.

    One row per non-empty line; a field that is missing or does not parse is null.
    """
    fields = F.split(F.col("value"), ",", -1)
    return lines.where(F.col("value") != "").select(
        F.col(S.SEQ),
        F.get(fields, 0).alias(S.VIN),
        parse_long(F.get(fields, 1)).alias(S.TS),
        parse_finite_double(F.get(fields, 2)).alias(S.VOLTAGE),
        parse_finite_double(F.get(fields, 3)).alias(S.CURRENT),
        parse_short(F.get(fields, 4)).alias(S.STATUS),
    )


def line_lengths(lines: DataFrame) -> DataFrame:
    from voltaic.functions.text import utf16_length

    return lines.select(S.SEQ, utf16_length(F.col("value")).alias("length"))


def exploded_fields(lines: DataFrame) -> DataFrame:
    """One row per field of every line (trailing empty fields dropped)."""
    return lines.select(
        S.SEQ, F.posexplode(split_fields(F.col("value"))).alias("pos", "field")
    )


def prefixed_lines(lines: DataFrame, prefix: str = "vin=") -> DataFrame:
    from voltaic.functions.text import starts_with

    return lines.where(starts_with(F.col("value"), prefix)).select(S.SEQ, "value")

"""String expressions with the semantics of line-oriented CSV producers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_fields(value: Column) -> Column:
    """Split at every comma (no quoting) and drop trailing empty fields.

    An empty line gives one empty field; a line of commas only gives none.
    ``split`` alone keeps trailing empty fields, so they are stripped first.
    """
    return F.when(value.rlike(r"^,+\z"), F.array().cast("array<string>")).otherwise(
        F.split(F.regexp_replace(value, r",+\z", ""), ",", -1)
    )


def utf16_length(value: Column) -> Column:
    """Length in UTF-16 code units: characters outside the basic plane count 2."""
    return (F.octet_length(F.encode(value, "UTF-16BE")) / 2).cast("int")


def decode_utf8(raw: Column) -> Column:
    """Decode bytes as UTF-8, each invalid byte sequence becoming U+FFFD."""
    return F.make_valid_utf8(raw.cast("string"))


def starts_with(value: Column, prefix: str) -> Column:
    """Character-by-character prefix test; the empty prefix matches every value."""
    if prefix == "":
        return F.lit(True)
    return F.substring(value, 1, len(prefix)) == F.lit(prefix)


def java_double_text(value: Column) -> Column:
    """A double as shortest round-trip text: '320.0', '45.25', '1.0E7'."""
    return value.cast("string")

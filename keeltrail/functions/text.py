"""Text forms of source values, as extracts and fingerprints render them.

Every value is turned into text before it is hashed, so the text form is part
of a record's identity. The forms follow the source database's conversions:

* datetime   ``yyyy-MM-dd HH:mm:ss.SSS`` (style 121: milliseconds, no zone)
* rowversion ``0x`` and sixteen upper-case hex digits, first byte first
* date       ``yyyy-MM-dd``
* decimal    plain digits with the type's fixed scale, ``-`` when negative
* integer    decimal digits
* bit        ``1`` or ``0``
* string     the stored text, unchanged

All of these are built-in expressions, so they stay inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

DATE_TEXT_FORMAT = "yyyy-MM-dd"


def datetime_text(c: Column | str, digits: int = 3) -> Column:
    """A datetime rendered with exactly ``digits`` fraction digits (sentinel years kept).

    The text is that of the stored wall-clock time, in whatever time zone the session is."""
    text = (F.col(c) if isinstance(c, str) else c).cast("timestamp_ntz").cast("string")
    return F.concat(F.substring(text, 1, 19), F.lit("."), F.rpad(F.substring(text, 21, digits), digits, "0"))


def rowversion_hex(c: Column | str) -> Column:
    """An 8-byte rowversion as ``0x`` + 16 upper-case hex digits, leading zeros kept."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.isNotNull(), F.concat(F.lit("0x"), F.lpad(F.upper(F.hex(c)), 16, "0")))


def value_text(c: Column | str, dtype: T.DataType, source_type: str | None = None) -> Column:
    """The text form of one column of Spark type ``dtype``; null stays null.

    ``source_type`` is the source catalog's base type name when known; a
    ``timestamp`` (rowversion) or ``datetime`` there picks the matching form.
    """
    c = F.col(c) if isinstance(c, str) else c
    st = (source_type or "").lower()
    if isinstance(dtype, T.StringType):
        return c
    if isinstance(dtype, (T.TimestampNTZType, T.TimestampType)):
        return datetime_text(c)
    if isinstance(dtype, T.DateType):
        return F.date_format(c, DATE_TEXT_FORMAT)
    if isinstance(dtype, T.BooleanType):
        return F.when(c, F.lit("1")).when(~c, F.lit("0"))
    if isinstance(dtype, T.BinaryType):
        if st == "timestamp" or st == "rowversion":
            return rowversion_hex(c)
        return F.when(c.isNotNull(), F.concat(F.lit("0x"), F.upper(F.hex(c))))
    if isinstance(dtype, T.DecimalType):
        # Spark renders decimals in plain notation with the type's scale.
        return c.cast("string")
    return c.cast("string")


def frame_texts(df, columns: list[str], source_types: dict[str, str] | None = None) -> list[Column]:
    """Text forms of ``columns`` of ``df``, in the given order."""
    source_types = source_types or {}
    fields = {f.name: f.dataType for f in df.schema.fields}
    return [value_text(name, fields[name], source_types.get(name)) for name in columns]

"""Row fingerprints: record_uid (key), record_hash (content), version_uid.

Two ways of joining field texts are offered:

* ``compat`` concatenates the texts with no separator, null as empty text.
  This is the source database's ``HASHBYTES('SHA1', CONCAT(...))`` form and
  the default, since existing histories are keyed by it. It cannot tell
  ``(1, 23)`` from ``(12, 3)`` or null from empty text.
* ``safe`` writes each field as ``<length>:<text>``, or ``~`` for null, so
  distinct tuples never share a digest.

Digests are lower-case hex SHA-1 of the UTF-8 bytes (Spark's ``sha1``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keeltrail.functions.text import frame_texts, value_text

COMPAT = "compat"
SAFE = "safe"


def join_texts(texts: list[Column], mode: str = COMPAT) -> Column:
    """One string from field texts, per ``mode``."""
    if mode == COMPAT:
        # concat_ws skips nulls, which is "null as empty text".
        return F.concat_ws("", *texts)
    if mode == SAFE:
        parts = [F.when(t.isNull(), F.lit("~")).otherwise(F.concat(F.length(t).cast("string"), F.lit(":"), t)) for t in texts]
        return F.concat_ws("", *parts)
    raise ValueError(f"unknown fingerprint mode {mode!r}")


def digest(texts: list[Column], mode: str = COMPAT) -> Column:
    """Lower-case hex SHA-1 of the joined texts."""
    return F.sha1(join_texts(texts, mode))


def record_hash(df: DataFrame, columns: list[str], mode: str = COMPAT, source_types: dict[str, str] | None = None) -> Column:
    """Content fingerprint over ``columns`` (in order) of ``df``."""
    return digest(frame_texts(df, columns, source_types), mode)


def record_uid(df: DataFrame, key_columns: list[str], mode: str = COMPAT, source_types: dict[str, str] | None = None) -> Column:
    """Key fingerprint over ``key_columns`` (in column order) of ``df``."""
    return digest(frame_texts(df, key_columns, source_types), mode)


def version_uid(*parts: Column | str) -> Column:
    """Identifier of one stored version.

    Built from the version's identity (record, content, load and a position
    inside the load), so it is unique across a history and a retried load
    writes the same ids again instead of new ones.
    """
    cols = [F.col(p) if isinstance(p, str) else p for p in parts]
    return F.sha1(F.concat_ws(":", *[F.coalesce(c.cast("string"), F.lit("")) for c in cols]))


def random_version_uid() -> Column:
    """A non-reproducible version id: SHA-1 of a random UUID."""
    return F.sha1(F.expr("uuid()"))


def with_fingerprints(
    df: DataFrame,
    key_columns: list[str] | None,
    content_columns: list[str],
    mode: str = COMPAT,
    source_types: dict[str, str] | None = None,
) -> DataFrame:
    """Add ``record_uid`` and ``record_hash``; a keyless feed uses the hash as uid."""
    out = df.withColumn("record_hash", record_hash(df, content_columns, mode, source_types))
    if key_columns:
        out = out.withColumn("record_uid", record_uid(df, key_columns, mode, source_types))
    else:
        out = out.withColumn("record_uid", F.col("record_hash"))
    return out


# Source types whose text is Unicode: a concatenation holding one of them is
# hashed by the source database as UTF-16LE; otherwise as single-byte text.
UNICODE_TYPES = ("nchar", "nvarchar", "ntext", "sysname", "xml")


def source_digest(df: DataFrame, columns: list[str], source_types: dict[str, str]) -> Column:
    """SHA-1 of ``columns`` as the source database computes it over ``CONCAT``.

    Differences from ``compat``: money renders with two decimals (the implicit
    money-to-text conversion), and the bytes hashed are UTF-16LE when any
    column is of a Unicode type, else ISO-8859-1 (characters outside it were
    stored as ``?`` by a single-byte column in the first place).
    """
    texts = []
    fields = {f.name: f.dataType for f in df.schema.fields}
    for name in columns:
        st = (source_types.get(name) or "").lower()
        if st in ("money", "smallmoney"):
            texts.append(F.col(name).cast("decimal(19,2)").cast("string"))
        else:
            texts.append(value_text(name, fields[name], st))
    unicode = any((source_types.get(c) or "").lower() in UNICODE_TYPES for c in columns)
    joined = F.concat_ws("", *texts)
    if unicode:
        return F.sha1(F.encode(joined, "UTF-16LE"))
    return F.sha1(F.encode(F.regexp_replace(joined, "[^\\x00-\\xFF]", "?"), "ISO-8859-1"))

"""Type-2 history: sequencing row images into versions, and views over them.

A history holds every version of every record. A row image becomes a new
version when its ``record_hash`` differs from the record's previous version;
otherwise it adds nothing. Versions are never updated in place: the current
flag is derived (the latest version per ``record_uid``), so a load only ever
appends its own rows.

Sequencing is split in two levels so that no record, however hot, has to be
ordered inside a single task:

1. rows are ordered inside each ``(record_uid, load_id)`` group, which finds
   the versions that follow another row of the same load;
2. a one-row-per-group summary (first hash, last hash) is ordered per record
   across loads, which decides the first row of each group.

A record that changes in every load thus spreads over as many groups as it
has loads; the per-record work in step 2 is one small row per load.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keeltrail.functions.fingerprint import version_uid
from keeltrail.functions.text import datetime_text

SYSTEM_COLUMNS = ["version_uid", "record_uid", "record_hash", "data_source_id", "is_current", "load_id"]


def _cols(names: Sequence[str]) -> list[Column]:
    return [F.col(n) for n in names]


def sequence_versions(
    rows: DataFrame,
    order: Sequence[str] = (),
    key: str = "record_uid",
    batch: str = "load_id",
    content: str = "record_hash",
) -> DataFrame:
    """Mark which rows are versions and which version is current.

    ``rows`` holds row images with ``key``, ``batch`` and ``content`` columns.
    Within a record, rows are taken in ``(batch, *order, content)`` order. Adds
    ``is_version`` (content differs from the previous row of the record) and
    ``is_current`` (the record's last version). Rows must be distinct in
    ``(key, batch, *order, content)``.
    """
    order_cols = [*order, content]
    in_group = Window.partitionBy(key, batch).orderBy(*_cols(order_cols))
    whole_group = Window.partitionBy(key, batch)

    level1 = (
        rows.withColumn("_rn", F.row_number().over(in_group))
        .withColumn("_prev", F.lag(content).over(in_group))
        .withColumn("_inner", (F.col("_rn") > 1) & (F.col(content) != F.col("_prev")))
        .withColumn("_last_inner_rn", F.max(F.when(F.col("_inner"), F.col("_rn"))).over(whole_group))
    )

    summary = level1.groupBy(key, batch).agg(
        F.max(F.when(F.col("_rn") == 1, F.col(content))).alias("_first_hash"),
        F.max_by(F.col(content), F.col("_rn")).alias("_last_hash"),
        F.max("_last_inner_rn").alias("_g_last_inner_rn"),
    )
    across = Window.partitionBy(key).orderBy(batch)
    whole_record = Window.partitionBy(key)
    prev_last = F.lag("_last_hash").over(across)
    summary = (
        summary.withColumn("_first_is_version", prev_last.isNull() | (F.col("_first_hash") != prev_last))
        .withColumn("_has_version", F.col("_first_is_version") | F.col("_g_last_inner_rn").isNotNull())
        .withColumn("_current_batch", F.max(F.when(F.col("_has_version"), F.col(batch))).over(whole_record))
        .select(key, batch, "_first_is_version", "_current_batch")
    )

    joined = level1.join(summary, [key, batch], "inner")
    is_version = F.when(F.col("_rn") == 1, F.col("_first_is_version")).otherwise(F.col("_inner"))
    last_version_rn = F.coalesce(F.col("_last_inner_rn"), F.lit(1))
    return (
        joined.withColumn("is_version", is_version)
        .withColumn(
            "is_current",
            F.col("is_version") & (F.col(batch) == F.col("_current_batch")) & (F.col("_rn") == last_version_rn),
        )
        .drop("_rn", "_prev", "_inner", "_last_inner_rn", "_first_is_version", "_current_batch")
    )


def merge_runs(
    rows: DataFrame,
    order: Sequence[str] = (),
    key: str = "record_uid",
    batch: str = "load_id",
    content: str = "record_hash",
) -> DataFrame:
    """All runs of ``rows`` applied in order to an empty history.

    Exact repeats count once: rows equal in key, batch, order columns and
    content hash are one row image. Repeats are dropped inside the same
    ``(key, batch)`` ordering the sequencing uses, so the wide rows cross the
    network once and are sorted once.
    Returns one row per version with ``is_current``.
    """
    w = Window.partitionBy(key, batch).orderBy(*_cols([*order, content]))
    ident = F.struct(*_cols([*order, content]))
    # Repeats sit next to each other in the ordered partition; drop all but one.
    distinct = rows.withColumn("_repeat", F.lag(ident).over(w).eqNullSafe(ident)).where(~F.col("_repeat")).drop("_repeat")
    seq = sequence_versions(distinct, order, key, batch, content)
    return seq.where("is_version").drop("is_version")


def with_version_uid(versions: DataFrame, position: Sequence[str] = ()) -> DataFrame:
    """Stamp ``version_uid`` from the version's identity and its ``position`` columns.

    Timestamps in ``position`` are written with microseconds, so the id does
    not depend on how a timestamp's trailing zeros would print.
    """
    types = dict(versions.dtypes)
    parts = []
    for name in position:
        if types[name].startswith("timestamp"):
            parts.append(datetime_text(name, 6))
        else:
            parts.append(F.col(name))
    return versions.withColumn("version_uid", version_uid("record_uid", "record_hash", "load_id", *parts))


def flag_current(versions: DataFrame, order: Sequence[str] = (), key: str = "record_uid", batch: str = "load_id") -> DataFrame:
    """Derive ``is_current`` for stored versions: the latest per record.

    The latest position is found with a partial aggregate (combined before the
    shuffle, so a hot record costs one row per task) and joined back; with
    adaptive skew-join handling the join splits a hot record's versions.
    """
    pos = F.struct(*_cols([batch, *order, "record_hash"]))
    latest = versions.groupBy(key).agg(F.max(pos).alias("_latest"))
    return (
        versions.drop("is_current")
        .join(latest, key, "left")
        .withColumn("is_current", pos == F.col("_latest"))
        .drop("_latest")
    )


def current_versions(history: DataFrame, order: Sequence[str] = (), key: str = "record_uid", batch: str = "load_id") -> DataFrame:
    """The live version of every record (one row per ``key``)."""
    pos = F.struct(*_cols([batch, *order, "record_hash"]))
    cols = [c for c in history.columns if c != key]
    latest = history.groupBy(key).agg(F.max_by(F.struct(*_cols(cols)), pos).alias("_v"))
    return latest.select(key, *[F.col(f"_v.{c}").alias(c) for c in cols])


def as_of(history: DataFrame, last_load: int, order: Sequence[str] = (), key: str = "record_uid", batch: str = "load_id") -> DataFrame:
    """Point-in-time view: each record's latest version with ``batch <= last_load``."""
    return current_versions(history.where(F.col(batch) <= F.lit(last_load)), order, key, batch)


def changes_between(
    history: DataFrame, load_a: int, load_b: int, order: Sequence[str] = (), key: str = "record_uid", batch: str = "load_id"
) -> DataFrame:
    """Records whose as-of version at ``load_b`` is new or differs from that at ``load_a``."""
    a = as_of(history, load_a, order, key, batch).select(key, F.col("record_hash").alias("hash_a"))
    b = as_of(history, load_b, order, key, batch)
    return (
        b.join(a, key, "left")
        .where(F.col("hash_a").isNull() | (F.col("hash_a") != F.col("record_hash")))
        .withColumn("change_kind", F.when(F.col("hash_a").isNull(), F.lit("new")).otherwise(F.lit("changed")))
    )


def with_next_load(versions: DataFrame, order: Sequence[str] = (), key: str = "record_uid", batch: str = "load_id") -> DataFrame:
    """Add ``next_<batch>``: the batch that brought the record's next version, null for its last.

    Only one row per record and batch is put in order, however many versions a batch holds."""
    pos = F.struct(*_cols([*order, "record_hash"]))
    steps = versions.groupBy(key, batch).agg(F.max(pos).alias("_last"))
    steps = steps.withColumn("_next", F.lead(batch).over(Window.partitionBy(key).orderBy(batch)))
    following = F.when(pos < F.col("_last"), F.col(batch)).otherwise(F.col("_next"))
    return versions.join(steps, [key, batch]).withColumn(f"next_{batch}", following).drop("_last", "_next")


def reversions(history: DataFrame, order: Sequence[str] = (), key: str = "record_uid", batch: str = "load_id") -> DataFrame:
    """Versions whose content equals an earlier version of the same record.

    Adds ``earlier_<batch>``: the batch of the latest earlier version with the
    same content. Groups are (record, content) pairs, so a hot record spreads
    over its distinct images.
    """
    w = Window.partitionBy(key, "record_hash").orderBy(*_cols([batch, *order]))
    return history.withColumn(f"earlier_{batch}", F.lag(batch).over(w)).where(F.col(f"earlier_{batch}").isNotNull())


def current_for_batch(versions: DataFrame, batch_rows: DataFrame, order: Sequence[str] = (), key: str = "record_uid",
                      batch: str = "load_id") -> DataFrame:
    """Live versions, system columns only, of the records that occur in a batch.

    Reads only the key, content, batch and order columns of the history,
    keeps the records present in the batch (a semi join, which the planner
    can turn into a runtime filter on the history scan), and finds the latest
    version per record with a partial aggregate.
    """
    narrow = versions.select(key, "record_hash", batch, *order)
    touched = narrow.join(batch_rows.select(key).distinct(), key, "left_semi")
    return current_versions(touched, order, key, batch)


def apply_batch(
    current: DataFrame,
    batch_rows: DataFrame,
    order: Sequence[str] = (),
    key: str = "record_uid",
    batch: str = "load_id",
) -> tuple[DataFrame, DataFrame]:
    """Apply incoming rows to a history whose current versions are ``current``.

    ``current`` holds one row per record (its live version); it may carry
    only the system columns, since its rows are never written again. It is
    narrowed to the records that occur in the batch first. Returns
    ``(new_versions, superseded)``: the rows to append, and the current
    versions they replace (for histories that store the flag).
    """
    keys = batch_rows.select(key).distinct()
    seeds = current.join(keys, key, "left_semi")
    types = dict(batch_rows.dtypes)
    for c in batch_rows.columns:
        if c not in seeds.columns:
            seeds = seeds.withColumn(c, F.lit(None).cast(types[c]))
    seeds = seeds.select(*batch_rows.columns).withColumn("_seed", F.lit(True))
    incoming = batch_rows.dropDuplicates().withColumn("_seed", F.lit(False))
    seq = sequence_versions(seeds.unionByName(incoming), order, key, batch)
    new_versions = seq.where(F.col("is_version") & ~F.col("_seed")).drop("is_version", "_seed")
    superseded = seq.where(F.col("_seed") & ~F.col("is_current")).drop("is_version", "_seed", "is_current")
    return new_versions, superseded

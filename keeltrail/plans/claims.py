"""Claims history jobs: the claims source table and its daily extracts.

``claim_extracts`` holds the row images extracted by each daily run
(``load_id`` 1 to N, ``extracted_at``). These jobs fingerprint the images,
apply the runs in order to a type-2 history, and derive the views a
downstream consumer reads: current, as-of, changes between runs and
reversions, plus the single-batch steps (lookup, new-or-changed, superseded,
expiry) that an incremental load is made of.

Column order and key come from the source catalog, so the fingerprints match
the ones the extract computes at the source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keeltrail.functions.fingerprint import with_fingerprints
from keeltrail.functions.text import frame_texts
from keeltrail.operators import history as H
from keeltrail.operators.lookup import stamp_data_source
from keeltrail.session import read_table
from keeltrail.sources import catalog as C

SOURCE_DATABASE = "CLMSYS"
CLAIM_SCHEMA, CLAIM_TABLE = "dbo", "claim_src"
ORDER = ["extracted_at"]


def claim_columns(spark: SparkSession, root: str) -> list[C.ColumnInfo]:
    return C.table_columns(read_table(spark, root, "source_catalog"), CLAIM_SCHEMA, CLAIM_TABLE)


def fingerprint_claims(df: DataFrame, cols: list[C.ColumnInfo]) -> DataFrame:
    """Add ``record_uid`` (key) and ``record_hash`` (all columns in catalog order)."""
    return with_fingerprints(df, C.key_names(cols), [c.name for c in cols], source_types=C.source_types(cols))


def extract_rows(spark: SparkSession, root: str) -> tuple[DataFrame, list[C.ColumnInfo]]:
    """Fingerprinted extract rows with their run and extraction time."""
    cols = claim_columns(spark, root)
    ext = read_table(spark, root, "claim_extracts")
    return fingerprint_claims(ext, cols), cols


def history_from_rows(spark: SparkSession, root: str, rows: DataFrame, cols: list[C.ColumnInfo]) -> DataFrame:
    """Merge fingerprinted extract rows (all runs) into history columns."""
    names = [c.name for c in cols]
    versions = H.merge_runs(rows.select("record_uid", "record_hash", "load_id", *ORDER, *names), ORDER)
    versions = H.with_version_uid(versions, ORDER)
    versions = stamp_data_source(versions, read_table(spark, root, "source_systems"), SOURCE_DATABASE)
    return versions.select(*H.SYSTEM_COLUMNS, *ORDER, *names)


def claim_history(spark: SparkSession, root: str, max_load: int | None = None) -> tuple[DataFrame, list[C.ColumnInfo]]:
    """History of all runs (or runs up to ``max_load``) applied in order."""
    rows, cols = extract_rows(spark, root)
    if max_load is not None:
        rows = rows.where(F.col("load_id") <= max_load)
    return history_from_rows(spark, root, rows, cols), cols


def history_merge(spark: SparkSession, root: str) -> DataFrame:
    """Every version of every claim after applying all extract runs in order."""
    return claim_history(spark, root)[0]


def filter_current(spark: SparkSession, root: str) -> DataFrame:
    """The live version of every claim, deleted claims included."""
    hist, cols = claim_history(spark, root)
    return hist.where("is_current").select(*[c.name for c in cols], "record_uid", "record_hash", "load_id")


def history_as_of(spark: SparkSession, root: str, k: int = 180) -> DataFrame:
    """Each claim's version as it stood just after run ``k``.

    Whether a row is a version depends only on earlier rows, so later runs are
    filtered out at the scan.
    """
    hist, cols = claim_history(spark, root, max_load=k)
    view = H.as_of(hist, k, ORDER)
    return view.select(*[c.name for c in cols], "record_hash", "load_id")


def history_changes_between(spark: SparkSession, root: str, a: int = 180, b: int = 270) -> DataFrame:
    """Claims whose as-of version at run ``b`` is new or differs from run ``a``."""
    hist, _ = claim_history(spark, root, max_load=max(a, b))
    out = H.changes_between(hist, a, b, ORDER)
    return out.select(
        "claim_id", "hash_a", F.col("record_hash").alias("hash_b"), F.col("load_id").alias("load_id_b"), "change_kind"
    )


def history_reversions(spark: SparkSession, root: str) -> DataFrame:
    """Versions that restore an earlier image of the same claim."""
    hist, _ = claim_history(spark, root)
    return H.reversions(hist, ORDER).select("record_uid", "load_id", "extracted_at", "earlier_load_id")


def history_column_changes(spark: SparkSession, root: str) -> DataFrame:
    """Which columns changed with each new version of a claim, with old and new values.

    Values are compared as the texts that ``record_hash`` is made of, null like empty
    text. One ordered pass compares each version with the one before it."""
    hist, cols = claim_history(spark, root)
    names = [c.name for c in cols]
    texts = F.array(*[F.struct(F.lit(n).alias("column_name"), t.alias("v")) for n, t in zip(names, frame_texts(hist, names, C.source_types(cols)))])
    order = Window.partitionBy("record_uid").orderBy("load_id", *ORDER, "record_hash")
    rows = hist.select("record_uid", "record_hash", "claim_id", "load_id", *ORDER, texts.alias("new"))
    rows = rows.select("*", F.row_number().over(order).alias("version_no"), F.lag("new").over(order).alias("old")).where("version_no > 1")
    pairs = F.zip_with("new", "old", lambda n, o: F.struct(n["column_name"].alias("column_name"), o["v"].alias("old_value"), n["v"].alias("new_value")))
    changed = F.filter(pairs, lambda p: F.coalesce(p["old_value"], F.lit("")) != F.coalesce(p["new_value"], F.lit("")))
    return rows.select("claim_id", "version_no", "load_id", *ORDER, F.inline(changed))


def _split_batch(spark: SparkSession, root: str, last_history_load: int = 364, batch_load: int = 365):
    """History ``H`` of runs up to ``last_history_load`` and batch ``B`` of one run."""
    rows, cols = extract_rows(spark, root)
    hist = history_from_rows(spark, root, rows.where(F.col("load_id") <= last_history_load), cols)
    batch = rows.where(F.col("load_id") == batch_load).dropDuplicates()
    return hist, batch, cols


def join_current_versions(spark: SparkSession, root: str) -> DataFrame:
    """Current history versions whose record occurs in the incoming batch."""
    hist, batch, _ = _split_batch(spark, root)
    cur = hist.where("is_current")
    return cur.join(batch.select("record_uid"), "record_uid", "left_semi").select("version_uid", "record_uid", "record_hash", "load_id")


def _new_or_changed(hist: DataFrame, batch: DataFrame) -> DataFrame:
    cur = hist.where("is_current").select("record_uid", "record_hash")
    return batch.select("claim_id", "record_uid", "record_hash").dropDuplicates(["record_uid", "record_hash"]).join(
        cur, ["record_uid", "record_hash"], "left_anti"
    )


def join_new_or_changed(spark: SparkSession, root: str) -> DataFrame:
    """Batch rows that are new records or changed versions of current ones."""
    hist, batch, _ = _split_batch(spark, root)
    return _new_or_changed(hist, batch).select("claim_id", "record_uid", "record_hash")


def _superseded(hist: DataFrame, new: DataFrame) -> DataFrame:
    cur = hist.where("is_current")
    return cur.join(new.select("record_uid"), "record_uid", "left_semi")


def join_superseded(spark: SparkSession, root: str) -> DataFrame:
    """Current versions that the batch's new or changed rows replace."""
    hist, batch, _ = _split_batch(spark, root)
    return _superseded(hist, _new_or_changed(hist, batch)).select("record_uid", "record_hash", "load_id")


def join_expire_versions(spark: SparkSession, root: str, batch_load: int = 365) -> DataFrame:
    """History with a stored flag after applying the batch: expire superseded, add new.

    New rows carry the earliest ``extracted_at`` of their batch rows; when one
    record has several new rows, the latest of them is current.
    """
    hist, batch, _ = _split_batch(spark, root, batch_load - 1, batch_load)
    new = _new_or_changed(hist, batch)
    expired = _superseded(hist, new).select("version_uid", F.lit(True).alias("_expire"))
    kept = (
        hist.join(expired, "version_uid", "left")
        .withColumn("is_current", F.col("is_current") & F.col("_expire").isNull())
        .select("record_uid", "load_id", "extracted_at", "record_hash", "is_current")
    )
    first_seen = batch.groupBy("record_uid", "record_hash").agg(F.min("extracted_at").alias("extracted_at"))
    added = new.join(first_seen, ["record_uid", "record_hash"]).select(
        "record_uid", F.lit(batch_load).cast("bigint").alias("load_id"), "extracted_at", "record_hash"
    )
    added = H.flag_current(added, ORDER)
    return kept.unionByName(added.select("record_uid", "load_id", "extracted_at", "record_hash", "is_current"))


def history_load_report(spark: SparkSession, root: str) -> DataFrame:
    """Per extract run: distinct rows extracted, new records, changed records, unchanged rows.

    A version is new when it is its record's first, otherwise changed; rows
    that add no version are unchanged. Every count is an aggregate, so a run
    or a record of any size is combined before the shuffle.
    """
    rows, cols = extract_rows(spark, root)
    hist = history_from_rows(spark, root, rows, cols)
    pos = F.struct("load_id", "extracted_at", "record_hash")
    first = hist.groupBy("record_uid").agg(F.min(pos).alias("_first"))
    versions = hist.join(first, "record_uid").withColumn("_is_new", pos == F.col("_first"))
    per_load = versions.groupBy("load_id").agg(
        F.count(F.when(F.col("_is_new"), F.lit(1))).alias("new_records"),
        F.count(F.when(~F.col("_is_new"), F.lit(1))).alias("changed_records"),
    )
    extracted = (
        rows.select("record_uid", "load_id", "extracted_at", "record_hash").distinct()
        .groupBy("load_id").agg(F.count(F.lit(1)).alias("rows_extracted"))
    )
    return extracted.join(per_load, "load_id", "left").select(
        "load_id",
        "rows_extracted",
        F.coalesce("new_records", F.lit(0)).alias("new_records"),
        F.coalesce("changed_records", F.lit(0)).alias("changed_records"),
        (F.col("rows_extracted") - F.coalesce("new_records", F.lit(0)) - F.coalesce("changed_records", F.lit(0))).alias("unchanged_rows"),
    )

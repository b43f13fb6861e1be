"""Source-side jobs: catalog descriptors, change feeds, control tables, extract forms.

These read the source catalog, the claims and attachments tables, the raw
change-tracking rows, the change log of past runs and the job configuration.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keeltrail.functions import text as TX
from keeltrail.functions.fingerprint import record_hash as hash_expr
from keeltrail.functions.fingerprint import record_uid as uid_expr
from keeltrail.functions.fingerprint import version_uid as vuid
from keeltrail.operators import control as CT
from keeltrail.operators import lookup as LK
from keeltrail.plans import claims as CL
from keeltrail.session import read_table
from keeltrail.sources import catalog as C
from keeltrail.sources import changes as CH
from keeltrail.sources import files as FL

SOURCE_DATABASE = "CLMSYS"
ATTACH_SCHEMA, ATTACH_TABLE = "dbo", "attach_src"


def _t(spark, root, name):
    return read_table(spark, root, name)


# ---- catalog ------------------------------------------------------------------

def catalog_columns(spark: SparkSession, root: str) -> DataFrame:
    """Column descriptors of every catalogued table, base types for alias types."""
    return C.catalog_columns(_t(spark, root, "source_catalog"))


def catalog_primary_keys(spark: SparkSession, root: str) -> DataFrame:
    """Primary-key column descriptors with column and key order."""
    return C.catalog_primary_keys(_t(spark, root, "source_catalog"))


def descriptor_spark_schema(spark: SparkSession, root: str) -> DataFrame:
    """Engine column types of every catalogued column."""
    return C.descriptor_spark_schema(_t(spark, root, "source_catalog"))


def descriptors_json(spark: SparkSession, root: str) -> DataFrame:
    """Each table's descriptors as one JSON array of string values."""
    return C.descriptors_json(_t(spark, root, "source_catalog"))


# ---- datasets -------------------------------------------------------------------

def dataset_table_names(spark: SparkSession, root: str) -> DataFrame:
    """Stage and history table names of every dataset."""
    return CT.dataset_table_names(_t(spark, root, "job_datasets")).select("dataset_id", "stg_table_name", "psa_table_name")


def join_data_source(spark: SparkSession, root: str) -> DataFrame:
    """Each dataset's data-source id by upper-cased vendor or database name."""
    return LK.join_data_source(_t(spark, root, "job_datasets"), _t(spark, root, "source_systems"))


def readiness(datasets: DataFrame, catalog: DataFrame, listed: DataFrame, registry: DataFrame) -> DataFrame:
    """Per dataset: source exists, tracking, registration and table names."""
    named = CT.dataset_table_names(datasets)
    tables = catalog.groupBy("schema_name", "table_name").agg(F.max("is_tracked").alias("cat_tracked"))
    files = listed.groupBy("dataset_id").agg(F.count(F.lit(1)).alias("n_files"))
    regs = registry.select("stg_table_name").distinct().withColumn("registered", F.lit(True))
    out = (
        named.join(tables, ["schema_name", "table_name"], "left")
        .join(files, "dataset_id", "left")
        .join(regs, "stg_table_name", "left")
    )
    is_table = F.col("source_type") == "mssql"
    exists = F.when(is_table, F.col("cat_tracked").isNotNull()).otherwise(F.coalesce(F.col("n_files"), F.lit(0)) > 0)
    return out.select(
        "dataset_id",
        exists.alias("source_exists"),
        F.when(is_table, F.col("cat_tracked")).alias("is_tracked"),
        F.coalesce(F.col("registered"), F.lit(False)).alias("registered"),
        "stg_table_name",
        "psa_table_name",
        *[c for c in ["psa_only", "psa_batch_size", "source_type", "schema_name", "table_name", "database_name"]],
    )


def load_readiness(spark: SparkSession, root: str) -> DataFrame:
    """Before loading: does each dataset's source exist, is it tracked, is it registered."""
    ds = _t(spark, root, "job_datasets")
    listed = FL.list_files(ds, _t(spark, root, "feed_files"))
    r = readiness(ds, _t(spark, root, "source_catalog"), listed, _t(spark, root, "table_registry"))
    return r.select("dataset_id", "source_exists", "is_tracked", "registered", "stg_table_name", "psa_table_name")


def table_registry_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Registry after registering every dataset whose source exists, batch sizes saved."""
    ds = _t(spark, root, "job_datasets")
    listed = FL.list_files(ds, _t(spark, root, "feed_files"))
    reg = _t(spark, root, "table_registry")
    r = readiness(ds, _t(spark, root, "source_catalog"), listed, reg).where("source_exists")
    wanted = r.select("dataset_id", "stg_table_name", "psa_table_name", F.col("psa_batch_size").alias("batch_size"))
    return CT.registry_upsert(reg, wanted)


# ---- change feed ------------------------------------------------------------------

SINCE_VERSION = 2_000_000_000_000
WINDOW_V1, WINDOW_V2 = 1_000_000_000_000, 2_000_000_000_000


def scan_change_feed(spark: SparkSession, root: str, since: int = SINCE_VERSION) -> DataFrame:
    """Net change per claim since a version (exclusive), from raw change rows."""
    return CH.net_change(_t(spark, root, "claim_changes"), since=since)


def change_window_bounded(spark: SparkSession, root: str, v1: int = WINDOW_V1, v2: int = WINDOW_V2) -> DataFrame:
    """Net change per claim inside the version window ``(v1, v2]``."""
    return CH.net_change(_t(spark, root, "claim_changes"), since=v1, until=v2)


def change_feed_dedup(spark: SparkSession, root: str) -> DataFrame:
    """One row per committed change, counting its deliveries."""
    return CH.dedup_deliveries(_t(spark, root, "claim_changes"))


def initial_change_set(spark: SparkSession, root: str) -> DataFrame:
    """First run: every present claim key as an insert."""
    return CH.initial_change_set(_t(spark, root, "claim_src"))


def change_version_current(spark: SparkSession, root: str) -> DataFrame:
    """The source database's latest change version."""
    return CH.current_version(_t(spark, root, "claim_changes"), SOURCE_DATABASE)


def change_version_previous(spark: SparkSession, root: str) -> DataFrame:
    """Each table's last completed run version (null: full load)."""
    return CT.previous_versions(_t(spark, root, "load_log"))


def load_run_status(spark: SparkSession, root: str) -> DataFrame:
    """Per table: runs, completed and open, and where the next load starts."""
    return CT.run_status(_t(spark, root, "load_log"))


def change_retention_check(spark: SparkSession, root: str) -> DataFrame:
    """Full or incremental per tracked table, full when the feed no longer reaches back."""
    cat = _t(spark, root, "source_catalog")
    tracked = cat.where("is_tracked").select("schema_name", "table_name").distinct()
    prev = CT.previous_versions(_t(spark, root, "load_log")).where(F.col("database_name") == SOURCE_DATABASE).drop("database_name")
    min_valid = _t(spark, root, "claim_changes").agg(F.min("change_version")).scalar()
    out = CT.retention_check(tracked, prev, min_valid)
    return out.select("schema_name", "table_name", "previous_version", "min_valid_version", "load_kind")


def missed_changes(spark: SparkSession, root: str) -> DataFrame:
    """Claim changes that reached the feed too late for every run so far."""
    runs = _t(spark, root, "load_log").where((F.col("database_name") == SOURCE_DATABASE) & (F.col("table_name") == "claim_src"))
    return CH.missed_changes(_t(spark, root, "claim_changes"), runs.where("completed_at is not null"))


def join_changed_rows(spark: SparkSession, root: str, since: int = SINCE_VERSION) -> DataFrame:
    """Present image of every claim whose key changed after ``since``."""
    return CH.changed_rows(_t(spark, root, "claim_src"), _t(spark, root, "claim_changes"), since)


def filter_by_key(spark: SparkSession, root: str, since: int = SINCE_VERSION) -> DataFrame:
    """Each insert/update change record with its present source row (nulls if gone)."""
    recs = CH.net_change(_t(spark, root, "claim_changes"), since=since).where(F.col("change_op").isin("I", "U"))
    src = _t(spark, root, "claim_src")
    out = CH.fetch_by_key(recs.select("claim_id", "change_op"), src)
    return out.select("change_op", *src.columns)


def deleted_but_current(spark: SparkSession, root: str) -> DataFrame:
    """Claims deleted at the source that history still shows as current."""
    ch = _t(spark, root, "claim_changes")
    net = CH.net_change(ch).where(F.col("change_op") == "D").select("claim_id")
    dv = ch.where(F.col("change_op") == "D").groupBy("claim_id").agg(F.max("change_version").alias("delete_version"))
    hist, _ = CL.claim_history(spark, root)
    cur = hist.where("is_current").select("claim_id", F.col("load_id").alias("current_load_id"))
    return net.join(dv, "claim_id").join(cur, "claim_id").select("claim_id", "delete_version", "current_load_id")


def batch_key_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Extract runs holding two or more different images of one claim."""
    rows, _ = CL.extract_rows(spark, root)
    return (
        rows.groupBy("load_id", "claim_id")
        .agg(
            F.count_distinct("record_hash").alias("images"),
            F.min("extracted_at").alias("first_extracted_at"),
            F.max("extracted_at").alias("last_extracted_at"),
        )
        .where(F.col("images") >= 2)
    )


# ---- extract forms --------------------------------------------------------------------

def attach_columns(spark: SparkSession, root: str) -> list[C.ColumnInfo]:
    return C.table_columns(_t(spark, root, "source_catalog"), ATTACH_SCHEMA, ATTACH_TABLE)


def datetime_text(spark: SparkSession, root: str) -> DataFrame:
    """received_dt of every claim as fixed text with milliseconds."""
    return _t(spark, root, "claim_src").select("claim_id", TX.datetime_text("received_dt").alias("received_text"))


def rowversion_hex(spark: SparkSession, root: str) -> DataFrame:
    """The attachments' rowversion as ``0x`` + 16 upper-case hex digits."""
    return _t(spark, root, "attach_src").select("claim_id", "attach_no", "attach_dt", TX.rowversion_hex("row_ver").alias("row_ver_text"))


def record_uid(spark: SparkSession, root: str) -> DataFrame:
    """SHA-1 of each claim key."""
    cols = CL.claim_columns(spark, root)
    src = _t(spark, root, "claim_src")
    return src.select("claim_id", uid_expr(src, C.key_names(cols), source_types=C.source_types(cols)).alias("record_uid"))


def record_uid_composite(spark: SparkSession, root: str) -> DataFrame:
    """SHA-1 of each attachment's composite key, datetime part as text."""
    cols = attach_columns(spark, root)
    src = _t(spark, root, "attach_src")
    return src.select("claim_id", "attach_no", "attach_dt", uid_expr(src, C.key_names(cols), source_types=C.source_types(cols)).alias("record_uid"))


def record_hash(spark: SparkSession, root: str) -> DataFrame:
    """SHA-1 over the text of every claim column, in catalog order."""
    cols = CL.claim_columns(spark, root)
    src = _t(spark, root, "claim_src")
    return src.select("claim_id", hash_expr(src, [c.name for c in cols], source_types=C.source_types(cols)).alias("record_hash"))


def record_hash_composite(spark: SparkSession, root: str) -> DataFrame:
    """SHA-1 over the text of every attachment column, rowversion as hex."""
    cols = attach_columns(spark, root)
    src = _t(spark, root, "attach_src")
    return src.select(
        "claim_id", "attach_no", "attach_dt", hash_expr(src, [c.name for c in cols], source_types=C.source_types(cols)).alias("record_hash")
    )


def version_uid(spark: SparkSession, root: str, load_id: int = 1) -> DataFrame:
    """A distinct version id for every extracted claim row of one load."""
    fp = CL.fingerprint_claims(_t(spark, root, "claim_src"), CL.claim_columns(spark, root))
    return fp.select("claim_id", vuid("record_uid", "record_hash", F.lit(load_id)).alias("version_uid"))


ENVELOPE_CLOCK = dt.datetime(2027, 1, 1, 0, 0, 0)


def envelope(df: DataFrame, clock: dt.datetime, keys: list[str]) -> DataFrame:
    """Each row as a change envelope: capture time, empty metadata, the row as JSON.

    Nulls are kept as JSON null; timestamps are ISO text with milliseconds.
    """
    record = F.to_json(
        F.struct(*[F.col(c) for c in df.columns]),
        {"ignoreNullFields": "false", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSS", "dateFormat": "yyyy-MM-dd"},
    )
    return df.select(*keys, F.lit(clock).cast("timestamp_ntz").alias("change_dt"), F.lit("").alias("metadata"), record.alias("record"))


def json_envelope(spark: SparkSession, root: str) -> DataFrame:
    """Every claim wrapped in a change envelope with a fixed capture clock."""
    return envelope(_t(spark, root, "claim_src"), ENVELOPE_CLOCK, ["claim_id"])


def project_extract_columns(spark: SparkSession, root: str) -> DataFrame:
    """Attachments in catalog order, datetime and rowversion columns as text."""
    return C.project_extract_columns(_t(spark, root, "attach_src"), attach_columns(spark, root))


def scan_table_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The whole claims table as one snapshot, columns and types unchanged."""
    from keeltrail.sources.tables import snapshot

    version, rows = snapshot(_t(spark, root, "claim_src"), _t(spark, root, "claim_changes"))
    return rows


def hash_parity_with_source(spark: SparkSession, root: str) -> DataFrame:
    """Key and content fingerprints of both source tables, byte for byte as the
    source database computes them, to continue a history built there."""
    from keeltrail.functions.fingerprint import source_digest

    cat = _t(spark, root, "source_catalog")
    out = None
    for table in (CL.CLAIM_TABLE, ATTACH_TABLE):
        cols = C.table_columns(cat, "dbo", table)
        src = _t(spark, root, table)
        types = C.source_types(cols)
        keys = C.key_names(cols)
        part = src.select(
            F.lit(table).alias("table_name"),
            F.concat_ws("|", *[F.col(k).cast("string") for k in keys]).alias("record_key"),
            source_digest(src, keys, types).alias("record_uid"),
            source_digest(src, [c.name for c in cols], types).alias("record_hash"),
        )
        out = part if out is None else out.unionByName(part)
    return out


LATE_AFTER_SECONDS = 86_400


def change_feed_lag(spark: SparkSession, root: str, late_after: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Per commit day: change rows, average and largest capture delay (seconds), and
    rows captured more than ``late_after`` seconds after their commit.

    Sizes the look-back of an incremental window; a single aggregate per day.
    """
    ch = _t(spark, root, "claim_changes")
    # Whole-second difference of wall-clock times: no time zone is involved.
    delay = F.timestamp_diff("SECOND", F.date_trunc("second", "commit_ts"), F.date_trunc("second", "captured_at"))
    return ch.withColumn("_delay", delay).groupBy(F.to_date("commit_ts").alias("commit_day")).agg(
        F.count(F.lit(1)).alias("change_rows"),
        F.round(F.avg("_delay"), 3).alias("avg_delay_s"),
        F.max("_delay").alias("max_delay_s"),
        F.count(F.when(F.col("_delay") > late_after, F.lit(1))).alias("late_rows"),
    )

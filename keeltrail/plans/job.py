"""The load job: every dataset of the job configuration, in order.

Each table dataset is loaded straight into history (``psa_only`` true) or
through its stage; each file dataset through its stage. A dataset whose
source is missing (a table absent from the catalog, a folder without listed
files) is reported and skipped. A load that fails is reported with its error;
nothing of it becomes visible, and the job continues with the next dataset.
Outcomes and counts are taken from the loads and the tables they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from keeltrail.operators import control as CT
from keeltrail.operators.sinks import LOADS_SCHEMA, ChangeLog, HistoryTable, Registry, Warehouse
from keeltrail.plans import feed_loads as FLD
from keeltrail.plans import table_loads as TL
from keeltrail.session import fresh_dir, read_table
from keeltrail.sources import catalog as C
from keeltrail.sources import files as FL


def planned_loads(datasets: DataFrame, catalog: DataFrame, listed: DataFrame, log: DataFrame) -> DataFrame:
    """Per dataset: whether its source exists, and the mode and kind of its load."""
    named = CT.dataset_table_names(datasets)
    tables = catalog.groupBy("schema_name", "table_name").agg(F.max("is_tracked").alias("tracked"))
    files = listed.groupBy("dataset_id").agg(F.count(F.lit(1)).alias("n_files"))
    done = CT.previous_versions(log).withColumnRenamed("database_name", "_db").withColumnRenamed("table_name", "_tb")
    out = (
        named.join(tables, ["schema_name", "table_name"], "left")
        .join(files, "dataset_id", "left")
        .join(done, (F.col("_db") == F.col("database_name")) & (F.col("_tb") == F.col("table_name")), "left")
    )
    is_table = F.col("source_type") == "mssql"
    exists = F.when(is_table, F.col("tracked").isNotNull()).otherwise(F.coalesce(F.col("n_files"), F.lit(0)) > 0)
    mode = F.when(is_table & F.coalesce(F.col("psa_only"), F.lit(False)), F.lit("history")).otherwise(F.lit("stage"))
    kind = F.when(
        is_table & exists,
        F.when(F.col("tracked") & F.col("previous_version").isNotNull(), F.lit("incremental")).otherwise(F.lit("full")),
    )
    return out.select("dataset_id", "source_type", "schema_name", "table_name", exists.alias("source_exists"), mode.alias("mode"),
                      kind.alias("load_kind"), "stg_table_name", "psa_table_name")


OUTCOMES = "dataset_id int, outcome string, rows_read long, rows_rejected long, versions_added long, versions_current long, error string"


def run_job(spark: SparkSession, root: str, sources: dict[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """Run every configured dataset's load into new tables: ``(planned, outcomes)``.

    ``sources`` holds the rows of source tables by name; a catalogued table that is not
    among them is empty. ``outcomes`` has a row per dataset: what was read and rejected,
    the versions then in its history, and the error of a failed load."""
    ds, cat = read_table(spark, root, "job_datasets"), read_table(spark, root, "source_catalog")
    files, books = read_table(spark, root, "feed_files"), read_table(spark, root, "book_rows")
    systems, changes = read_table(spark, root, "source_systems"), read_table(spark, root, "claim_changes")
    planned = planned_loads(ds, cat, FL.list_files(ds, files.drop("body")), read_table(spark, root, "load_log")).checkpoint()

    wh = Warehouse(spark, fresh_dir(spark, "job"))
    log, reg = ChangeLog(wh), Registry(wh)
    log.seed(read_table(spark, root, "load_log"))
    reg.seed(read_table(spark, root, "table_registry"))

    def load(r: Row) -> HistoryTable:
        if r.source_type != "mssql":
            return FLD.run_feed_load(wh, ds, files, books, systems, r.dataset_id)
        d = TL._dataset_from_config(spark, root, r.dataset_id, cat)
        rows = sources.get(r.table_name, spark.createDataFrame([], C.to_struct_type(C.table_columns(cat, d.schema, d.table))))
        return TL.run_table_load(wh, d, rows, changes if d.tracked else None, cat, systems, log, reg, TL.OPENED, TL.COMPLETED)

    outcomes = []
    # The driver goes through the job configuration: one small row per dataset.
    for r in planned.orderBy("dataset_id").collect():
        if not r.source_exists:
            outcomes.append((r.dataset_id, "source_missing", None, None, None, None, None))
            continue
        try:
            hist = load(r)
            read, rejected = hist.completed_loads().agg(F.sum("rows_read"), F.coalesce(F.sum("rows_rejected"), F.lit(0))).first()
            versions, current = hist.read().agg(F.count(F.lit(1)), F.count_if("is_current")).first()
            outcomes.append((r.dataset_id, "loaded", read, rejected, versions, current, None))
        except Exception as e:  # one dataset's failure is its own
            outcomes.append((r.dataset_id, "failed", None, None, *_visible(wh, r.psa_table_name), str(e)))
    return planned, spark.createDataFrame(outcomes, OUTCOMES)


def _visible(wh: Warehouse, name: str) -> tuple[int, int]:
    """Versions, and live ones, that readers see of a history whose load failed."""
    if not wh.exists(f"{name}__loads") or (done := wh.read(f"{name}__loads", LOADS_SCHEMA).select("load_id")).isEmpty():
        return 0, 0
    rows = wh.read(name).join(done, "load_id", "left_semi")
    return rows.count(), rows.select("record_uid").distinct().count()


def source_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The source tables that are delivered with rows."""
    return {name: read_table(spark, root, name) for name in ("claim_src", "attach_src")}


def load_job_run(spark: SparkSession, root: str) -> DataFrame:
    """Run every configured dataset's load in order and report each outcome."""
    planned, outcomes = run_job(spark, root, source_tables(spark, root))
    return planned.join(outcomes, "dataset_id").select("dataset_id", "outcome", "mode", "load_kind", "stg_table_name", "psa_table_name").orderBy("dataset_id")

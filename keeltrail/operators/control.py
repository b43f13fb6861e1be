"""Control tables: change log, run status, registry, readiness, names.

These are small bookkeeping tables, but each operation runs over all datasets
at once as a DataFrame job rather than one query per table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


# ---- dataset names --------------------------------------------------------

def dataset_vendor(source_type: Column, vendor: Column, database: Column) -> Column:
    return F.when(source_type == "mssql", database).otherwise(vendor)


def dataset_process(source_type: Column, process: Column, table: Column) -> Column:
    return F.when(source_type == "mssql", table).otherwise(process)


def dataset_table_names(datasets: DataFrame) -> DataFrame:
    """Stage and history table names: ``STG_``/``PSA_`` + upper(vendor) + ``_`` + upper(process)."""
    st = F.col("source_type")
    base = F.concat(
        F.upper(dataset_vendor(st, F.col("vendor_name"), F.col("database_name"))),
        F.lit("_"),
        F.upper(dataset_process(st, F.col("process_name"), F.col("table_name"))),
    )
    return datasets.withColumn("stg_table_name", F.concat(F.lit("STG_"), base)).withColumn(
        "psa_table_name", F.concat(F.lit("PSA_"), base)
    )


# ---- change log -----------------------------------------------------------

def previous_versions(log: DataFrame) -> DataFrame:
    """Per table: the version of its last completed run (open runs never count)."""
    return log.groupBy("database_name", "table_name").agg(
        F.max(F.when(F.col("completed_at").isNotNull(), F.col("change_version"))).alias("previous_version")
    )


def run_status(log: DataFrame) -> DataFrame:
    """Per table: runs, completed and open counts, last completed version and time, and
    whether the latest-opened run is still open."""
    is_open = F.col("completed_at").isNull()
    return log.groupBy("database_name", "table_name").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count("completed_at").alias("completed_runs"),
        F.sum(is_open.cast("bigint")).alias("open_runs"),
        F.max(F.when(~is_open, F.col("change_version"))).alias("last_completed_version"),
        F.max("completed_at").alias("last_completed_at"),
        F.max(F.struct(F.col("opened_at"), is_open.alias("o"))).alias("_latest"),
    ).withColumn("latest_open", F.col("_latest.o")).drop("_latest")


def fold_log_events(events: DataFrame) -> DataFrame:
    """One row per log entry from its append-only open and completion events."""
    return events.groupBy("change_log_id").agg(
        F.first("database_name", ignorenulls=True).alias("database_name"),
        F.first("table_name", ignorenulls=True).alias("table_name"),
        F.max("change_version").alias("change_version"),
        F.min("opened_at").alias("opened_at"),
        F.max("completed_at").alias("completed_at"),
    )


def retention_check(tracked: DataFrame, previous: DataFrame, min_valid_version: Column) -> DataFrame:
    """Full or incremental load per tracked table; full when the stored version is
    missing or older than ``min_valid_version``, the oldest version the change
    feed still holds (a scalar subquery)."""
    out = tracked.join(previous, "table_name", "left").withColumn("min_valid_version", min_valid_version)
    return out.withColumn(
        "load_kind",
        F.when(F.col("previous_version").isNull() | (F.col("previous_version") < F.col("min_valid_version")), F.lit("full")).otherwise(
            F.lit("incremental")
        ),
    )


# ---- registry -------------------------------------------------------------

def registry_upsert(registry: DataFrame, wanted: DataFrame) -> DataFrame:
    """Registry after get-or-create of every ``wanted`` dataset.

    ``wanted`` has ``dataset_id, stg_table_name, psa_table_name, batch_size``.
    Existing entries keep id and names and take a non-null new batch size;
    new datasets get ids after the highest existing one, in ``dataset_id``
    order. Rerunning gives the same registry.
    """
    w = wanted.select("dataset_id", "stg_table_name", "psa_table_name", F.col("batch_size").alias("_new_bs"))
    updates = w.groupBy("stg_table_name").agg(F.max_by("_new_bs", "dataset_id").alias("_new_bs"))
    kept = registry.join(updates, "stg_table_name", "left").select(
        "logical_id", "stg_table_name", "psa_table_name", F.coalesce("_new_bs", "batch_size").alias("batch_size")
    )
    fresh = w.join(registry.select("stg_table_name"), "stg_table_name", "left_anti").dropDuplicates(["stg_table_name"])
    top = registry.agg(F.coalesce(F.max("logical_id"), F.lit(0))).scalar()
    # New entries come from the job configuration, a handful of rows.
    numbered = fresh.withColumn("logical_id", (top + F.row_number().over(Window.orderBy("dataset_id"))).cast("int"))
    added = numbered.select("logical_id", "stg_table_name", "psa_table_name", F.col("_new_bs").alias("batch_size"))
    return kept.unionByName(added)

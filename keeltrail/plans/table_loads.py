"""Loads of source tables into stage and history, with change tracking.

A table load, in order:

1. describe the source (catalog) and create missing stage/history tables;
2. register the dataset (get-or-create, batch size saved);
3. take the source's current change version, open a change-log entry with it;
4. read the whole table (no completed run, or the feed no longer reaches back)
   or only the rows whose key changed after the last *completed* run;
5. history only: fingerprint and merge straight into history;
   through the stage: replace the stage with the extract, then merge the stage;
6. complete the change-log entry, only after the history write committed.

A load stopped between 5 and 6 is resumed by the next run: it finds its own
open entry, rewrites the same load folder, and completes that entry.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keeltrail.functions.fingerprint import with_fingerprints
from keeltrail.operators import control as CT
from keeltrail.operators.history import SYSTEM_COLUMNS, apply_batch, current_for_batch, with_version_uid
from keeltrail.operators.lookup import stamp_data_source
from keeltrail.operators.sinks import ChangeLog, HistoryTable, Registry, Warehouse
from keeltrail.session import fresh_dir, read_table
from keeltrail.sources import catalog as C
from keeltrail.sources import changes as CH


class StopAfterHistoryWrite(RuntimeError):
    """Raised by a load asked to stop between its history write and log completion."""


@dataclass
class TableDataset:
    database: str
    schema: str
    table: str
    psa_only: bool = False
    batch_size: int | None = None
    tracked: bool = True

    @property
    def stg_name(self) -> str:
        return f"STG_{self.database.upper()}_{self.table.upper()}"

    @property
    def psa_name(self) -> str:
        return f"PSA_{self.database.upper()}_{self.table.upper()}"


def stage_schema(cols: list[C.ColumnInfo]):
    return C.to_struct_type(cols)


def history_table(wh: Warehouse, name: str, cols: list[C.ColumnInfo], order_column: str | None = None) -> HistoryTable:
    """A table history: system columns, then the source columns.

    ``order_column`` adds a timestamp that orders several versions of one
    record inside a load (a history built from extract runs needs it); rows
    of a table load carry the load's open time there.
    """
    schema = stage_schema(cols)
    if order_column:
        schema = schema.add(order_column, "timestamp_ntz")
    return HistoryTable(wh, name, schema, [order_column] if order_column else [])


def run_table_load(
    wh: Warehouse,
    ds: TableDataset,
    source: DataFrame,
    changes: DataFrame | None,
    catalog: DataFrame,
    source_systems: DataFrame,
    log: ChangeLog,
    registry: Registry,
    opened_at: dt.datetime,
    completed_at: dt.datetime,
    min_valid_version: int | None = None,
    stop_after_history_write: bool = False,
    order_column: str | None = None,
) -> HistoryTable:
    """Run one table load end to end; returns the history table.

    ``min_valid_version`` is the oldest version the change feed still reaches back to; by
    default, that of its oldest row."""
    spark = wh.spark
    cols = C.table_columns(catalog, ds.schema, ds.table)
    names = [c.name for c in cols]
    hist = history_table(wh, ds.psa_name, cols, order_column)
    hist.create()
    if not ds.psa_only:
        wh.create(ds.stg_name, stage_schema(cols))
    if not (wh.exists(ds.psa_name) and (ds.psa_only or wh.exists(ds.stg_name))):
        raise RuntimeError(f"destination tables of {ds.database}.{ds.table} are missing after creation")

    wanted = spark.createDataFrame(
        [(0, ds.stg_name, ds.psa_name, ds.batch_size)], "dataset_id int, stg_table_name string, psa_table_name string, batch_size int"
    )
    registry.upsert(wanted)

    resumed = log.open_entry_for_load(ds.database, ds.table)
    if resumed is not None and hist.is_complete(resumed[1]):
        # Stopped after the load became visible: only its log entry is left to complete.
        log.complete(resumed[0], completed_at)
        resumed = None
    previous = log.previous_version(ds.database, ds.table) if ds.tracked else None
    version = None
    if ds.tracked and changes is not None:
        # Taken before the read: what changes in between is read again next time.
        version, oldest = changes.agg(F.max("change_version"), F.min("change_version")).first()
        min_valid_version = oldest if min_valid_version is None else min_valid_version
    full = previous is None or hist.completed_loads().isEmpty() or (min_valid_version is not None and previous < min_valid_version)
    if resumed is not None:
        log_id, load_id = resumed
    else:
        load_id = hist.next_load_id()
        log_id = log.open(ds.database, ds.table, version, opened_at, load_id)

    extract = source.select(*names)
    if not full and changes is not None:
        extract = CH.changed_rows(extract, changes, previous, C.key_names(cols))

    if ds.psa_only:
        incoming = extract
    else:
        wh.overwrite(ds.stg_name, extract)
        incoming = wh.read(ds.stg_name, stage_schema(cols))

    new_versions = merge_into_history(hist, incoming, cols, source_systems, ds.database, load_id, opened_at)
    # Commit order: the load's folder, then its completion marker (from here
    # on readers see the whole load), then the change-log completion. A stop
    # before the marker leaves the load invisible; the rerun rewrites it.
    hist.write_load(load_id, new_versions, completed_at, complete=False)
    if stop_after_history_write:
        raise StopAfterHistoryWrite(f"stopped after writing load {load_id}")
    hist.mark_complete(load_id, completed_at, extract.count())
    log.complete(log_id, completed_at)
    return hist


def merge_into_history(
    hist: HistoryTable, incoming: DataFrame, cols: list[C.ColumnInfo], source_systems: DataFrame, source_name: str, load_id: int,
    extracted_at: dt.datetime | None = None,
) -> DataFrame:
    """Fingerprint ``incoming`` and return the versions it adds as load ``load_id``.

    With an ordering column on ``hist``, the new rows carry ``extracted_at``
    there and are sequenced after the record's current version by it.
    """
    names = [c.name for c in cols]
    keys = C.key_names(cols)
    order = list(hist.order)
    rows = with_fingerprints(incoming, keys or None, names, source_types=C.source_types(cols)).withColumn(
        "load_id", F.lit(load_id).cast("bigint")
    )
    for o in order:
        rows = rows.withColumn(o, F.lit(extracted_at).cast("timestamp_ntz"))
    batch = rows.select("record_uid", "record_hash", "load_id", *order, *names)
    current = current_for_batch(hist.versions(), batch, order)
    new, _ = apply_batch(current, batch, order)
    new = with_version_uid(new, order)
    new = stamp_data_source(new, source_systems, source_name)
    return new.select(*[c for c in SYSTEM_COLUMNS if c not in ("is_current", "load_id")], *names, *order)


def history_output(hist: HistoryTable, cols: list[C.ColumnInfo]) -> DataFrame:
    return hist.read().select(*SYSTEM_COLUMNS, *[c.name for c in cols])


# ---- jobs over the test tables -------------------------------------------------

OPENED = dt.datetime(2027, 1, 1, 2, 0, 0)
COMPLETED = dt.datetime(2027, 1, 1, 2, 40, 0)
CLAIMS = TableDataset("CLMSYS", "dbo", "claim_src", psa_only=True)
ATTACH = TableDataset("CLMSYS", "dbo", "attach_src", psa_only=False, batch_size=20000, tracked=False)


def _wh(spark: SparkSession, label: str) -> Warehouse:
    return Warehouse(spark, fresh_dir(spark, label))


def _dataset_from_config(spark: SparkSession, root: str, dataset_id: int, catalog: DataFrame) -> TableDataset:
    r = read_table(spark, root, "job_datasets").where(F.col("dataset_id") == dataset_id).first()
    tracked = catalog.where((F.col("schema_name") == r.schema_name) & (F.col("table_name") == r.table_name)).agg(F.max("is_tracked")).first()[0]
    return TableDataset(r.database_name, r.schema_name, r.table_name, bool(r.psa_only), r.psa_batch_size, bool(tracked))


def claims_full_history_load(spark: SparkSession, root: str) -> DataFrame:
    """First load of the claims table straight into history, with log and registry."""
    wh = _wh(spark, "claims-full")
    cat = read_table(spark, root, "source_catalog")
    ds = _dataset_from_config(spark, root, 1, cat)
    log, reg = ChangeLog(wh), Registry(wh)
    reg.seed(read_table(spark, root, "table_registry"))
    hist = run_table_load(
        wh, ds, read_table(spark, root, "claim_src"), read_table(spark, root, "claim_changes"), cat,
        read_table(spark, root, "source_systems"), log, reg, OPENED, COMPLETED,
    )
    return history_output(hist, C.table_columns(cat, ds.schema, ds.table))


def resume_interrupted_load(spark: SparkSession, root: str) -> DataFrame:
    """The full claims load stopped after its history write, then run again."""
    wh = _wh(spark, "claims-resume")
    cat = read_table(spark, root, "source_catalog")
    ds = _dataset_from_config(spark, root, 1, cat)
    log, reg = ChangeLog(wh), Registry(wh)
    args = (wh, ds, read_table(spark, root, "claim_src"), read_table(spark, root, "claim_changes"), cat,
            read_table(spark, root, "source_systems"), log, reg, OPENED, COMPLETED)
    try:
        run_table_load(*args, stop_after_history_write=True)
    except StopAfterHistoryWrite:
        pass
    hist = run_table_load(*args)
    return history_output(hist, C.table_columns(cat, ds.schema, ds.table))


def claims_incremental_history_load(spark: SparkSession, root: str) -> DataFrame:
    """Incremental load of changed claims into a history built from the first extract run."""
    from keeltrail.plans import claims as CL

    wh = _wh(spark, "claims-incr")
    cat = read_table(spark, root, "source_catalog")
    ds = _dataset_from_config(spark, root, 1, cat)
    cols = C.table_columns(cat, ds.schema, ds.table)
    log, reg = ChangeLog(wh), Registry(wh)
    log.seed(read_table(spark, root, "load_log"))
    hist = history_table(wh, ds.psa_name, cols, "extracted_at")
    hist.create()
    base, _ = CL.claim_history(spark, root, max_load=1)
    hist.write_loads(base.drop("is_current"), COMPLETED)
    hist = run_table_load(
        wh, ds, read_table(spark, root, "claim_src"), read_table(spark, root, "claim_changes"), cat,
        read_table(spark, root, "source_systems"), log, reg, OPENED, COMPLETED, order_column="extracted_at",
    )
    return history_output(hist, cols)


def attachments_staged_load(spark: SparkSession, root: str) -> DataFrame:
    """Full load of the attachments table through its stage into history."""
    wh = _wh(spark, "attach-staged")
    cat = read_table(spark, root, "source_catalog")
    ds = _dataset_from_config(spark, root, 2, cat)
    log, reg = ChangeLog(wh), Registry(wh)
    hist = run_table_load(
        wh, ds, read_table(spark, root, "attach_src"), None, cat, read_table(spark, root, "source_systems"), log, reg, OPENED, COMPLETED,
    )
    return history_output(hist, C.table_columns(cat, ds.schema, ds.table))


def change_log(spark: SparkSession, root: str) -> DataFrame:
    """The change log after one claims load opened and completed around its write."""
    wh = _wh(spark, "change-log")
    log = ChangeLog(wh)
    log.seed(read_table(spark, root, "load_log"))
    version = read_table(spark, root, "claim_changes").agg(F.max("change_version")).first()[0]
    log_id = log.open("CLMSYS", "claim_src", version, OPENED, None)
    log.complete(log_id, COMPLETED)
    return log.entries().select("change_log_id", "database_name", "table_name", "change_version", "opened_at", "completed_at")


def claims_load_past_retention(spark: SparkSession, root: str, last_run: int = 180, paused: dt.datetime = dt.datetime(2026, 6, 30),
                               retained_from: int = 3_000_000_000_000) -> DataFrame:
    """Claims loaded after a long pause, into the history and change log of the runs before it.

    The change feed has dropped everything below ``retained_from``. If the last completed
    run's version is older, changes are missing from the feed and the whole table is read."""
    from keeltrail.plans import claims as CL

    wh = _wh(spark, "claims-pause")
    cat = read_table(spark, root, "source_catalog")
    ds = _dataset_from_config(spark, root, 1, cat)
    cols = C.table_columns(cat, ds.schema, ds.table)
    log, reg = ChangeLog(wh), Registry(wh)
    log.seed(read_table(spark, root, "load_log").where(F.col("completed_at") < F.lit(paused)))
    hist = history_table(wh, ds.psa_name, cols, "extracted_at")
    hist.create()
    base, _ = CL.claim_history(spark, root, max_load=last_run)
    runs = read_table(spark, root, "claim_extracts").where(F.col("load_id") <= last_run).select("load_id")
    hist.write_loads(base.drop("is_current"), COMPLETED, runs)
    changes = read_table(spark, root, "claim_changes").where(F.col("change_version") >= retained_from)
    hist = run_table_load(
        wh, ds, read_table(spark, root, "claim_src"), changes, cat, read_table(spark, root, "source_systems"), log, reg, OPENED, COMPLETED,
        min_valid_version=retained_from, order_column="extracted_at",
    )
    return history_output(hist, cols)


def stage_drift(stage: DataFrame, current: DataFrame, keys: list[str], columns: list[str], source_types: dict[str, str]) -> DataFrame:
    """Stage rows that differ from their record's current version: keys, both hashes.

    Hashes are taken anew from the columns as stored, so a wrongly written value shows
    even under the right ``record_hash``. A record without a current version has no
    ``history_hash``; one with several has a row for each that differs."""
    staged = with_fingerprints(stage, keys, columns, source_types=source_types).select(*keys, "record_uid", F.col("record_hash").alias("stage_hash"))
    stored = with_fingerprints(current.select(*columns), keys, columns, source_types=source_types).select("record_uid", F.col("record_hash").alias("history_hash"))
    return staged.join(stored, "record_uid", "left").where(~F.col("stage_hash").eqNullSafe(F.col("history_hash"))).select(*keys, "stage_hash", "history_hash")


def _stage_into_history(spark: SparkSession, root: str, check: Callable[[HistoryTable, DataFrame], DataFrame] | None = None):
    """The claims stage merged into the extract history; ``check`` looks before and after."""
    from keeltrail.plans import claims as CL

    wh = _wh(spark, "stage-to-history")
    cat = read_table(spark, root, "source_catalog")
    cols = C.table_columns(cat, CLAIMS.schema, CLAIMS.table)
    hist = history_table(wh, CLAIMS.psa_name, cols, "extracted_at")
    hist.create()
    base, _ = CL.claim_history(spark, root)
    hist.write_loads(base.drop("is_current"), COMPLETED, read_table(spark, root, "claim_extracts").select("load_id"))
    wh.create(CLAIMS.stg_name, stage_schema(cols))
    wh.overwrite(CLAIMS.stg_name, read_table(spark, root, "claim_src").select(*[c.name for c in cols]))
    stage = wh.read(CLAIMS.stg_name, stage_schema(cols))
    before = check(hist, stage).checkpoint() if check else None
    load_id = hist.next_load_id()
    new = merge_into_history(hist, stage, cols, read_table(spark, root, "source_systems"), CLAIMS.database, load_id, OPENED)
    hist.write_load(load_id, new, COMPLETED)
    return hist, cols, before, check(hist, stage) if check else None


def stage_to_history(spark: SparkSession, root: str) -> DataFrame:
    """A fully reloaded stage (the claims table) merged into the extract history as one more load."""
    hist, cols, _, _ = _stage_into_history(spark, root)
    return history_output(hist, cols)


def stage_history_drift(spark: SparkSession, root: str) -> DataFrame:
    """Claims whose stage row differs from history, before and after the stage is merged.

    What is listed before is what the load must write; anything listed after it is a fault."""
    cols = C.table_columns(read_table(spark, root, "source_catalog"), CLAIMS.schema, CLAIMS.table)
    names = [c.name for c in cols]

    def check(hist: HistoryTable, stage: DataFrame) -> DataFrame:
        return stage_drift(stage, hist.current(), C.key_names(cols), names, C.source_types(cols))

    _, _, before, after = _stage_into_history(spark, root, check)
    return before.select(F.lit("before").alias("point"), "*").unionByName(after.select(F.lit("after").alias("point"), "*"))


def sink_append(spark: SparkSession, root: str) -> DataFrame:
    """A table of the first run's claims with every claim row appended by column name."""
    wh = _wh(spark, "sink-append")
    cols = [c.name for c in C.table_columns(read_table(spark, root, "source_catalog"), CLAIMS.schema, CLAIMS.table)]
    wh.append("TARGET", read_table(spark, root, "claim_extracts").where("load_id = 1").select(*cols))
    batch = read_table(spark, root, "claim_src")
    wh.append("TARGET", batch.select(*reversed(batch.columns)))
    wh.append("TARGET", batch.limit(0))
    return wh.read("TARGET").select(*cols)


def sink_stage_reload(spark: SparkSession, root: str) -> DataFrame:
    """The claims stage after holding the first run and being reloaded from the source."""
    wh = _wh(spark, "stage-reload")
    cols = [c.name for c in C.table_columns(read_table(spark, root, "source_catalog"), CLAIMS.schema, CLAIMS.table)]
    wh.overwrite(CLAIMS.stg_name, read_table(spark, root, "claim_extracts").where("load_id = 1").select(*cols))
    wh.overwrite(CLAIMS.stg_name, read_table(spark, root, "claim_src").select(*cols))
    return wh.read(CLAIMS.stg_name)


def created_table_columns(datasets: DataFrame, catalog: DataFrame) -> DataFrame:
    """Columns of the stage and history tables to create for table datasets.

    History: the six system columns, then the source columns from 7; stage
    (only without ``psa_only``): the source columns.
    """
    named = CT.dataset_table_names(datasets.where("source_type = 'mssql'"))
    desc = C.descriptor_spark_schema(catalog)
    src = named.join(desc, ["schema_name", "table_name"])
    stg = src.where(~F.coalesce(F.col("psa_only"), F.lit(False))).select(
        F.col("stg_table_name").alias("table_name"), "column_id", "column_name", "spark_type"
    )
    psa = src.select(F.col("psa_table_name").alias("table_name"), (F.col("column_id") + 6).alias("column_id"), "column_name", "spark_type")
    system = [("version_uid", "string"), ("record_uid", "string"), ("record_hash", "string"), ("data_source_id", "int"),
              ("is_current", "boolean"), ("load_id", "bigint")]
    sys_cols = named.join(catalog.select("schema_name", "table_name").distinct(), ["schema_name", "table_name"], "left_semi").select(
        F.col("psa_table_name").alias("table_name"),
        F.inline(F.array(*[F.struct(F.lit(i + 1).alias("column_id"), F.lit(n).alias("column_name"), F.lit(t).alias("spark_type"))
                           for i, (n, t) in enumerate(system)])),
    )
    return stg.unionByName(psa).unionByName(sys_cols)


def sink_create_tables(spark: SparkSession, root: str) -> DataFrame:
    """Create the missing stage and history tables of the table datasets and list their columns."""
    wh = _wh(spark, "create-tables")
    cat = read_table(spark, root, "source_catalog")
    ds = read_table(spark, root, "job_datasets")
    cols = created_table_columns(ds, cat)
    present = ds.where("source_type = 'mssql'").join(cat.select("schema_name", "table_name").distinct(), ["schema_name", "table_name"], "left_semi")
    for r in present.select("dataset_id").collect():
        d = _dataset_from_config(spark, root, r.dataset_id, cat)
        tcols = C.table_columns(cat, d.schema, d.table)
        HistoryTable(wh, d.psa_name, stage_schema(tcols)).create()
        if not d.psa_only:
            wh.create(d.stg_name, stage_schema(tcols))
        if not wh.exists(d.psa_name) or (not d.psa_only and not wh.exists(d.stg_name)):
            raise RuntimeError(f"tables of dataset {r.dataset_id} missing after creation")
    return cols.select("table_name", F.col("column_id").cast("int"), "column_name", "spark_type")

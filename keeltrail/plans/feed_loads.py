"""Loads of vendor file feeds into stage and history, file by file.

A feed's listed files are taken in file-name order; file i is load i. Each
file is parsed (delimited text or a workbook's first sheet), checked against
the feed's table columns (the first file's header, as a set), and its rows
are fingerprinted and merged into history:

* keyed feeds: a row becomes a new current version when its content differs
  from its key's current version (rows of one file taken in row order, exact
  repeats once);
* keyless feeds: the content hash is the record id, so a row already in
  history adds nothing and every version stays current.

Files whose header does not fit, and rows whose declared key is missing, too
long or of the wrong type, go to the feed's quarantine table instead.

All files are merged in one job, each load into its own history folder, which
gives the same versions as merging them one after another. The quarantine and
the stage (the last file's rows) are written beside it. The list of completed loads
then makes everything visible in one write, together with what is due for each
file: archived, deleted or kept (always kept if quarantined). A run stopped
before that write is simply done again; after it, nothing is left to do here.
The library moves and deletes no landing file itself: ``due_file_actions`` lists
the files that may go, for whatever looks after the landing folder.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keeltrail.functions.fingerprint import digest
from keeltrail.functions.text import datetime_text
from keeltrail.operators import history as H
from keeltrail.operators.lookup import stamp_data_source
from keeltrail.operators.sinks import LOADS_SCHEMA, HistoryTable, Warehouse
from keeltrail.plans import feeds as FD
from keeltrail.session import fresh_dir, read_table
from keeltrail.sources import files as FL

COMPLETED = dt.datetime(2027, 1, 1, 3, 0, 0)


@dataclass
class FeedConfig:
    dataset_id: int
    vendor: str
    process: str
    keys: list[tuple[str, str, int | None]]
    archive: bool
    archive_path: str | None
    delete: bool

    @property
    def base_name(self) -> str:
        # A missing vendor or process name leaves its part empty.
        return f"{(self.vendor or '').upper()}_{(self.process or '').upper()}"

    @property
    def stg_name(self) -> str:
        return f"STG_{self.base_name}"

    @property
    def psa_name(self) -> str:
        return f"PSA_{self.base_name}"

    @property
    def rejects_name(self) -> str:
        return f"{self.psa_name}__rejects"


def feed_config(datasets: DataFrame, dataset_id: int) -> FeedConfig:
    """The options of one file dataset (one configuration row)."""
    r = datasets.where(F.col("dataset_id") == dataset_id).first()
    keys = [(k.column_name, k.data_type, k.length) for k in (r.primary_key or [])]
    return FeedConfig(r.dataset_id, r.vendor_name, r.process_name, keys, bool(r.archive_file), r.archive_file_path, bool(r.delete_file))


def parse_feed(listed: DataFrame) -> DataFrame:
    """Parse a feed's delimited files once and materialize the records.

    The records are checkpointed to the shared folder, so headers, checks and
    cells all read one parse, and lineage stays short if executors are lost.
    """
    return FL.delimited_records(listed.where(F.col("source_type") == "csv")).checkpoint()


def table_columns(listed: DataFrame, book_rows: DataFrame, dataset_id: int, records: DataFrame | None = None) -> list[str]:
    """The feed's table columns: the normalized header of its first file (metadata)."""
    first = listed.where((F.col("dataset_id") == dataset_id) & (F.col("seq") == 1))
    heads = FL.file_headers(first, book_rows, records).join(first.select("file_id"), "file_id", "left_semi")
    names = heads.select(F.slice(FL.normalize_header(F.col("header")), 1, F.col("table_width")).alias("n")).first()
    return list(names.n) if names else []


def accepted_rows(rows: DataFrame, files: DataFrame, columns: list[str]) -> DataFrame:
    """Rows of ``FD.judged_rows`` that may be loaded, one text column for each of ``columns``."""
    good = rows.where(F.col("conforms") & (F.size("problems") == 0))
    wide = good.select("file_id", "row_no", "source_file_name", *[FD.value_of(F.lit(c)).alias(c) for c in columns])
    return wide.join(F.broadcast(files.select("file_id", "load_id")), "file_id")


def key_text(cfg: FeedConfig) -> list:
    """Texts of the declared key columns; datetime keys read and rendered with milliseconds."""
    out = []
    for name, dtype, _ in cfg.keys:
        if dtype and dtype.lower() in ("datetime", "datetime2", "date", "smalldatetime"):
            out.append(datetime_text(FL.parse_datetime_text(F.col(name))))
        else:
            out.append(F.col(name))
    return out


def feed_history(rows: DataFrame, cfg: FeedConfig, columns: list[str], source_systems: DataFrame,
                 history: DataFrame | None = None) -> DataFrame:
    """The versions that ``rows`` (one load per file) add to a feed's history.

    ``history`` holds the versions already stored (none for a first load);
    keyed rows are sequenced after their record's current version, keyless
    rows already in history add nothing. Adds ``is_current`` within the result.
    """
    fp = rows.withColumn("record_hash", digest([F.col(c) for c in columns]))
    cols = ["record_uid", "record_hash", "load_id", "row_no", "source_file_name", *columns]
    if cfg.keys:
        fp = fp.withColumn("record_uid", digest(key_text(cfg)))
        # Exact repeats inside one file count once (the first occurrence).
        first = Window.partitionBy("load_id", "record_uid", "record_hash").orderBy("row_no")
        fp = fp.withColumn("_k", F.row_number().over(first)).where("_k = 1").drop("_k").select(*cols)
        if history is not None:
            seeds = H.current_for_batch(history, fp, ["row_no"])
            types = dict(fp.dtypes)
            for c in cols:
                if c not in seeds.columns:
                    seeds = seeds.withColumn(c, F.lit(None).cast(types[c]))
            fp = seeds.select(*cols).withColumn("_seed", F.lit(True)).unionByName(fp.withColumn("_seed", F.lit(False)))
        else:
            fp = fp.withColumn("_seed", F.lit(False))
        seq = H.sequence_versions(fp, ["row_no"])
        versions = seq.where(F.col("is_version") & ~F.col("_seed")).drop("is_version", "_seed")
    else:
        fp = fp.withColumn("record_uid", F.col("record_hash"))
        if history is not None:
            fp = fp.join(history.select("record_hash").distinct(), "record_hash", "left_anti")
        pos = F.struct("load_id", "row_no", "source_file_name")
        first = fp.groupBy("record_uid", "record_hash", *columns).agg(F.min(pos).alias("_p"))
        versions = first.select(
            "record_uid", "record_hash", *columns, "_p.load_id", "_p.row_no", "_p.source_file_name"
        ).withColumn("is_current", F.lit(True))
    versions = H.with_version_uid(versions, ["row_no"])
    versions = stamp_data_source(versions, source_systems, cfg.vendor)
    return versions.select(*H.SYSTEM_COLUMNS, "row_no", "source_file_name", *columns)


def retirement(listed: DataFrame, conforming: DataFrame) -> DataFrame:
    """What happens to each listed file after its load: archived, deleted or kept."""
    f = listed.join(F.broadcast(conforming.select("file_id", "conforms")), "file_id", "left")
    archive = F.coalesce(F.col("archive_file"), F.lit(False))
    delete = F.coalesce(F.col("delete_file"), F.lit(False))
    ok = F.coalesce(F.col("conforms"), F.lit(False))
    action = F.when(~ok, F.lit("kept")).when(archive, F.lit("archived")).when(delete, F.lit("deleted")).otherwise(F.lit("kept"))
    return f.select(
        "dataset_id", "file_id", "file_name", action.alias("action"),
        F.when(action == "archived", F.concat(F.col("archive_file_path"), F.lit("/"), F.col("file_name"))).alias("target_path"),
    )


REJECTS_SCHEMA = T.StructType([
    T.StructField("dataset_id", T.IntegerType()),
    T.StructField("file_id", T.LongType()),
    T.StructField("source_file_name", T.StringType()),
    T.StructField("row_no", T.IntegerType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("reason", T.StringType()),
    T.StructField("raw_value", T.StringType()),
    T.StructField("row_values", T.ArrayType(T.StringType())),
    T.StructField("load_id", T.LongType()),
])


def feed_history_table(wh: Warehouse, cfg: FeedConfig, columns: list[str]) -> HistoryTable:
    """The feed's history, its stage and its quarantine, created if missing."""
    texts = [T.StructField(c, T.StringType()) for c in ["source_file_name", *columns]]
    hist = HistoryTable(wh, cfg.psa_name, T.StructType([T.StructField("row_no", T.IntegerType()), *texts]), ["row_no"])
    hist.create()
    wh.create(cfg.rejects_name, REJECTS_SCHEMA, ["load_id"])
    # The stage comes last: once it exists, the feed's columns are settled.
    wh.create(cfg.stg_name, T.StructType(texts))
    return hist


def load_files(hist: HistoryTable, cfg: FeedConfig, listed: DataFrame, book_rows: DataFrame, records: DataFrame, columns: list[str],
               source_systems: DataFrame, completed_at: dt.datetime = COMPLETED) -> None:
    """Load files (``listed`` with their ``load_id``) into the feed's tables and commit them."""
    wh = hist.wh
    conforming = FD.conformance(listed, book_rows, records, columns).checkpoint()
    rows = FD.judged_rows(listed, book_rows, conforming, records).checkpoint()
    marks = load_marks(listed, conforming, rows).checkpoint()
    loads = listed.select("file_id", "load_id")
    good = accepted_rows(rows, loads, columns)

    def fill_stage() -> None:
        last = marks.where("rows_read > rows_rejected").agg(F.max("load_id")).first()[0]
        wh.overwrite(cfg.stg_name, good.where(F.col("load_id") == F.lit(last)).select("source_file_name", *columns))

    def add_versions() -> None:
        versions = feed_history(good, cfg, columns, source_systems, None if hist.completed_loads().isEmpty() else hist.versions())
        hist.write_versions(versions.drop("is_current"), marks)

    # The three tables are independent; the loads count as complete once all are written.
    with ThreadPoolExecutor() as pool:
        writes = [pool.submit(add_versions), pool.submit(fill_stage),
                  pool.submit(write_rejects, wh, cfg, FD.rejects(listed, conforming, rows).join(F.broadcast(loads), "file_id"))]
    for w in writes:
        w.result()
    hist.mark_loads(marks, completed_at)


def write_rejects(wh: Warehouse, cfg: FeedConfig, rejected: DataFrame) -> None:
    """Put what loads rejected into the quarantine table, each load in its own folder."""
    rejected.select(*REJECTS_SCHEMA.fieldNames()).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        "load_id"
    ).parquet(wh.path(cfg.rejects_name))


def load_marks(listed: DataFrame, conforming: DataFrame, rows: DataFrame) -> DataFrame:
    """Entries of the completed-loads list for ``listed`` files: what is due for each, and its row counts."""
    counts = rows.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("rows_read"), F.count_if(~F.col("conforms") | (F.size("problems") > 0)).alias("rows_rejected")
    )
    files = retirement(listed, conforming).join(F.broadcast(listed.select("file_id", "load_id")), "file_id")
    return files.join(F.broadcast(counts), "file_id", "left").select(
        "load_id", F.col("file_name").alias("source_file_name"), F.col("action").alias("file_action"), "target_path",
        F.coalesce("rows_read", F.lit(0)).alias("rows_read"), F.coalesce("rows_rejected", F.lit(0)).alias("rows_rejected"),
    )


def due_file_actions(hist: HistoryTable) -> DataFrame:
    """Files of committed loads that are to be archived (to ``target_path``) or deleted."""
    return hist.completed_loads().where("file_action in ('archived', 'deleted')").select("source_file_name", "file_action", "target_path")


def quarantine(hist: HistoryTable, cfg: FeedConfig) -> DataFrame:
    """What the feed's committed loads rejected; a file loaded with a repaired header is no longer listed as such."""
    loads = hist.completed_loads().groupBy("load_id").agg((F.count(F.lit(1)) > 1).alias("_repaired"))
    rejected = hist.wh.read(cfg.rejects_name, REJECTS_SCHEMA).join(loads, "load_id")
    return rejected.where(~F.col("_repaired") | (F.col("reason") != "header")).drop("_repaired")


def reload_repaired(hist: HistoryTable, cfg: FeedConfig, listed: DataFrame, book_rows: DataFrame, columns: list[str],
                    source_systems: DataFrame, completed_at: dt.datetime = COMPLETED) -> None:
    """Load files that were quarantined for their header, once it can be repaired, in their own place.

    A repaired file keeps its load number. The rows of all later files (``listed`` holds
    the feed's files) are judged again after it, so a value from a later file stays current.
    Readers see the whole correction at once. Only then is the file due for archiving or
    deletion; files that cannot be repaired stay where they are. Doing it again changes nothing."""
    loads = hist.completed_loads().groupBy(F.col("source_file_name").alias("file_name")).agg(
        F.min("load_id").alias("load_id"), (F.count(F.lit(1)) > 1).alias("reloaded")
    )
    listed = listed.drop("load_id").join(loads, "file_name").checkpoint()
    records = parse_feed(listed)
    repaired = FD.repaired_names(listed, book_rows, records, columns).checkpoint()
    due = listed.where(~F.col("reloaded")).join(repaired, "file_id", "left_semi")
    first = due.agg(F.min("load_id")).first()[0]
    if first is None:
        return
    conforming = FD.conformance(listed, book_rows, records, columns).join(repaired.select("file_id", F.lit(True).alias("_fits")), "file_id", "left")
    conforming = conforming.withColumn("conforms", F.col("conforms") | F.col("_fits").isNotNull()).drop("_fits").checkpoint()
    rows = FD.judged_rows(listed.where(F.col("load_id") >= first), book_rows, conforming, records, repaired).checkpoint()
    versions = feed_history(accepted_rows(rows, listed, columns), cfg, columns, source_systems, hist.versions().where(F.col("load_id") < first))
    mended = rows.join(due.select("file_id"), "file_id", "left_semi")
    write_rejects(hist.wh, cfg, FD.rejects(due, conforming, mended).join(due.select("file_id", "load_id"), "file_id"))
    marks = load_marks(due, conforming, mended).checkpoint()
    hist.rewrite(versions, first, hist.next_load_id() - 1)
    hist.mark_loads(marks, completed_at)


def run_feed_load(wh: Warehouse, datasets: DataFrame, files: DataFrame, book_rows: DataFrame, source_systems: DataFrame,
                  dataset_id: int) -> HistoryTable:
    """Load a file feed's new files end to end into ``wh``; returns its history table.

    Files loaded before, by name, are skipped; new ones continue the load numbers. The
    first file of all gives the table its columns."""
    cfg = feed_config(datasets, dataset_id)
    listed = FL.list_files(datasets, files).where(F.col("dataset_id") == dataset_id)
    again, top = wh.exists(cfg.stg_name), 0
    if again:
        loaded = wh.read(f"{cfg.psa_name}__loads", LOADS_SCHEMA)
        top = loaded.agg(F.max("load_id")).first()[0] or 0
        listed = listed.join(loaded.select(F.col("source_file_name").alias("file_name")), "file_name", "left_anti")
        place = F.row_number().over(Window.partitionBy("dataset_id").orderBy("file_name"))
        listed = listed.withColumn("seq", place.cast("int"))
    listed = listed.withColumn("load_id", (F.col("seq") + top).cast("bigint")).checkpoint()
    records = parse_feed(listed)
    columns = [c for c in wh.read(cfg.stg_name).columns if c != "source_file_name"] if again else table_columns(listed, book_rows, dataset_id, records)
    hist = feed_history_table(wh, cfg, columns)
    if not listed.isEmpty():
        load_files(hist, cfg, listed, book_rows, records, columns, source_systems)
    return hist


def _feed_job(spark: SparkSession, root: str, dataset_id: int) -> DataFrame:
    wh = Warehouse(spark, fresh_dir(spark, f"feed-{dataset_id}"))
    ds = read_table(spark, root, "job_datasets")
    hist = run_feed_load(wh, ds, read_table(spark, root, "feed_files"), read_table(spark, root, "book_rows"),
                         read_table(spark, root, "source_systems"), dataset_id)
    return feed_output(hist)


def feed_output(hist: HistoryTable) -> DataFrame:
    """History rows of a feed with the derived current flag, in output column order."""
    cols = [f.name for f in hist.schema.fields if f.name not in ("version_uid", "record_uid", "record_hash", "data_source_id", "load_id", "row_no")]
    return hist.read().select(*H.SYSTEM_COLUMNS, *cols)


def quarantined_files_reload(spark: SparkSession, root: str, dataset_id: int = 5) -> DataFrame:
    """The provider roster's history after its quarantined files were repaired and loaded late."""
    wh = Warehouse(spark, fresh_dir(spark, "feed-repair"))
    ds, files = read_table(spark, root, "job_datasets"), read_table(spark, root, "feed_files")
    books, systems = read_table(spark, root, "book_rows"), read_table(spark, root, "source_systems")
    hist = run_feed_load(wh, ds, files, books, systems, dataset_id)
    cfg = feed_config(ds, dataset_id)
    columns = [c for c in wh.read(cfg.stg_name).columns if c != "source_file_name"]
    reload_repaired(hist, cfg, FL.list_files(ds, files).where(F.col("dataset_id") == dataset_id), books, columns, systems)
    return feed_output(hist)


def roster_current_view(spark: SparkSession, root: str) -> DataFrame:
    """The live version of every provider of the roster feed."""
    hist = provider_roster_feed_load(spark, root)
    cols = [c for c in hist.columns if c not in H.SYSTEM_COLUMNS and c != "source_file_name"]
    return hist.where("is_current").select("source_file_name", "load_id", *cols)


def file_retirement(spark: SparkSession, root: str) -> DataFrame:
    """What each listed landing file's load does with it afterwards."""
    listed = FL.list_files(read_table(spark, root, "job_datasets"), read_table(spark, root, "feed_files"))
    return retirement(listed, FD.conformance(listed, read_table(spark, root, "book_rows")))


def feed_loads_by_day(spark: SparkSession, root: str) -> DataFrame:
    """All file feeds loaded day after day, each run with the files that arrived that day.

    Every run is a fresh start that finds only its own day's files and the tables that
    earlier runs left."""
    wh = Warehouse(spark, fresh_dir(spark, "feeds-by-day"))
    ds, files = read_table(spark, root, "job_datasets"), read_table(spark, root, "feed_files")
    books, systems = read_table(spark, root, "book_rows"), read_table(spark, root, "source_systems")
    day = F.to_date("modified_at")
    # The driver sees days and dataset numbers only.
    days = FL.list_files(ds, files.drop("body")).groupBy("dataset_id").agg(F.array_sort(F.collect_set(day)).alias("days")).collect()

    def load(feed: Row) -> DataFrame:
        for d in feed.days:
            hist = run_feed_load(wh, ds, files.where(day == F.lit(d)), books, systems, feed.dataset_id)
        columns = ["source_file_name", "load_id", "record_uid", "record_hash", "data_source_id", "is_current"]
        return hist.read().select(F.lit(feed.dataset_id).alias("dataset_id"), *columns)

    # Feeds share no tables, so each goes through its days beside the others.
    with ThreadPoolExecutor() as pool:
        return reduce(DataFrame.unionByName, pool.map(load, days))


def provider_roster_feed_load(spark: SparkSession, root: str) -> DataFrame:
    """The provider roster feed loaded file by file into history."""
    return _feed_job(spark, root, 5)


def lab_roster_feed_load(spark: SparkSession, root: str) -> DataFrame:
    """The keyless lab roster feed loaded into history."""
    return _feed_job(spark, root, 6)


def eligibility_workbook_load(spark: SparkSession, root: str) -> DataFrame:
    """The eligibility workbook feed loaded into history with its composite key."""
    return _feed_job(spark, root, 7)


def eligibility_adj_workbook_load(spark: SparkSession, root: str) -> DataFrame:
    """The keyless eligibility adjustment workbooks loaded into history."""
    return _feed_job(spark, root, 8)

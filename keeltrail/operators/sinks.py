"""Destination tables: stage, history, change log and registry as Parquet folders.

Layout under a warehouse root (one folder per table, named as the dataset's
``STG_``/``PSA_`` names):

* a **stage** is replaced whole on each load (``overwrite``);
* a **history** is append-only, one ``load_id=<n>`` folder per load, plus a
  ``<name>__loads`` table listing completed loads. Readers see completed
  loads only and derive ``is_current``; a retried load overwrites its own
  folder (dynamic partition overwrite), so a stopped load never shows
  half-written and never doubles. Corrections and purges write a range of
  loads anew into a folder of its own, listed in ``<name>__rewrites``;
* the **change log** is append-only events (open, complete) folded on read;
* the **registry** is rewritten from a checkpointed upsert.

Data never passes through the driver: writes are DataFrame writes, and the
driver only handles names, ids and versions.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keeltrail.operators import control as CT
from keeltrail.operators.history import flag_current

HISTORY_SYSTEM_FIELDS = [
    T.StructField("version_uid", T.StringType()),
    T.StructField("record_uid", T.StringType()),
    T.StructField("record_hash", T.StringType()),
    T.StructField("data_source_id", T.IntegerType()),
]

LOG_SCHEMA = T.StructType([
    T.StructField("change_log_id", T.LongType()),
    T.StructField("database_name", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("change_version", T.LongType()),
    T.StructField("opened_at", T.TimestampNTZType()),
    T.StructField("completed_at", T.TimestampNTZType()),
    T.StructField("load_id", T.LongType()),
])

LOADS_SCHEMA = T.StructType([
    T.StructField("load_id", T.LongType()),
    T.StructField("completed_at", T.TimestampNTZType()),
    T.StructField("source_file_name", T.StringType()),
    # What becomes of the source file now that its load is committed.
    T.StructField("file_action", T.StringType()),
    T.StructField("target_path", T.StringType()),
    T.StructField("rows_read", T.LongType()),
    T.StructField("rows_rejected", T.LongType()),
])


REWRITES_SCHEMA = T.StructType([
    T.StructField("rewrite_id", T.LongType()),
    T.StructField("first_load", T.LongType()),
    T.StructField("last_load", T.LongType()),
    T.StructField("folder", T.StringType()),
])


class Warehouse:
    """Parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _fs_path(self, name: str):
        jvm = self.spark._jvm
        p = jvm.org.apache.hadoop.fs.Path(self.path(name))
        return p.getFileSystem(self.spark._jsc.hadoopConfiguration()), p

    def exists(self, name: str) -> bool:
        fs, p = self._fs_path(name)
        return bool(fs.exists(p))

    def create(self, name: str, schema: T.StructType, partition_by: list[str] | None = None) -> bool:
        """Create an empty table if it does not exist; True when created."""
        if self.exists(name):
            return False
        w = self.spark.createDataFrame([], schema).write.mode("ignore")
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(self.path(name))
        return True

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        r = self.spark.read
        if schema is not None:
            r = r.schema(schema)
        return r.parquet(self.path(name))

    def overwrite(self, name: str, df: DataFrame) -> None:
        """Replace a table's content (stage reload); never appends."""
        df.write.mode("overwrite").parquet(self.path(name))

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows, matching columns by name; columns the table lacks are an error.

        No rows write nothing."""
        if self.exists(name):
            cols = self.read(name).columns
            if unknown := set(df.columns) - set(cols):
                raise ValueError(f"table {name} has no columns {sorted(unknown)}")
            df = df.select(*cols)
            if df.isEmpty():
                return
        df.write.mode("append").parquet(self.path(name))


class HistoryTable:
    """An append-only, load-partitioned history with a completed-loads list."""

    def __init__(self, wh: Warehouse, name: str, source_schema: T.StructType, order: list[str] | None = None):
        self.wh = wh
        self.name = name
        self.order = list(order or [])
        self.schema = T.StructType(HISTORY_SYSTEM_FIELDS + list(source_schema.fields) + [T.StructField("load_id", T.LongType())])

    @property
    def loads_name(self) -> str:
        return f"{self.name}__loads"

    def create(self) -> bool:
        made = self.wh.create(self.name, self.schema, ["load_id"])
        self.wh.create(self.loads_name, LOADS_SCHEMA)
        return made

    @property
    def rewrites_name(self) -> str:
        return f"{self.name}__rewrites"

    def widened(self, source_schema: T.StructType) -> HistoryTable:
        """This table with the columns of ``source_schema`` that it lacks; rows already stored have null there."""
        known = self.schema.fieldNames()
        own = [f for f in self.schema.fields[len(HISTORY_SYSTEM_FIELDS):] if f.name != "load_id"]
        return HistoryTable(self.wh, self.name, T.StructType([*own, *(f for f in source_schema if f.name not in known)]), self.order)

    def completed_loads(self) -> DataFrame:
        return self.wh.read(self.loads_name, LOADS_SCHEMA)

    def next_load_id(self) -> int:
        top = self.completed_loads().agg(F.max("load_id")).first()[0]
        return int(top or 0) + 1

    def is_complete(self, load_id: int) -> bool:
        return not self.completed_loads().where(F.col("load_id") == load_id).isEmpty()

    def write_load(self, load_id: int, versions: DataFrame, completed_at: dt.datetime | None = None, complete: bool = True) -> None:
        """Write one load's versions into its own folder, then mark it complete.

        A completed load is never written again."""
        if self.is_complete(load_id):
            raise ValueError(f"load {load_id} of {self.name} is complete")
        cols = [f.name for f in self.schema.fields]
        rows = versions.withColumn("load_id", F.lit(load_id).cast("bigint")).select(*cols)
        # Even out output files; adaptive execution sizes the partitions.
        (
            rows.hint("rebalance").write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("load_id")
            .parquet(self.wh.path(self.name))
        )
        if complete:
            self.mark_complete(load_id, completed_at)

    def write_loads(self, versions: DataFrame, completed_at: dt.datetime | None = None, loads: DataFrame | None = None) -> None:
        """Write versions of many loads at once (each to its folder), then mark them complete.

        ``loads`` (``load_id`` and any other columns of the completed-loads list) lists the
        loads, also those without versions, and must not read this history's versions; by
        default it is the loads of ``versions``. Completed loads are refused."""
        loads = (versions.select("load_id") if loads is None else loads).distinct()
        self.write_versions(versions, loads)
        self.mark_loads(loads, completed_at)

    def write_versions(self, versions: DataFrame, loads: DataFrame) -> None:
        """Write versions of ``loads``, each to its folder; they stay unseen until ``mark_loads``."""
        if not loads.join(self.completed_loads(), "load_id", "left_semi").isEmpty():
            raise ValueError(f"some of these loads of {self.name} are complete")
        cols = [f.name for f in self.schema.fields]
        # Rebalancing on load_id gives each load folder few files; adaptive
        # execution splits a load too large for one task.
        versions.select(*cols).hint("rebalance", "load_id").write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy("load_id").parquet(self.wh.path(self.name))

    def _mark(self, loads: DataFrame, completed_at: dt.datetime | None) -> None:
        known = loads.withColumn("completed_at", F.lit(completed_at).cast("timestamp_ntz"))
        fields = [F.col(f.name) if f.name in known.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in LOADS_SCHEMA.fields]
        self.wh.append(self.loads_name, known.select(*fields))

    def mark_loads(self, loads: DataFrame, completed_at: dt.datetime | None = None) -> None:
        """List loads as complete, or once more after their content was corrected."""
        self._mark(loads.distinct(), completed_at)

    def mark_complete(self, load_id: int, completed_at: dt.datetime | None = None, rows_read: int | None = None) -> None:
        self._mark(self.wh.spark.createDataFrame([(int(load_id), rows_read)], "load_id long, rows_read long"), completed_at)

    def rewrite(self, versions: DataFrame, first_load: int, last_load: int) -> None:
        """Replace all stored versions of the completed loads ``first_load`` to ``last_load``.

        The new rows go to a folder of their own, in few files. Readers see the old rows
        until that folder is listed and only the new ones afterwards, so a rewrite that is
        stopped changes nothing. The replaced files are left in place."""
        folder = f"{self.name}__rewrite_{uuid.uuid4().hex}"
        versions.select(*self.schema.fieldNames()).hint("rebalance").write.parquet(self.wh.path(folder))
        row = (len(self._rewrites()) + 1, int(first_load), int(last_load), folder)
        self.wh.append(self.rewrites_name, self.wh.spark.createDataFrame([row], REWRITES_SCHEMA).coalesce(1))

    def _rewrites(self) -> list[Row]:
        """Rewritten ranges of loads, oldest first: one small row for each correction or purge."""
        if not self.wh.exists(self.rewrites_name):
            return []
        return self.wh.read(self.rewrites_name, REWRITES_SCHEMA).orderBy("rewrite_id").collect()

    def versions(self) -> DataFrame:
        """Stored versions of completed loads (partially written loads are invisible)."""
        data = self.wh.read(self.name, self.schema)
        done = self.completed_loads().select("load_id").distinct()
        parts = [data.join(done, "load_id", "left_semi")]
        for r in self._rewrites():
            elsewhere = ~F.col("load_id").between(r.first_load, r.last_load)
            parts = [p.where(elsewhere) for p in parts] + [self.wh.read(r.folder, self.schema)]
        return reduce(DataFrame.unionByName, parts)

    def read(self) -> DataFrame:
        """Completed versions with the derived ``is_current`` flag."""
        return flag_current(self.versions(), self.order)

    def current(self) -> DataFrame:
        return self.read().where("is_current")


class ChangeLog:
    """Append-only change log: an open event before a load, a completion after."""

    def __init__(self, wh: Warehouse, name: str = "CHANGE_LOG"):
        self.wh = wh
        self.name = name
        wh.create(name, LOG_SCHEMA)

    def seed(self, log: DataFrame) -> None:
        """Start from an existing log (one row per entry)."""
        self.wh.append(self.name, log.withColumn("load_id", F.lit(None).cast("bigint")).select(*LOG_SCHEMA.fieldNames()))

    def events(self) -> DataFrame:
        return self.wh.read(self.name, LOG_SCHEMA)

    def entries(self) -> DataFrame:
        ev = self.events()
        folded = CT.fold_log_events(ev)
        loads = ev.groupBy("change_log_id").agg(F.max("load_id").alias("load_id"))
        return folded.join(loads, "change_log_id")

    def open(self, database: str, table: str, version: int | None, opened_at: dt.datetime, load_id: int | None = None) -> int:
        top = self.events().agg(F.max("change_log_id")).first()[0]
        new_id = int(top or 0) + 1
        row = self.wh.spark.createDataFrame([(new_id, database, table, version, opened_at, None, load_id)], LOG_SCHEMA)
        self.wh.append(self.name, row)
        return new_id

    def complete(self, change_log_id: int, completed_at: dt.datetime) -> None:
        row = self.wh.spark.createDataFrame([(int(change_log_id), None, None, None, None, completed_at, None)], LOG_SCHEMA)
        self.wh.append(self.name, row)

    def previous_version(self, database: str, table: str) -> int | None:
        prev = CT.previous_versions(self.entries()).where((F.col("database_name") == database) & (F.col("table_name") == table))
        r = prev.first()
        return None if r is None or r.previous_version is None else int(r.previous_version)

    def open_entry_for_load(self, database: str, table: str) -> tuple[int, int] | None:
        """An entry this job opened for a load that never completed: ``(id, load_id)``."""
        e = self.entries().where(
            (F.col("database_name") == database) & (F.col("table_name") == table) & F.col("completed_at").isNull() & F.col("load_id").isNotNull()
        ).orderBy(F.col("change_log_id").desc()).first()
        return None if e is None else (int(e.change_log_id), int(e.load_id))


class Registry:
    """The table registry: one entry per dataset, get-or-create with batch size."""

    def __init__(self, wh: Warehouse, name: str = "TABLE_REGISTRY"):
        self.wh = wh
        self.name = name
        self.schema = T.StructType([
            T.StructField("logical_id", T.IntegerType()),
            T.StructField("stg_table_name", T.StringType()),
            T.StructField("psa_table_name", T.StringType()),
            T.StructField("batch_size", T.IntegerType()),
        ])
        wh.create(name, self.schema)

    def seed(self, registry: DataFrame) -> None:
        self.wh.append(self.name, registry.select(*self.schema.fieldNames()))

    def read(self) -> DataFrame:
        return self.wh.read(self.name, self.schema)

    def upsert(self, wanted: DataFrame) -> DataFrame:
        """Insert missing entries and save changed batch sizes (null-safe)."""
        new = CT.registry_upsert(self.read(), wanted).checkpoint()
        self.wh.overwrite(self.name, new)
        return self.read()

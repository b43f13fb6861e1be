"""Taking over a history that another program kept, and loading on from it.

Such a table marks each record's live version with a stored flag and has 20-byte
binary ids, but no load numbers. It is taken over whole as load 0. The flag is kept as
an ordering column, so that a flagged version follows the expired ones of its load,
and later loads continue from it like from any other.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keeltrail.functions.fingerprint import with_fingerprints
from keeltrail.operators import history as H
from keeltrail.operators.lookup import stamp_data_source
from keeltrail.operators.sinks import HistoryTable, Warehouse

ORDER = ["was_current", "extracted_at"]
COMPLETED = dt.datetime(2027, 1, 1, 2, 40, 0)


def current_conflicts(old: DataFrame) -> DataFrame:
    """Records of the old table that do not have exactly one live version, with their number."""
    live = old.groupBy(F.lower(F.hex("record_uid")).alias("record_uid")).agg(F.sum(F.col("is_current").cast("long")).alias("current_versions"))
    return live.where("current_versions <> 1")


def take_over(wh: Warehouse, name: str, old: DataFrame, columns: T.StructType) -> HistoryTable:
    """A history table ``name`` that holds every version of ``old`` as load 0.

    ``old`` has ``version_uid``, ``record_uid`` and ``record_hash`` as binaries,
    ``data_source_id``, ``is_current`` (1 or 0) and ``columns``. Ids become lower-case hex.
    Records without exactly one live version are written to ``<name>__conflicts``."""
    order = [T.StructField("was_current", T.IntegerType()), T.StructField("extracted_at", T.TimestampNTZType())]
    hist = HistoryTable(wh, name, T.StructType([*columns.fields, *order]), ORDER)
    hist.create()
    ids = [F.lower(F.hex(c)).alias(c) for c in ("version_uid", "record_uid", "record_hash")]
    rows = old.select(*ids, "data_source_id", F.col("is_current").cast("int").alias("was_current"),
                      F.lit(None).cast("timestamp_ntz").alias("extracted_at"), *columns.fieldNames())
    wh.overwrite(f"{name}__conflicts", current_conflicts(old))
    hist.write_load(0, rows, COMPLETED)
    return hist


def read_history(hist: HistoryTable) -> DataFrame:
    """All versions with ``is_current``; a version taken over as expired never becomes live."""
    return hist.read().withColumn("is_current", F.col("is_current") & (F.col("was_current") == 1))


def continue_history(hist: HistoryTable, rows: DataFrame, keys: list[str], columns: list[str], source_types: dict[str, str],
                     source_systems: DataFrame, source_name: str) -> None:
    """Apply extracted ``rows`` (with ``extracted_at``) as the next load."""
    load_id = (hist.completed_loads().agg(F.max("load_id")).first()[0] or 0) + 1
    batch = with_fingerprints(rows, keys, columns, source_types=source_types).select(
        "record_uid", "record_hash", F.lit(load_id).cast("long").alias("load_id"), F.lit(1).alias("was_current"), "extracted_at", *columns
    )
    current = H.current_for_batch(hist.versions().where("was_current = 1"), batch, ORDER)
    new, _ = H.apply_batch(current, batch, ORDER)
    new = stamp_data_source(H.with_version_uid(new, ORDER), source_systems, source_name)
    hist.write_load(load_id, new, COMPLETED)

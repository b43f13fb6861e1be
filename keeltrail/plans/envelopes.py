"""Changed rows handed to a consumer as JSON envelopes, deletes included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keeltrail.operators.sinks import ChangeLog, Warehouse
from keeltrail.plans.sources import ENVELOPE_CLOCK, envelope
from keeltrail.session import fresh_dir, read_table
from keeltrail.sources import changes as CH


def changed_envelopes(source: DataFrame, changes: DataFrame, since: int | None, keys: list[str], clock: dt.datetime) -> DataFrame:
    """One envelope per record changed after version ``since``: its net change, last version and present row.

    ``record`` is null where the row is gone. Without ``since``, every row is an insert."""
    if since is None:
        ops = CH.initial_change_set(source, keys).withColumn("last_version", F.lit(None).cast("long"))
    else:
        ops = CH.net_change(changes, keys, since).drop("first_version")
    records = envelope(source, clock, keys).select(*keys, "record")
    return ops.join(records, keys, "left").select(
        *keys, "change_op", "last_version", F.lit(clock).cast("timestamp_ntz").alias("change_dt"), F.lit("").alias("metadata"), "record"
    )


def change_envelope_load(spark: SparkSession, root: str, last_read: dt.datetime = dt.datetime(2026, 7, 1)) -> DataFrame:
    """Envelopes of all claims changed since the last run completed before ``last_read``.

    The source's version is logged before the read and completed after the write, so a
    change that arrives in between is handed over again, never missed."""
    wh = Warehouse(spark, fresh_dir(spark, "envelopes"))
    log = ChangeLog(wh)
    log.seed(read_table(spark, root, "load_log").where(F.col("completed_at") < F.lit(last_read)))
    changes = read_table(spark, root, "claim_changes")
    since = log.previous_version("CLMSYS", "claim_src")
    entry = log.open("CLMSYS", "claim_src", changes.agg(F.max("change_version")).first()[0], ENVELOPE_CLOCK)
    wh.append("CLAIM_ENVELOPES", changed_envelopes(read_table(spark, root, "claim_src"), changes, since, ["claim_id"], ENVELOPE_CLOCK))
    log.complete(entry, ENVELOPE_CLOCK)
    return wh.read("CLAIM_ENVELOPES")

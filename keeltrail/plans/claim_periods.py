"""Claim versions in time: when each was valid, and which one held at a given moment.

Extract run k took place at ``FIRST_RUN`` plus k - 1 days. Moments are first turned into
run numbers. What is put in order per claim is then at most a few small rows for each
run, so a claim with very many attachments, changes or versions stays spread out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keeltrail.operators import history as H
from keeltrail.plans.claims import ORDER, claim_history
from keeltrail.session import read_table

FIRST_RUN = "2026-01-01 02:00:00"


def run_time(load_id: Column) -> Column:
    """When a run took place."""
    return F.lit(FIRST_RUN).cast("timestamp_ntz") + F.make_dt_interval(days=(load_id - 1).cast("int"))


def last_run_until(moment: Column, including: bool = True) -> Column:
    """The last run at or before ``moment`` (only before it unless ``including``); below 1 if there is none."""
    day = F.to_date(F.lit(FIRST_RUN).cast("timestamp_ntz"))
    since_midnight = F.expr(f"timestamp_ntz'{FIRST_RUN}' - date_trunc('day', timestamp_ntz'{FIRST_RUN}')")
    moment = moment - since_midnight
    if not including:
        moment = moment - F.expr("interval '0.000001' second")
    return (F.date_diff(F.to_date(moment), day) + 1).cast("long")


def versions_at(rows: DataFrame, moment: str, history: DataFrame, values: list[str]) -> DataFrame:
    """Every row of ``rows`` with the ``values`` of its claim's version that held at ``moment``.

    They are null where the claim has no version that early. No row is lost or repeated."""
    pos = F.struct(*ORDER, "record_hash")
    held = history.groupBy("claim_id", "load_id").agg(F.max_by(F.struct(*values), pos).alias("_version"))
    rows = rows.withColumn("_run", last_run_until(F.col(moment)))
    asked = rows.select("claim_id", "_run", F.lit(None).cast("long").alias("_load"))
    steps = asked.unionByName(held.select("claim_id", F.col("load_id").alias("_run"), F.col("load_id").alias("_load")))
    steps = steps.groupBy("claim_id", "_run").agg(F.max("_load").alias("_load"))
    until = Window.partitionBy("claim_id").orderBy("_run")
    steps = steps.withColumn("_load", F.max("_load").over(until))
    found = steps.join(held.withColumnRenamed("load_id", "_load"), ["claim_id", "_load"]).drop("_load")
    return rows.join(found, ["claim_id", "_run"], "left").select(*[c for c in rows.columns if c != "_run"], *[F.col(f"_version.{v}").alias(v) for v in values])


def attachments_claim_as_of(spark: SparkSession, root: str) -> DataFrame:
    """Every attachment with what its claim looked like when the attachment arrived."""
    attachments = read_table(spark, root, "attach_src").select("claim_id", "attach_no", "attach_dt")
    values = ["load_id", "record_hash", "claim_status", "billed_amt", "paid_amt", "is_current"]
    return versions_at(attachments, "attach_dt", claim_history(spark, root)[0], values)


def validity_periods(history: DataFrame, changes: DataFrame) -> DataFrame:
    """Versions with ``valid_from``, ``valid_to`` and ``end_reason``.

    A version ends with the run that brought the next one, or with the claim's first
    deletion at the source after its own run, whichever came first. Periods exclude their
    end; a version replaced within its own run has an empty one."""
    versions = H.with_next_load(history, ORDER, key="claim_id")
    gone = changes.where("change_op = 'D'").groupBy("claim_id", last_run_until(F.col("commit_ts"), including=False).alias("load_id"))
    no_time = F.lit(None).cast("timestamp_ntz")
    steps = gone.agg(F.min("commit_ts").alias("_gone")).unionByName(history.select("claim_id", "load_id", no_time.alias("_gone")))
    steps = steps.groupBy("claim_id", "load_id").agg(F.min("_gone").alias("_gone"))
    onwards = Window.partitionBy("claim_id").orderBy(F.desc("load_id"))
    steps = steps.withColumn("_gone", F.min("_gone").over(onwards))
    replaced = run_time(F.col("next_load_id"))
    end = F.least(replaced, F.col("_gone"))
    return versions.join(steps, ["claim_id", "load_id"]).select(
        "claim_id", "load_id", *ORDER, "record_hash", run_time(F.col("load_id")).alias("valid_from"), end.alias("valid_to"),
        F.when(end == replaced, "replaced").when(end.isNotNull(), "deleted").alias("end_reason"),
    )


def claims_validity_periods(spark: SparkSession, root: str) -> DataFrame:
    """The period in which each claim version was valid, deletions at the source included."""
    return validity_periods(claim_history(spark, root)[0], read_table(spark, root, "claim_changes"))

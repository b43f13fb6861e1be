"""Change feeds: net change per key, delivery de-duplication, version marks.

A change-tracking feed has one row per committed change of a key, delivered
at least once: exact repeats and re-read copies (a later ``captured_at``)
occur, and rows may arrive late. Everything here is an aggregate keyed by the
record (combined inside each task before the shuffle), so a key that holds a
large share of the feed costs one partial row per task.

Net change rule, per key over the changes that count:

* ``D`` when a change at the highest version is a delete,
* else ``I`` when a change at the lowest version is an insert,
* else ``U``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keeltrail.operators.lookup import as_of_step


def net_change(
    changes: DataFrame,
    keys: Sequence[str] = ("claim_id",),
    since: int | None = None,
    until: int | None = None,
    version: str = "change_version",
    op: str = "change_op",
) -> DataFrame:
    """One row per key with a change in ``(since, until]``: op, first and last version.

    Repeated deliveries of one change do not matter: only the lowest and
    highest versions and the operations at them are used.
    """
    c = changes
    if since is not None:
        c = c.where(F.col(version) > F.lit(since))
    if until is not None:
        c = c.where(F.col(version) <= F.lit(until))
    agg = c.groupBy(*keys).agg(
        F.max(F.struct(F.col(version).alias("v"), (F.col(op) == "D").alias("is_d"))).alias("_last"),
        F.min(F.struct(F.col(version).alias("v"), (F.col(op) != "I").alias("not_i"))).alias("_first"),
    )
    return agg.select(
        *keys,
        F.when(F.col("_last.is_d"), F.lit("D")).when(~F.col("_first.not_i"), F.lit("I")).otherwise(F.lit("U")).alias(op),
        F.col("_first.v").alias("first_version"),
        F.col("_last.v").alias("last_version"),
    )


def initial_change_set(source: DataFrame, keys: Sequence[str] = ("claim_id",)) -> DataFrame:
    """First run: every present key reported as an insert."""
    return source.select(*keys, F.lit("I").alias("change_op"))


def dedup_deliveries(
    changes: DataFrame, keys: Sequence[str] = ("claim_id",), version: str = "change_version"
) -> DataFrame:
    """One row per committed change, with its earliest-captured row's op and commit time."""
    first = F.min(F.struct("captured_at", "change_op", "commit_ts"))
    return changes.groupBy(*keys, version).agg(
        first.alias("_first"),
        F.max("captured_at").alias("last_captured_at"),
        F.count(F.lit(1)).alias("deliveries"),
    ).select(
        *keys,
        version,
        F.col("_first.change_op").alias("change_op"),
        F.col("_first.commit_ts").alias("commit_ts"),
        F.col("_first.captured_at").alias("first_captured_at"),
        "last_captured_at",
        "deliveries",
    )


def missed_changes(changes: DataFrame, runs: DataFrame, keys: Sequence[str] = ("claim_id",), version: str = "change_version") -> DataFrame:
    """Changes whose effect no completed run has read, though later versions were logged.

    ``runs`` holds the completed runs of one table (``change_version``, ``opened_at``,
    ``completed_at``). A run reads the present image of every record with a change above
    the version of the last run completed before it opened, as far as captured by then;
    the first run reads everything. A change captured too late for the run that covered
    its version is missed, unless its record was read at or after its commit for another
    change. Only a record's latest reading matters, so each change needs one lookup: the
    last run that still covers its version.
    """
    log = runs.select("opened_at", "completed_at", F.col("change_version").alias("logged"))
    bounds = log.alias("r").join(log.alias("b"), F.col("b.completed_at") <= F.col("r.opened_at"), "left").groupBy("r.opened_at").agg(
        F.max("b.logged").alias("bound")
    )
    # A run later than another never has a lower bound than it.
    steps = bounds.where("bound is not null").groupBy("bound").agg(F.max("opened_at").alias("last_opened"))
    last_full = bounds.where("bound is null").agg(F.max("opened_at").alias("t")).scalar()
    one = dedup_deliveries(changes, keys, version)
    covered = as_of_step(one, version, steps, "bound", ["last_opened"])
    read = F.when(F.col("last_opened") >= F.col("first_captured_at"), F.col("last_opened"))
    last_read = covered.groupBy(*keys).agg(F.max(read).alias("last_read"))
    logged = one.where(F.col(version) <= runs.agg(F.max("change_version")).scalar())
    return logged.join(last_read, list(keys)).where(
        ~F.coalesce(F.greatest("last_read", last_full) >= F.col("commit_ts"), F.lit(False))
    ).select(*keys, version, "change_op", "commit_ts", "first_captured_at")


def current_version(changes: DataFrame, database: str, version: str = "change_version") -> DataFrame:
    """The database's latest change version: the new high-water mark for a load."""
    return changes.agg(F.max(version).alias("current_version")).select(
        F.lit(database).alias("database_name"), "current_version"
    )


def changed_rows(source: DataFrame, changes: DataFrame, since: int, keys: Sequence[str] = ("claim_id",)) -> DataFrame:
    """Present image of every source row whose key changed after ``since``.

    A semi join: each source row appears once however often its key changed,
    and deleted keys (no source row) drop out.
    """
    changed = changes.where(F.col("change_version") > F.lit(since)).select(*keys)
    return source.join(changed, list(keys), "left_semi")


def fetch_by_key(change_records: DataFrame, source: DataFrame, keys: Sequence[str] = ("claim_id",)) -> DataFrame:
    """Each change record with its present source row; nulls where the row is gone."""
    return change_records.join(source, list(keys), "left")


def key_predicate(record: dict, keys: Sequence[str]) -> Column:
    """``k1 = v1 AND k2 = v2 ...`` for one change record, as a column predicate."""
    pred = None
    for k in keys:
        term = F.col(k) == F.lit(record[k])
        pred = term if pred is None else pred & term
    return pred

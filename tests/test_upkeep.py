"""Upkeep of a history on small tables: corrections, purges, new columns, periods."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from conftest import assert_same
from keeltrail.operators.sinks import HistoryTable, Warehouse
from keeltrail.plans import claim_periods, claims, claims_sql, envelopes, feed_loads as FLD, sources, upkeep
from keeltrail.session import fresh_dir, read_table
from keeltrail.sources import files as FL

NIGHT = dt.datetime(2026, 1, 1, 2)


@pytest.mark.parametrize("job,sql", [
    (claim_periods.attachments_claim_as_of, claims_sql.ATTACHMENTS_CLAIM_AS_OF),
    (claim_periods.claims_validity_periods, claims_sql.CLAIMS_VALIDITY_PERIODS),
    (upkeep.history_retention_purge, claims_sql.HISTORY_RETENTION_PURGE),
], ids=lambda x: getattr(x, "__name__", ""))
def test_matches_sql(spark, root, job, sql):
    assert_same(job(spark, root), sql, root)


def small_history(spark, root, rows):
    """A claims history of (run, claim, status) rows, its source and the rows as a table."""
    source = upkeep.ExtractSource(
        [c for c in claims.claim_columns(spark, root) if c.name in ("claim_id", "claim_status")], read_table(spark, root, "source_systems"), "CLMSYS"
    )
    hist = upkeep.claims_table(spark, source.columns, "small")
    upkeep.load_runs(hist, extracts(spark, rows), source)
    return hist, source


def extracts(spark, rows):
    frame = spark.createDataFrame(rows, "load_id long, claim_id string, claim_status string")
    return frame.withColumn("extracted_at", F.lit(NIGHT).cast("timestamp_ntz"))


def stored(hist):
    return sorted((r.load_id, r.claim_id, r.claim_status, r.is_current) for r in hist.read().collect())


def test_correction_brings_back_hidden_versions_and_drops_undoing_ones(spark, root):
    # Run 2 was faulty: "a" came as X although it had not changed, and "b" did not come at all.
    hist, source = small_history(spark, root, [(1, "a", "A"), (1, "b", "A"), (1, "c", "A"), (2, "a", "X"), (3, "a", "A"), (3, "b", "A"), (3, "c", "B")])
    before = {r.version_uid for r in hist.read().collect()}
    right = extracts(spark, [(2, "a", "A"), (2, "b", "B"), (3, "a", "A"), (3, "b", "A"), (3, "c", "B")])
    want = [(1, "a", "A", True), (1, "b", "A", False), (1, "c", "A", False), (2, "b", "B", False), (3, "b", "A", True), (3, "c", "B", True)]
    for _ in range(2):
        upkeep.replace_runs(hist, right, 2, 2, source)
        assert stored(hist) == want
    ids = [r.version_uid for r in hist.read().collect()]
    assert len(set(ids)) == 6 and len(set(ids) & before) == 4


def test_purge_keeps_current_versions_and_later_loads(spark, root):
    hist, source = small_history(spark, root, [(1, "a", "A"), (1, "b", "A"), (2, "a", "B"), (3, "a", "C")])
    reader = hist.read()
    for _ in range(2):
        upkeep.purge_expired(hist, 2)
        assert stored(hist) == [(1, "b", "A", True), (2, "a", "B", False), (3, "a", "C", True)]
    assert reader.count() == 4  # one who began to read before the purge still can
    upkeep.load_runs(hist, extracts(spark, [(4, "a", "C"), (4, "b", "B")]), source)
    assert stored(hist)[-1] == (4, "b", "B", True) and len(stored(hist)) == 4


def test_new_column_is_null_in_older_rows(spark):
    one = T.StructType([T.StructField("k", T.StringType())])
    hist = HistoryTable(Warehouse(spark, fresh_dir(spark, "widen")), "H", one)
    hist.create()
    row = lambda **more: spark.createDataFrame([{"version_uid": "v", "record_uid": "r", "record_hash": "h", "k": "x"} | more]).withColumn("data_source_id", F.lit(1))
    hist.write_load(1, row())
    wide = hist.widened(T.StructType([*one, T.StructField("new", T.StringType())]))
    wide.write_load(2, row(new="n", record_uid="s"))
    assert sorted((r.load_id, r.k, r.new) for r in wide.read().collect()) == [(1, "x", None), (2, "x", "n")]


def test_periods_end_at_a_deletion_or_the_next_version(spark):
    ntz = lambda day, hour: dt.datetime(2026, 1, day, hour)
    hist = extracts(spark, [(1, "a", "A"), (3, "a", "B"), (1, "b", "A"), (4, "b", "B"), (2, "c", "A")]).withColumn("record_hash", F.col("claim_status"))
    changes = spark.createDataFrame(
        # A deletion at the very time of a run does not end the version that this run brought.
        [("a", "D", ntz(3, 2)), ("b", "D", ntz(2, 1)), ("b", "D", ntz(2, 1)), ("b", "D", ntz(3, 1)), ("c", "D", ntz(2, 2)), ("c", "U", ntz(5, 0))],
        "claim_id string, change_op string, commit_ts timestamp_ntz",
    )
    got = {(r.claim_id, r.load_id): (r.valid_to, r.end_reason) for r in claim_periods.validity_periods(hist, changes).collect()}
    assert got == {
        ("a", 1): (ntz(3, 2), "replaced"), ("a", 3): (None, None), ("b", 1): (ntz(2, 1), "deleted"), ("b", 4): (None, None), ("c", 2): (None, None),
    }


def test_envelopes_hold_every_changed_claim(spark, root):
    rows = {r.claim_id: r for r in envelopes.change_envelope_load(spark, root).collect()}
    present = {r.claim_id: json.loads(r.record) for r in sources.json_envelope(spark, root).collect()}
    log = read_table(spark, root, "load_log").where("database_name = 'CLMSYS' and table_name = 'claim_src' and completed_at < '2026-07-01'")
    since = log.agg(F.max("change_version")).first()[0]
    last = dict(read_table(spark, root, "claim_changes").where(F.col("change_version") > since).groupBy("claim_id").agg(F.max("change_version")).collect())
    assert {k: r.last_version for k, r in rows.items()} == last
    assert all((json.loads(r.record) if r.record else None) == present.get(k) for k, r in rows.items())
    assert {"I", "U", "D"} == {r.change_op for r in rows.values()}


def test_repaired_files_load_in_their_own_place(spark, root):
    """The same history as if the headers had been right from the start."""
    ds, files = read_table(spark, root, "job_datasets"), read_table(spark, root, "feed_files")
    books, systems = read_table(spark, root, "book_rows"), read_table(spark, root, "source_systems")
    listed = FL.list_files(ds, files).where("dataset_id = 5")
    names = FLD.table_columns(listed, books, 5, FLD.parse_feed(listed))
    heads = FLD.FD.repaired_names(listed, books, FLD.parse_feed(listed), names).collect()
    assert heads
    fixed = spark.createDataFrame([(r.file_id, "|".join(r.repaired)) for r in heads], "file_id long, line string")
    right = files.join(fixed, "file_id", "left").withColumn(
        "body", F.when(F.col("line").isNull(), F.col("body")).otherwise(F.regexp_replace(F.col("body").cast("string"), "^[^\\r\\n]*", F.col("line")).cast(files.schema["body"].dataType))
    ).select(*files.columns)
    want = FLD.feed_output(FLD.run_feed_load(Warehouse(spark, fresh_dir(spark, "right")), ds, right, books, systems, 5)).drop("version_uid")
    got = FLD.quarantined_files_reload(spark, root)
    assert got.select("version_uid").distinct().count() == got.count()
    key = lambda df: sorted(map(repr, df.collect()))
    assert key(got.drop("version_uid")) == key(want)

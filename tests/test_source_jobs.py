"""Catalog, change-feed, control and extract-form jobs against independent SQL."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from conftest import assert_same, sql_rows
from keeltrail.plans import sources, sources_sql
from keeltrail.sources.changes import missed_changes

NAMES = [n for n in dir(sources_sql) if n.isupper() and not n.startswith("_") and hasattr(sources, n.lower())]


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql(spark, root, name):
    assert_same(getattr(sources, name.lower())(spark, root), getattr(sources_sql, name), root)


def test_descriptors_json_parses_to_catalog(spark, root):
    got = {(r.schema_name, r.table_name): json.loads(r.descriptors) for r in sources.descriptors_json(spark, root).collect()}
    want = {}
    for row in sql_rows(sources_sql.CATALOG_COLUMNS + " ORDER BY column_id", root,
                        ["schema_name", "table_name", "column_id", "column_name", "data_type", "length", "precision", "scale"]):
        d = dict(zip(["column_id", "column_name", "data_type", "length", "precision", "scale"], row[2:]))
        want.setdefault(row[:2], []).append({k: ("None" if v is None else str(v)) for k, v in d.items()})
    assert got == want


def test_json_envelope_round_trips(spark, root):
    env = sources.json_envelope(spark, root)
    src = {r.claim_id: r for r in spark.read.parquet(f"{root}/claim_src.parquet").collect()}
    rows = env.collect()
    assert len(rows) == len(src)
    for r in rows:
        rec = json.loads(r.record)
        s = src[r.claim_id]
        assert set(rec) == set(s.asDict())
        assert r.metadata == "" and str(r.change_dt) == "2027-01-01 00:00:00"
        assert rec["remarks"] == s.remarks and rec["member_id"] == s.member_id
        assert (rec["billed_amt"] is None) == (s.billed_amt is None)
        if s.billed_amt is not None:
            assert abs(float(rec["billed_amt"]) - float(s.billed_amt)) < 1e-9
        assert rec["is_adjusted"] == s.is_adjusted
        assert rec["received_dt"].startswith(s.received_dt.strftime("%Y-%m-%dT%H:%M:%S.")) and len(rec["received_dt"]) == 23


def test_version_uid_unique_hex(spark, root):
    df = sources.version_uid(spark, root)
    n = df.count()
    assert df.select("version_uid").distinct().count() == n
    assert df.where(~df.version_uid.rlike("^[0-9a-f]{40}$")).count() == 0
    later = sources.version_uid(spark, root, load_id=2)
    assert df.join(later, "version_uid").count() == 0


def test_deleted_but_current(spark, root):
    out = {r.claim_id: r for r in sources.deleted_but_current(spark, root).collect()}
    src = {r.claim_id for r in spark.read.parquet(f"{root}/claim_src.parquet").select("claim_id").collect()}
    assert out, "expected some deleted claims still current"
    assert not (set(out) & src), "a claim still in the source is not deleted"


def test_missed_changes_of_made_up_runs(spark):
    t = lambda day, hour=0: dt.datetime(2026, 1, day, hour)
    runs = spark.createDataFrame([(10, t(1), t(1, 1)), (20, t(2), t(2, 1)), (30, t(3), t(3, 1))], "change_version long, opened_at timestamp_ntz, completed_at timestamp_ntz")
    changes = [
        ("on time", 15, "U", t(1, 5), t(1, 6)),
        ("late", 16, "U", t(1, 5), t(3, 6)),
        ("late", 16, "U", t(1, 5), t(4)),
        ("made good", 17, "U", t(1, 5), t(3, 6)), ("made good", 25, "D", t(2, 5), t(2, 6)),
        ("before all", 5, "I", t(1) - dt.timedelta(1), t(5)),
        ("to come", 31, "U", t(3, 5), t(3, 6)),
    ]
    feed = spark.createDataFrame(changes, "claim_id string, change_version long, change_op string, commit_ts timestamp_ntz, captured_at timestamp_ntz")
    assert [tuple(r) for r in missed_changes(feed, runs).collect()] == [("late", 16, "U", t(1, 5), t(3, 6))]
    assert missed_changes(feed, runs.limit(0)).count() == 0

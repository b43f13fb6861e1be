"""Claims history jobs against independent SQL over the same tables."""

from __future__ import annotations

import pytest

from conftest import assert_same
from keeltrail.plans import claims
from keeltrail.plans import claims_sql as Q

CASES = [
    (claims.history_merge, Q.HISTORY_MERGE),
    (claims.filter_current, Q.FILTER_CURRENT),
    (claims.history_as_of, Q.HISTORY_AS_OF),
    (claims.history_changes_between, Q.HISTORY_CHANGES_BETWEEN),
    (claims.history_reversions, Q.HISTORY_REVERSIONS),
    (claims.join_current_versions, Q.JOIN_CURRENT_VERSIONS),
    (claims.join_new_or_changed, Q.JOIN_NEW_OR_CHANGED),
    (claims.join_superseded, Q.JOIN_SUPERSEDED),
    (claims.join_expire_versions, Q.JOIN_EXPIRE_VERSIONS),
    (claims.history_load_report, Q.HISTORY_LOAD_REPORT),
    (claims.history_column_changes, Q.HISTORY_COLUMN_CHANGES),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, root, job, sql):
    assert_same(job(spark, root), sql, root)


def test_one_current_version_per_claim(spark, root):
    hist = claims.history_merge(spark, root)
    from pyspark.sql import functions as F

    bad = hist.groupBy("record_uid").agg(F.sum(F.col("is_current").cast("int")).alias("n")).where("n <> 1")
    assert bad.count() == 0


def test_as_of_last_run_equals_current(spark, root):
    cur = claims.filter_current(spark, root).select("claim_id", "record_hash", "load_id")
    view = claims.history_as_of(spark, root, k=10_000).select("claim_id", "record_hash", "load_id")
    assert cur.exceptAll(view).count() == 0 and view.exceptAll(cur).count() == 0

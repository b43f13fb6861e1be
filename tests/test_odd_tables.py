"""Key jobs on the small tables with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from conftest import assert_same
from keeltrail.plans import claims, claims_sql, feed_loads, feeds, feeds_sql, sources, sources_sql, table_loads, table_loads_sql
from test_feed_loads import replay

ODD = os.path.join(os.environ["TEST_DATA_DIR"], "odd")

CASES = [
    (claims.history_merge, claims_sql.HISTORY_MERGE),
    (claims.history_reversions, claims_sql.HISTORY_REVERSIONS),
    (claims.join_expire_versions, claims_sql.JOIN_EXPIRE_VERSIONS),
    (table_loads.claims_incremental_history_load, table_loads_sql.CLAIMS_INCREMENTAL_HISTORY_LOAD),
    (table_loads.stage_to_history, table_loads_sql.STAGE_TO_HISTORY),
    (sources.scan_change_feed, sources_sql.SCAN_CHANGE_FEED),
    (sources.change_feed_dedup, sources_sql.CHANGE_FEED_DEDUP),
    (sources.record_hash, sources_sql.RECORD_HASH),
    (sources.table_registry_upsert, sources_sql.TABLE_REGISTRY_UPSERT),
    (feeds.scan_workbook, feeds_sql.SCAN_WORKBOOK),
    (feeds.file_schema_conformance, feeds_sql.FILE_SCHEMA_CONFORMANCE),
]


@pytest.mark.skipif(not os.path.isdir(ODD), reason="no odd tables")
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, job, sql):
    assert_same(job(spark, ODD), sql, ODD)


@pytest.mark.skipif(not os.path.isdir(ODD), reason="no odd tables")
@pytest.mark.parametrize("job,dataset_id", [
    (feed_loads.provider_roster_feed_load, 5),
    (feed_loads.lab_roster_feed_load, 6),
    (feed_loads.eligibility_workbook_load, 7),
])
def test_feed_load_matches_replay(spark, job, dataset_id):
    want, table = replay(ODD, dataset_id)
    cols = ["record_uid", "record_hash", "data_source_id", "is_current", "load_id", "source_file_name", *table]
    assert Counter(tuple(r) for r in job(spark, ODD).select(*cols).collect()) == want

"""File-feed jobs: SQL for workbook and header jobs, brute force for delimited parsing."""

from __future__ import annotations

from collections import Counter

import pytest

import brute
from conftest import assert_same
from keeltrail.plans import feeds, feeds_sql
from keeltrail.session import read_table
from keeltrail.sources import files as FL

NAMES = [n for n in dir(feeds_sql) if n.isupper() and not n.startswith("_") and hasattr(feeds, n.lower())]


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql(spark, root, name):
    assert_same(getattr(feeds, name.lower())(spark, root), getattr(feeds_sql, name), root)


def _brute_cells(spark, root):
    listed = feeds.listed_files(spark, root).where("source_type = 'csv'")
    out = Counter()
    raw = Counter()
    for r in listed.select("dataset_id", "file_id", "body", "delimiter", "skip_rows").collect():
        delim, skip = r.delimiter or "|", max(r.skip_rows or 0, 0)
        for row_no, name, v in brute.delimited_cells(r.body, delim, skip):
            out[(r.dataset_id, r.file_id, row_no, name, v)] += 1
        recs = brute.split_records(r.body, delim, skip)
        names = brute.normalize(recs[0])
        for i, fields in enumerate(recs[1:], start=1):
            for j, name in enumerate(names):
                if j < len(fields) and fields[j] in brute.NULL_TOKENS:
                    raw[(r.file_id, i, name, fields[j])] += 1
    return listed, out, raw


def test_scan_delimited_matches_brute_force(spark, root):
    _, want, _ = _brute_cells(spark, root)
    got = Counter(tuple(r) for r in feeds.scan_delimited(spark, root).collect())
    assert got == want


@pytest.mark.parametrize("block", [2, 3, 17])
def test_parse_independent_of_block_size(spark, root, block):
    listed, want, _ = _brute_cells(spark, root)
    cells = FL.with_values(FL.delimited_cells(listed, block=block)).select("dataset_id", "file_id", "row_no", "column_name", "value")
    assert Counter(tuple(r) for r in cells.collect()) == want


def test_null_tokens_delimited_part(spark, root):
    listed, _, raw = _brute_cells(spark, root)
    csv_ids = [r.file_id for r in listed.select("file_id").collect()]
    got = Counter(tuple(r) for r in feeds.null_tokens(spark, root).where(f"file_id in ({','.join(map(str, csv_ids))})").collect())
    assert got == raw


def test_file_lineage_counts(spark, root):
    listed, want, _ = _brute_cells(spark, root)
    rows = Counter()
    for (ds, fid, row_no, _, _) in want:
        rows[fid] = max(rows[fid], row_no)
    names = {r.file_id: r.file_name for r in listed.collect()}
    got = {r.source_file_name: r.data_rows for r in feeds.file_lineage(spark, root).collect()}
    for fid, name in names.items():
        assert got[name] == rows.get(fid, 0)


def test_varchar_length_violations_delimited(spark, root):
    _, want, _ = _brute_cells(spark, root)
    expected = {(fid, rn, name) for (ds, fid, rn, name, v) in want
                if ds == 5 and name == "PROVIDER_ID" and v is not None and len(v) > 12}
    got = {(r.file_id, r.row_no, r.column_name) for r in feeds.varchar_length_violations(spark, root).where("dataset_id = 5").collect()}
    assert got == expected


def test_sheet_rows_are_not_broadcast(spark, root):
    """Joined with the listing, the rows of workbooks stay where they are."""
    listed = feeds.listed_files(spark, root).checkpoint()
    cells = FL.workbook_cells(listed, read_table(spark, root, "book_rows"))
    plan = cells._jdf.queryExecution().sparkPlan().toString()
    assert "BuildRight" in plan and "BuildLeft" not in plan

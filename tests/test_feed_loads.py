"""Feed loads against a sequential, file-by-file replay written in plain Python."""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from datetime import datetime

import duckdb
import pytest
from pyspark.sql import functions as F

import brute
from keeltrail.operators.sinks import Warehouse
from keeltrail.plans import feed_loads
from keeltrail.plans.feed_loads import feed_output, run_feed_load
from keeltrail.session import fresh_dir, read_table
from keeltrail.sources.files import list_files

DT_RE = re.compile(r"^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?$")


def _sha1(s: str) -> str:
    return hashlib.sha1(s.encode("utf-8")).hexdigest()


def _q(root, sql):
    con = duckdb.connect()
    for t in ("job_datasets", "feed_files", "book_rows", "source_systems"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con.sql(sql).fetchall()


def _parse_dt(v):
    if v is None or not DT_RE.match(v.strip()):
        return None
    t = v.strip()
    try:
        return datetime.strptime(t, "%Y-%m-%d" if len(t) == 10 else "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def _files(root, dataset_id):
    cfg = _q(root, f"SELECT source_type, path, coalesce(skip_rows, 0), coalesce(delimiter, '|'), primary_key, vendor_name "
                   f"FROM job_datasets WHERE dataset_id = {dataset_id}")[0]
    kind, path, skip, delim, pk, vendor = cfg
    exts = ("txt", "csv") if kind == "csv" else ("xls", "xlsx", "xlsm", "xlsb", "ods")
    files = sorted(
        (r for r in _q(root, f"SELECT file_id, file_name, body FROM feed_files WHERE folder = '{path}'")
         if "." in r[1] and r[1].rsplit(".", 1)[1] in exts),
        key=lambda r: r[1].encode("utf-8"),
    )
    parsed = []
    for file_id, name, body in files:
        if kind == "csv":
            recs = brute.split_records(body, delim, max(skip, 0))
            header, data = recs[0], list(enumerate(recs[1:], start=1))
        else:
            rows = sorted(_q(root, f"SELECT row_no, cells FROM book_rows WHERE file_id = {file_id} AND sheet_pos = 0"))
            hrow = skip if skip > 0 else 0
            header = next((c for r, c in rows if r == hrow), None)
            data = [(r, c) for r, c in rows if r > hrow]
            if skip < 0:
                data = data[: max(len(data) + skip, 0)]
        parsed.append((file_id, name, brute.normalize(header), data))
    sid = _q(root, f"SELECT min(data_source_id) FROM source_systems WHERE data_source_name = upper('{vendor}')")[0][0]
    return parsed, pk or [], sid


def replay(root, dataset_id):
    """History rows (without version ids) after loading the feed's files one by one."""
    parsed, keys, sid = _files(root, dataset_id)
    table = parsed[0][2]
    current, seen, out = {}, set(), []
    for load_id, (file_id, name, names, data) in enumerate(parsed, start=1):
        if set(names) != set(table):
            continue
        done_in_load = set()
        for _, fields in data:
            vals = {}
            for j, n in enumerate(names):
                v = fields[j] if j < len(fields) else None
                vals[n] = None if v is None or v in brute.NULL_TOKENS else v
            row = tuple(vals[c] for c in table)
            h = _sha1("".join(v or "" for v in row))
            if keys:
                k0 = keys[0]
                if vals[k0["column_name"]] is None:
                    continue
                bad = False
                key_text = ""
                for k in keys:
                    v = vals[k["column_name"]]
                    if k["length"] is not None and v is not None and len(v) > k["length"]:
                        bad = True
                    if k["data_type"] == "datetime":
                        d = _parse_dt(v)
                        if d is None:
                            bad = True
                        else:
                            key_text += d.strftime("%Y-%m-%d %H:%M:%S.") + f"{d.microsecond // 1000:03d}"
                    else:
                        key_text += v or ""
                if bad:
                    continue
                uid = _sha1(key_text)
                if (uid, h) in done_in_load:
                    continue
                done_in_load.add((uid, h))
                if current.get(uid, (None,))[0] == h:
                    continue
                current[uid] = (h, len(out))
                out.append([uid, h, sid, False, load_id, name, *row])
            else:
                if h in seen:
                    continue
                seen.add(h)
                out.append([h, h, sid, True, load_id, name, *row])
    for _, idx in current.values():
        out[idx][3] = True
    return Counter(tuple(r) for r in out), table


@pytest.mark.parametrize("job,dataset_id", [
    (feed_loads.provider_roster_feed_load, 5),
    (feed_loads.lab_roster_feed_load, 6),
    (feed_loads.eligibility_workbook_load, 7),
    (feed_loads.eligibility_adj_workbook_load, 8),
])
def test_feed_load_matches_replay(spark, root, job, dataset_id):
    want, table = replay(root, dataset_id)
    df = job(spark, root)
    cols = ["record_uid", "record_hash", "data_source_id", "is_current", "load_id", "source_file_name", *table]
    got = Counter(tuple(r) for r in df.select(*cols).collect())
    assert got == want
    assert df.select("version_uid").distinct().count() == df.count()


def test_roster_current_view(spark, root):
    want, table = replay(root, 5)
    current = Counter((r[5], r[4], *r[6:]) for r in want if r[3])
    got = Counter(tuple(r) for r in feed_loads.roster_current_view(spark, root).select("source_file_name", "load_id", *table).collect())
    assert got == current


@pytest.mark.parametrize("dataset_id", [5, 6])
def test_files_loaded_day_by_day_give_the_same_history(spark, root, dataset_id):
    tables = [read_table(spark, root, n) for n in ("job_datasets", "feed_files", "book_rows", "source_systems")]
    listed = list_files(*tables[:2]).where(F.col("dataset_id") == dataset_id)
    names = [r.file_name for r in listed.select("file_name").orderBy("file_name").collect()]
    results = []
    for days in ([names], [names[:2], names[2:], []]):
        wh = Warehouse(spark, fresh_dir(spark, "days"))
        for day in days:
            hist = run_feed_load(wh, tables[0], tables[1].where(F.col("file_name").isin(day)), *tables[2:], dataset_id)
        results.append(sorted(map(str, feed_output(hist).collect())))
    assert results[0] == results[1] and results[0]


def test_every_row_is_loaded_or_quarantined_and_nothing_is_left_undone(spark, monkeypatch):
    """Two made-up files; the second has a wrong header, and the first run stops before its commit."""
    body = "ID|DAY|N\n1|2026-01-01|a\n|2026-01-01|b\n22|x|c\n333|2026-01-02|d\n1|2026-01-01|a\n"
    key = [("ID", "varchar", 2), ("DAY", "datetime", None)]
    schema = ("dataset_id int, source_type string, path string, skip_rows int, delimiter string, first_row_header boolean, archive_file boolean, archive_file_path string, "
              "delete_file boolean, vendor_name string, process_name string, primary_key array<struct<column_name:string,data_type:string,length:int>>")
    datasets = spark.createDataFrame([(1, "csv", "/in", 0, "|", None, True, "/old", None, "v", "p", key)], schema)
    files = spark.createDataFrame([(1, "/in", "a.txt", body), (2, "/in", "b.txt", "ID|OTHER\n1|2\n"), (3, "/in", "c.txt", "")], "file_id long, folder string, file_name string, body string")
    books = spark.createDataFrame([], "file_id bigint, sheet_pos int, sheet_name string, row_no int, cells array<string>")
    systems = spark.createDataFrame([], "data_source_id int, data_source_name string")
    wh = Warehouse(spark, fresh_dir(spark, "quarantine-test"))

    def stopped(*_):
        raise OSError("stopped before the commit")

    with monkeypatch.context() as m, pytest.raises(OSError):
        m.setattr(feed_loads.HistoryTable, "_mark", stopped)
        run_feed_load(wh, datasets, files, books, systems, 1)
    for _ in range(2):
        hist = run_feed_load(wh, datasets, files, books, systems, 1)
    assert [(r.ID, r.N, r.is_current) for r in hist.read().collect()] == [("1", "a", True)]
    rejected = feed_loads.quarantine(hist, feed_loads.feed_config(datasets, 1)).collect()
    assert sorted((r.file_id, r.row_no or 0, r.column_name or "", r.reason) for r in rejected) == [
        (1, 2, "ID", "null"), (1, 3, "DAY", "type"), (1, 4, "ID", "length"), (2, 0, "", "header"), (3, 0, "", "header")]
    assert [tuple(r) for r in feed_loads.due_file_actions(hist).collect()] == [("a.txt", "archived", "/old/a.txt")]
    assert sorted((r.load_id, r.rows_read, r.rows_rejected) for r in hist.completed_loads().collect()) == [(1, 5, 3), (2, 1, 1), (3, 0, 0)]


def test_file_without_header_row(spark):
    """Made-up records: short ones end in nulls, a longer one rejects its file."""
    schema = ("dataset_id int, source_type string, path string, skip_rows int, delimiter string, first_row_header boolean, archive_file boolean, archive_file_path string, "
              "delete_file boolean, vendor_name string, process_name string, primary_key array<struct<column_name:string,data_type:string,length:int>>")
    datasets = spark.createDataFrame([(1, "csv", "/in", 1, ",", False, None, None, None, "v", "p", None)], schema)
    files = spark.createDataFrame([(1, "/in", "a.txt", "title\n1,2\n3\n1,2\n"), (2, "/in", "b.txt", "title\n1,2\n4,5,6\n"), (3, "/in", "c.txt", "title\n7")],
                                  "file_id long, folder string, file_name string, body string")
    books = spark.createDataFrame([], "file_id bigint, sheet_pos int, sheet_name string, row_no int, cells array<string>")
    hist = run_feed_load(Warehouse(spark, fresh_dir(spark, "bare-test")), datasets, files, books, spark.createDataFrame([], "data_source_id int, data_source_name string"), 1)
    assert sorted((r.load_id, r["0"], r["1"]) for r in hist.read().collect()) == [(1, "1", "2"), (1, "3", None), (3, "7", None)]

"""Hand-written edge cases on small frames built here (all values are made up for the tests)."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

import brute
from keeltrail.functions import fingerprint as FP
from keeltrail.functions import text as TX
from keeltrail.operators import history as H
from keeltrail.sources import changes as CH
from keeltrail.sources import files as FL


def _seq(spark, rows):
    df = spark.createDataFrame(rows, "record_uid string, load_id bigint, t int, record_hash string")
    return {(r.record_uid, r.load_id, r.t): (r.is_version, r.is_current) for r in H.sequence_versions(df, ["t"]).collect()}


def test_reversion_gives_three_versions(spark):
    out = _seq(spark, [("k", 1, 0, "A"), ("k", 2, 0, "B"), ("k", 3, 0, "A")])
    assert out == {("k", 1, 0): (True, False), ("k", 2, 0): (True, False), ("k", 3, 0): (True, True)}


def test_replay_and_repeats_add_nothing(spark):
    out = _seq(spark, [("k", 1, 0, "A"), ("k", 2, 0, "A"), ("k", 2, 1, "B"), ("k", 3, 0, "B")])
    assert out[("k", 2, 0)] == (False, False)
    assert out[("k", 2, 1)] == (True, True)
    assert out[("k", 3, 0)] == (False, False)


def test_versions_inside_one_load(spark):
    out = _seq(spark, [("k", 1, 0, "A"), ("k", 1, 1, "B"), ("k", 1, 2, "A"), ("j", 1, 0, "X")])
    assert [out[("k", 1, i)] for i in range(3)] == [(True, False), (True, False), (True, True)]
    assert out[("j", 1, 0)] == (True, True)


def test_hot_key_matches_single_pass(spark):
    # One record changes in every load, interleaved with quiet ones: the
    # two-level sequencing must equal a plain per-record scan.
    rows, want = [], {}
    prev = {}
    for load in range(1, 60):
        for key in ("hot", f"q{load % 5}"):
            h = f"h{(load * 7) % 3}" if key == "hot" else "same"
            rows.append((key, load, 0, h))
    for key, load, t, h in sorted(rows, key=lambda r: (r[0], r[1])):
        want[(key, load, t)] = prev.get(key) != h
        prev[key] = h
    got = _seq(spark, rows)
    assert {k: v[0] for k, v in got.items()} == want
    currents = [k for k, v in got.items() if v[1]]
    assert len(currents) == len({k[0] for k in got})


def test_apply_batch_expires_replaced_version(spark):
    cur = spark.createDataFrame([("a", "A", 1), ("b", "B", 1)], "record_uid string, record_hash string, load_id bigint")
    batch = spark.createDataFrame([("a", "A2", 2), ("b", "B", 2), ("c", "C", 2)], "record_uid string, record_hash string, load_id bigint")
    new, sup = H.apply_batch(cur, batch)
    assert sorted((r.record_uid, r.record_hash) for r in new.collect()) == [("a", "A2"), ("c", "C")]
    assert [(r.record_uid, r.record_hash) for r in sup.collect()] == [("a", "A")]


def test_compat_collides_safe_does_not(spark):
    df = spark.createDataFrame([("1", "23"), ("12", "3"), ("a", None), ("a", "")], "x string, y string")
    compat = [r[0] for r in df.select(FP.digest([F.col("x"), F.col("y")], FP.COMPAT)).collect()]
    safe = [r[0] for r in df.select(FP.digest([F.col("x"), F.col("y")], FP.SAFE)).collect()]
    assert compat[0] == compat[1] == "40bd001563085fc35165329ea1ff5c5ecbdbbeef"
    assert compat[2] == compat[3]
    assert len(set(safe)) == 4


def test_datetime_and_rowversion_text(spark):
    df = spark.createDataFrame(
        [(dt.datetime(1753, 1, 1), bytearray((2001).to_bytes(8, "big"))), (dt.datetime(9999, 12, 31, 23, 59, 59, 997000), None)],
        "ts timestamp_ntz, rv binary",
    )
    out = df.select(TX.datetime_text("ts").alias("t"), TX.rowversion_hex("rv").alias("r")).collect()
    assert out[0].t == "1753-01-01 00:00:00.000" and out[0].r == "0x00000000000007D1"
    assert out[1].t == "9999-12-31 23:59:59.997" and out[1].r is None


def test_value_text_forms(spark):
    df = spark.createDataFrame([(Decimal("-5.1000"), True, 7, dt.date(2026, 2, 3))], "d decimal(19,4), b boolean, s smallint, x date")
    r = df.select(*TX.frame_texts(df, ["d", "b", "s", "x"])).first()
    assert tuple(r) == ("-5.1000", "1", "7", "2026-02-03")


def test_header_normalization(spark):
    df = spark.createDataFrame([(["id", "name", "name", "", "amt", None, "name"],)], "h array<string>")
    got = df.select(FL.normalize_header(F.col("h"))).first()[0]
    assert got == ["id", "name", "name.1", "Unnamed: 3", "amt", "Unnamed: 5", "name.2"]
    assert got == brute.normalize(["id", "name", "name", "", "amt", None, "name"])


def test_quoting_and_blank_lines(spark):
    body = '\ufeffid|note|amt\r\n1|"a|b"|007\r\n\r\n2|"say ""hi"""|1.50\r\n3|"two\r\nlines"\r\n4|NA| NA \r\n'
    files = spark.createDataFrame([(1, 9, body, "|", 0)], "dataset_id int, file_id bigint, body string, delimiter string, skip_rows int")
    got = sorted(tuple(r) for r in FL.with_values(FL.delimited_cells(files, block=2)).select("row_no", "column_name", "value").collect())
    want = sorted(brute.delimited_cells(body, "|", 0))
    assert got == want
    assert (1, "note", "a|b") in got and (2, "note", 'say "hi"') in got and (3, "note", "two\nlines") in got
    assert (3, "amt", None) in got and (4, "note", None) in got and (4, "amt", " NA ") in got
    assert (1, "amt", "007") in got


def test_quotes_anywhere_equal_a_walk_through_the_text(spark):
    draw = random.Random(9)
    bodies = ['id|n\n1|5" pipe\n2|x\n3|y', 'id|n\n1|"open\n2|x\n\n3|y', 'id|n\n1|"a"b"|"c\n"d|\n2|""\n3|""""', '"id|\n1|2']
    bodies += ["id|n\n" + "".join(draw.choices(['"', '""', "|", "\n", "a", "b ", "\r\n"], k=draw.randint(5, 60))) for _ in range(150)]
    files = spark.createDataFrame([(1, i, b, "|", 0) for i, b in enumerate(bodies)], "dataset_id int, file_id bigint, body string, delimiter string, skip_rows int")
    want = {(i, r, tuple(fields)) for i, b in enumerate(bodies) for r, fields in enumerate(brute.split_records(b, "|", 0), 1)}
    for block in (1, 3, 1000):
        got = {(r.file_id, r.rec, tuple(r.fields)) for r in FL.delimited_records(files, block).collect()}
        assert got == want, (block, sorted(got ^ want)[:4], bodies[min(got ^ want)[0]])


def test_long_footer_leaves_no_rows(spark):
    listed = spark.createDataFrame([(8, 1, -3)], "dataset_id int, file_id bigint, skip_rows int")
    rows = spark.createDataFrame(
        [(1, 0, "S", 0, ["a", "b"]), (1, 0, "S", 1, ["1", "2"]), (1, 0, "S", 2, ["3", "4"])],
        "file_id bigint, sheet_pos int, sheet_name string, row_no int, cells array<string>",
    )
    assert FL.workbook_data_rows(listed, rows).count() == 0


def test_net_change_rules(spark):
    rows = [
        ("a", 1, "I"), ("a", 5, "U"),                # I first -> I
        ("b", 2, "U"), ("b", 9, "D"),                # D last -> D
        ("c", 3, "U"), ("c", 3, "U"), ("c", 4, "U"),  # repeats, all U -> U
        ("d", 7, "U"), ("d", 7, "D"),                # equal version: D wins
        ("e", 6, "U"), ("e", 6, "I"),                # equal first version: I wins
    ]
    df = spark.createDataFrame(rows, "claim_id string, change_version bigint, change_op string")
    got = {r.claim_id: (r.change_op, r.first_version, r.last_version) for r in CH.net_change(df).collect()}
    assert got == {"a": ("I", 1, 5), "b": ("D", 2, 9), "c": ("U", 3, 4), "d": ("D", 7, 7), "e": ("I", 6, 6)}
    windowed = {r.claim_id: r.change_op for r in CH.net_change(df, since=1, until=5).collect()}
    assert windowed == {"a": "U", "b": "U", "c": "U"}


def test_datetime_text_parsing(spark):
    df = spark.createDataFrame([(" 2026-01-05 ",), ("2026-02-30",), ("2026-01-05 10:11:12",), ("01/05/2026",), (None,)], "v string")
    got = [r[0] for r in df.select(FL.parse_datetime_text(F.col("v"))).collect()]
    assert got == [dt.datetime(2026, 1, 5), None, dt.datetime(2026, 1, 5, 10, 11, 12), None, None]

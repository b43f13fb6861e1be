"""Taking over a history with stored flags; the rows are made up for the test."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import types as T

from keeltrail.functions.fingerprint import with_fingerprints
from keeltrail.operators.sinks import Warehouse
from keeltrail.plans import takeover as TO
from keeltrail.session import fresh_dir


def test_takeover_keeps_versions_and_loads_on(spark):
    columns = T.StructType().add("k", "string").add("v", "string")
    rows = [("a", "1", 0), ("a", "2", 0), ("a", "1", 1), ("b", "1", 1), ("two live", "1", 1), ("two live", "2", 1), ("none live", "1", 0)]
    old = with_fingerprints(spark.createDataFrame(rows, "k string, v string, is_current int"), ["k"], ["k", "v"])
    old = old.select(F.unhex(F.sha1(F.concat("record_hash", F.col("is_current").cast("string")))).alias("version_uid"), F.unhex("record_uid").alias("record_uid"),
                     F.unhex("record_hash").alias("record_hash"), F.lit(3).alias("data_source_id"), "is_current", "k", "v")
    wh = Warehouse(spark, fresh_dir(spark, "takeover-test"))
    hist = TO.take_over(wh, "H", old, columns)
    assert sorted(r.current_versions for r in wh.read("H__conflicts").collect()) == [0, 2]
    new = [("a", "1", 1), ("b", "2", 1), ("b", "1", 2), ("b", "1", 2), ("c", "1", 1), ("none live", "1", 1)]
    run = spark.createDataFrame([(k, v, dt.datetime(2026, 1, 1, h)) for k, v, h in new], "k string, v string, extracted_at timestamp_ntz")
    TO.continue_history(hist, run, ["k"], ["k", "v"], {}, spark.createDataFrame([(3, "X")], "data_source_id int, data_source_name string"), "x")
    got = sorted((r.k, r.load_id, r.v, r.is_current) for r in TO.read_history(hist).collect() if r.k != "two live")
    assert got == [("a", 0, "1", False), ("a", 0, "1", True), ("a", 0, "2", False), ("b", 0, "1", False), ("b", 1, "1", True), ("b", 1, "2", False),
                   ("c", 1, "1", True), ("none live", 0, "1", False), ("none live", 1, "1", True)]

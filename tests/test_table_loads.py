"""Table loads against SQL, plus stop-and-resume behaviour of a load."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import assert_same
from keeltrail.operators.sinks import ChangeLog, Registry, Warehouse
from keeltrail.plans import table_loads as TL
from keeltrail.plans import table_loads_sql as Q
from keeltrail.session import fresh_dir, read_table
from keeltrail.sources import catalog as C

NAMES = [n for n in dir(Q) if n.isupper() and not n.startswith("_") and hasattr(TL, n.lower())]


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql(spark, root, name):
    assert_same(getattr(TL, name.lower())(spark, root), getattr(Q, name), root)


def test_stopped_load_is_invisible_then_resumed_once(spark, root):
    wh = Warehouse(spark, fresh_dir(spark, "resume-test"))
    cat = read_table(spark, root, "source_catalog")
    ds = TL._dataset_from_config(spark, root, 1, cat)
    log, reg = ChangeLog(wh), Registry(wh)
    args = (wh, ds, read_table(spark, root, "claim_src"), read_table(spark, root, "claim_changes"), cat,
            read_table(spark, root, "source_systems"), log, reg, TL.OPENED, TL.COMPLETED)
    with pytest.raises(TL.StopAfterHistoryWrite):
        TL.run_table_load(*args, stop_after_history_write=True)
    cols = C.table_columns(cat, ds.schema, ds.table)
    from keeltrail.operators.sinks import HistoryTable

    hist = HistoryTable(wh, ds.psa_name, TL.stage_schema(cols))
    assert hist.read().count() == 0, "a load without its completion must stay invisible"
    assert log.entries().where(F.col("completed_at").isNull()).count() == 1
    TL.run_table_load(*args)
    n = read_table(spark, root, "claim_src").count()
    assert hist.read().count() == n
    assert hist.read().select("record_uid").distinct().count() == n
    entries = log.entries()
    assert entries.count() == 1 and entries.where(F.col("completed_at").isNotNull()).count() == 1
    # A rerun with nothing changed adds no versions.
    TL.run_table_load(*args)
    assert hist.read().count() == n


def test_stop_after_completion_marker_keeps_every_version(spark, root, monkeypatch):
    wh = TL._wh(spark, "late-stop")
    cat = read_table(spark, root, "source_catalog")
    claims = read_table(spark, root, "claim_src").orderBy("claim_id").limit(50)
    ds = TL._dataset_from_config(spark, root, 1, cat)
    log, reg = TL.ChangeLog(wh), TL.Registry(wh)
    load = lambda rows: TL.run_table_load(wh, ds, rows, read_table(spark, root, "claim_changes"), cat, read_table(spark, root, "source_systems"), log, reg, TL.OPENED, TL.COMPLETED)

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(log, "complete", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            load(claims)
    hist = load(claims.withColumn("claim_status", F.lit("99")))
    first = hist.versions().where("load_id = 1").count()
    assert first == 50
    with pytest.raises(ValueError):
        hist.write_load(1, hist.versions())


def test_empty_append_writes_nothing(spark, root):
    wh = Warehouse(spark, fresh_dir(spark, "append-test"))
    src = read_table(spark, root, "claim_src")
    wh.append("T", src)
    wh.append("T", src.limit(0))
    assert wh.read("T").count() == src.count()


def test_sink_create_tables(spark, root):
    got = {(r.table_name, r.column_id): (r.column_name, r.spark_type) for r in TL.sink_create_tables(spark, root).collect()}
    tables = {t for t, _ in got}
    assert tables == {"PSA_CLMSYS_CLAIM_SRC", "PSA_CLMSYS_ATTACH_SRC", "STG_CLMSYS_ATTACH_SRC", "PSA_CLMSYS_PROVIDER_DIM",
                      "STG_CLMSYS_PROVIDER_DIM"}
    assert got[("PSA_CLMSYS_CLAIM_SRC", 1)] == ("version_uid", "string")
    assert got[("PSA_CLMSYS_CLAIM_SRC", 6)] == ("load_id", "bigint")
    assert got[("PSA_CLMSYS_CLAIM_SRC", 7)] == ("claim_id", "string")
    assert got[("STG_CLMSYS_ATTACH_SRC", 9)] == ("row_ver", "binary")
    assert got[("PSA_CLMSYS_CLAIM_SRC", 15)] == ("billed_amt", "decimal(19,4)")

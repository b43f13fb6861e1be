"""Upkeep of a written history: late runs, corrected runs, changed columns, purges.

Corrections and purges write a range of loads anew and make it visible in one step
(``HistoryTable.rewrite``), so readers find the old rows or the new ones, never both.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keeltrail.functions.fingerprint import with_fingerprints
from keeltrail.operators import history as H
from keeltrail.operators.lookup import stamp_data_source
from keeltrail.operators.sinks import HistoryTable, Warehouse
from keeltrail.plans import claims as CL
from keeltrail.session import fresh_dir, read_table
from keeltrail.sources import catalog as C

COMPLETED = dt.datetime(2027, 1, 1, 2, 40, 0)


@dataclass
class ExtractSource:
    """Where extract rows come from: their columns, and the name to look up the data source id."""

    columns: list[C.ColumnInfo]
    systems: DataFrame
    name: str

    def fingerprinted(self, rows: DataFrame, hist: HistoryTable) -> DataFrame:
        """``rows`` with their ids and all source columns of ``hist``; those that the rows lack are null."""
        kinds = {f.name: f.dataType for f in hist.schema}
        names = [c.name for c in self.columns if c.name in kinds]
        rows = rows.select("load_id", *hist.order, *[
            F.col(n) if n in rows.columns else F.lit(None).cast(kinds[n]).alias(n) for n in names
        ])
        return with_fingerprints(rows, C.key_names(self.columns), names, source_types=C.source_types(self.columns))

    def new_versions(self, before: DataFrame, rows: DataFrame, hist: HistoryTable) -> DataFrame:
        """Versions that fingerprinted ``rows`` of one or more runs add after the versions ``before``."""
        new, _ = H.apply_batch(H.current_for_batch(before, rows, hist.order), rows, hist.order)
        new = stamp_data_source(H.with_version_uid(new, hist.order), self.systems, self.name)
        return new.select(*hist.schema.fieldNames())


def load_runs(hist: HistoryTable, rows: DataFrame, source: ExtractSource) -> None:
    """Apply extract rows of runs that follow those in ``hist``; each run becomes one load."""
    batch = source.fingerprinted(rows, hist)
    hist.write_loads(source.new_versions(hist.versions(), batch, hist), COMPLETED, rows.select("load_id"))


def replace_runs(hist: HistoryTable, rows: DataFrame, first: int, last: int, source: ExtractSource) -> None:
    """Replace what runs ``first`` to ``last`` brought, and judge later versions again.

    ``rows`` holds the right extract rows of these runs and those of all later runs, since
    a row that once added nothing may now be a version. Only records that occur in the
    replaced runs, before or after the correction, are judged again; others keep their rows.
    Version ids follow from a version's content and place, so versions that stay keep theirs."""
    batch, stored = source.fingerprinted(rows.where(F.col("load_id") >= first), hist), hist.versions()
    replaced = F.col("load_id").between(first, last)
    touched = batch.where(replaced).select("record_uid").union(stored.where(replaced).select("record_uid")).distinct()
    untouched = stored.where(F.col("load_id") >= first).join(touched, "record_uid", "left_anti")
    again = source.new_versions(stored.where(F.col("load_id") < first), batch.join(touched, "record_uid", "left_semi"), hist)
    hist.rewrite(untouched.unionByName(again), first, hist.next_load_id() - 1)


def purge_expired(hist: HistoryTable, until: int) -> None:
    """Remove versions that were replaced in load ``until`` or before, and merge all loads into few files.

    Views as of load ``until`` and later stay the same, and so do later loads."""
    kept = H.with_next_load(hist.versions(), hist.order).where(F.col("next_load_id").isNull() | (F.col("next_load_id") > until))
    hist.rewrite(kept, 0, hist.next_load_id() - 1)


def claims_source(spark: SparkSession, root: str) -> ExtractSource:
    return ExtractSource(CL.claim_columns(spark, root), read_table(spark, root, "source_systems"), CL.SOURCE_DATABASE)


def claims_table(spark: SparkSession, columns: list[C.ColumnInfo], label: str) -> HistoryTable:
    """A new, empty claims history with ``columns``."""
    schema = C.to_struct_type(columns).add(CL.ORDER[0], "timestamp_ntz")
    hist = HistoryTable(Warehouse(spark, fresh_dir(spark, label)), "PSA_CLMSYS_CLAIM_SRC", schema, CL.ORDER)
    hist.create()
    return hist


def claims_output(hist: HistoryTable, columns: list[C.ColumnInfo]) -> DataFrame:
    return hist.read().select(*H.SYSTEM_COLUMNS, *CL.ORDER, *[c.name for c in columns])


def history_retention_purge(spark: SparkSession, root: str, until: int = 185) -> DataFrame:
    """The claims history after versions replaced up to run ``until`` were purged."""
    source = claims_source(spark, root)
    hist = claims_table(spark, source.columns, "purge")
    load_runs(hist, read_table(spark, root, "claim_extracts"), source)
    purge_expired(hist, until)
    return claims_output(hist, source.columns)

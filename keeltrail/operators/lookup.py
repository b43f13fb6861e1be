"""Lookups: the id of a row's source system, and the step of a control table in force.

The data-source dimension maps an upper-case vendor or database name to an id. A
name that is not in the dimension gives a null id and the load still runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def source_ids(source_systems: DataFrame) -> DataFrame:
    """One id per name (the lowest, should a name repeat)."""
    return source_systems.groupBy("data_source_name").agg(F.min("data_source_id").alias("data_source_id"))


def stamp_data_source(df: DataFrame, source_systems: DataFrame, name: str | None) -> DataFrame:
    """Add ``data_source_id`` for the source called ``name`` (upper-cased).

    The dimension is narrowed to that one name first, so the broadcast side
    holds at most one row whatever the dimension's size. No name, or a name
    the dimension lacks, gives a null id.
    """
    if name is None:
        return df.withColumn("data_source_id", F.lit(None).cast("int"))
    one = source_ids(source_systems).where(F.col("data_source_name") == F.lit(name.upper()))
    return (
        df.withColumn("_ds_name", F.lit(name.upper()))
        .join(F.broadcast(one), F.col("_ds_name") == one["data_source_name"], "left")
        .drop("_ds_name", "data_source_name")
    )


def lookup_name(source_type: Column, vendor_name: Column, database_name: Column) -> Column:
    """The name a dataset is looked up by: vendor for files, database for tables."""
    return F.upper(F.when(source_type == "mssql", database_name).otherwise(vendor_name))


def join_data_source(datasets: DataFrame, source_systems: DataFrame) -> DataFrame:
    """Per dataset: ``lookup_name`` and the matching ``data_source_id`` (or null).

    The planner picks the join strategy from the sizes it sees at run time.
    """
    named = datasets.withColumn("lookup_name", lookup_name(F.col("source_type"), F.col("vendor_name"), F.col("database_name")))
    ids = source_ids(source_systems)
    return named.join(ids, named["lookup_name"] == ids["data_source_name"], "left").select(
        "dataset_id", "lookup_name", "data_source_id"
    )


def as_of_step(rows: DataFrame, value: str, steps: DataFrame, start: str, columns: list[str]) -> DataFrame:
    """``rows`` with the ``columns`` of the last step that starts below their ``value``.

    ``steps`` is a control table, a row or so per run, with distinct non-null ``start``
    numbers. It is turned into ranges, and the ranges are cut at the edges of as many
    equal bins as there are steps. Rows and ranges then meet by bin, an equi-join that
    may broadcast or shuffle as sizes demand, instead of comparing every row with every
    step. Rows at or below the first start get nulls.
    """
    low, high, n = steps.agg(F.min(start), F.max(start), F.count(start)).first()
    width = max(1, ((high or 0) - (low or 0)) // max(n, 1))

    def bin_of(c: Column) -> Column:
        return F.least(F.greatest(F.floor((c - F.lit(low or 0)) / F.lit(width)), F.lit(0)), F.lit(n + 1))

    until = F.lead(start).over(Window.orderBy(start))
    ranges = steps.select(F.col(start).alias("_from"), until.alias("_until"), F.struct(*columns).alias("_step"))
    last_bin = F.when(F.col("_until").isNull(), F.lit(n + 1)).otherwise(bin_of(F.col("_until")))
    ranges = ranges.select("*", F.explode(F.sequence(bin_of(F.col("_from")), last_bin)).alias("_bin"))
    inside = (F.col(value) > F.col("_from")) & (F.col("_until").isNull() | (F.col(value) <= F.col("_until")))
    found = rows.withColumn("_row_bin", bin_of(F.col(value))).join(ranges, (F.col("_row_bin") == F.col("_bin")) & inside, "left")
    return found.select(*[rows[c] for c in rows.columns], *[F.col(f"_step.{c}").alias(c) for c in columns])

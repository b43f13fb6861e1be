"""Source tables: whole-table snapshots, from any DataFrame or over JDBC.

A snapshot load takes the source's change version *before* reading, so a row
that changes during the read is read again by the next incremental load
(at-least-once; the history merge absorbs the repeat).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def snapshot(source: DataFrame, changes: DataFrame | None = None) -> tuple[int | None, DataFrame]:
    """``(version, rows)``: the high-water mark, taken now, then the table to read.

    Without a change feed, or with an empty one, there is no version."""
    version = changes.agg(F.max("change_version")).first()[0] if changes is not None else None
    return version, source


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str],
    partition_column: str | None = None,
    lower: int | None = None,
    upper: int | None = None,
    partitions: int = 1,
    fetch_size: int = 25_000,
) -> DataFrame:
    """Read a source table over JDBC, optionally range-partitioned on a numeric column.

    Separate partitions are separate queries and do not share a snapshot; a
    consistent read needs one partition, or a version taken first and the
    at-least-once rule above.
    """
    props = dict(properties)
    props.setdefault("fetchsize", str(fetch_size))
    if partition_column and partitions > 1:
        return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower, upperBound=upper, numPartitions=partitions, properties=props)
    return spark.read.jdbc(url, table, properties=props)

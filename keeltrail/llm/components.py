"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from keeltrail.session import fresh_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (one node of its component) for the ends of all links.

    Every round maps each node to its smallest neighbour and contracts the graph; what
    is left is written to the shared folder, so a lost executor costs one round. No
    links give an empty table; self-links keep their node."""
    spark, place = links.sparkSession, fresh_dir(links.sparkSession, "components")

    def kept(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{place}/{name}")
        return spark.read.parquet(f"{place}/{name}")

    edges = kept(links.select(F.col(links.columns[0]).alias("a"), F.col(links.columns[1]).alias("b")).distinct(), "links")
    labels = edges.select(F.col("a").alias("node")).union(edges.select("b")).distinct().withColumn("root", F.col("node"))
    ups: list[DataFrame] = []
    while not (edges := edges.where("a <> b")).isEmpty():
        both = edges.union(edges.select("b", "a"))
        up = kept(both.groupBy("a").agg(F.least("a", F.min("b")).alias("up")), f"up-{len(ups)}")
        left = edges.join(up, "a").select(F.col("up").alias("x"), "b")
        edges = left.join(up, left.b == up.a).select(F.col("x").alias("a"), F.col("up").alias("b")).distinct()
        edges = kept(edges, f"edges-{len(ups)}")
        ups.append(up)
    for up in ups:
        labels = labels.join(up, labels.root == up.a, "left").select("node", F.coalesce("up", "root").alias("root"))
    return kept(labels, "labels")

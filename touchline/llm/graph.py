"""Joins that withstand hot keys, and connected components of an edge table built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.session import shared_dir

#: Most keys that can count as hot; each holds at least 1 / HOT_KEYS of all rows.
HOT_KEYS = 1000


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Write a table to the shared folder and read it back.

    The files outlive lost executors, and later steps read them instead of
    computing the table again.
    """
    path = shared_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def attach(rows: DataFrame, key: str, table: DataFrame, value: str, total: int, spread: str) -> DataFrame:
    """Append the column `value` of `table` to every row, or null where its key is missing.

    `table` holds (key, value, n), one row per key, where n counts the key's
    rows and `total` all rows.  Keys with at least 1 / HOT_KEYS of all rows are
    broadcast, and there are at most HOT_KEYS of them.  Their rows, and those
    with a null key, are spread by the column `spread`, so none meet in one task.
    """
    hot = F.col("n") * HOT_KEYS >= total
    # always 0, but computed: Spark would drop a constant from the join's keys and gather the spread rows
    salt = F.pmod(F.col("n"), F.lit(1)).cast("long")
    often = table.where(hot).select(F.col(key).alias("_hot_key"), F.col(value).alias("_hot_value"))
    others = table.where(~hot).select(F.col(key).alias("_key"), F.col(value).alias("_value"),
                                      salt.alias("_salt"))
    met = rows.join(F.broadcast(often), F.col(key) == F.col("_hot_key"), "left")
    met = met.withColumn("_rest", F.when(F.col("_hot_key").isNull(), F.col(key)))
    met = met.withColumn("_spread", F.when(F.col("_rest").isNull(), F.xxhash64(spread)).otherwise(F.lit(0)))
    return (met.join(others, (F.col("_rest") == F.col("_key")) & (F.col("_spread") == F.col("_salt")), "left")
            .withColumn(value, F.coalesce("_hot_value", "_value"))
            .drop("_hot_key", "_hot_value", "_key", "_value", "_salt", "_rest", "_spread"))


def connected_components(edges: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """Return (node, component) for every node with an edge; component is its smallest node.

    Edges are undirected; nulls and self-links are ignored.  Every round points
    each node's neighbours at the smallest node around (large star, then small
    star), which halves distances, so rounds grow with the logarithm of the
    longest chain.  No neighbour list is ever gathered in one place: minima are
    aggregated map-side and joined back.
    """
    links = (edges.select(F.greatest(left, right).alias("a"), F.least(left, right).alias("b"))
             .where("a != b").distinct())
    links = staged(links, "links")
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("m"), F.count("*").alias("n")).select(
            "a", F.least("a", "m").alias("m"), "n")
        # every larger neighbour of a node moves to the smallest node around it
        large = (attach(both.where("b > a"), "a", lowest, "m", 2 * links.count(), "b")
                 .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        small_min = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(small_min, "a")
                 .select(F.explode(F.array(F.struct("a", F.col("m").alias("b")),
                                           F.struct(F.col("b").alias("a"), F.col("m").alias("b"))))
                         .alias("e")).select("e.*").where("a != b").distinct())
        links = staged(small, "links")
        # done when every node has one link and no link's target has one itself
        stars = links.groupBy("a").agg(F.count("*").alias("n"))
        open_nodes = stars.where("n > 1").select("a").unionByName(
            links.select(F.col("b").alias("a")).join(stars.select("a"), "a", "left_semi"))
        if open_nodes.isEmpty():
            break
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)

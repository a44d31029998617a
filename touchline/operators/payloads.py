"""Journey payloads for an external scorer: ordered touch lists packed into chunks.

A scorer accepts chunks holding at most ``max_journeys`` journeys and
``max_sessions`` sessions, and a journey must never be split.  Packing is
next-fit by sessions inside blocks of at most ``max_journeys`` consecutive
journeys, so each block holds a handful of small numbers and is packed with
an array ``aggregate`` on the JVM.  Blocks come from a rank inside hash
buckets of about ``bucket_journeys`` journeys; the number of buckets grows
with the data so every window stays bounded.  Journeys longer than
``max_sessions`` go alone into their own chunk, marked oversize.

Chunk count: next-fit gives at most 2 * sessions_b / max_sessions + 1 chunks
per block, which sums to at most 2 * ceil(S / max_sessions) +
ceil(J / max_journeys) + buckets over all blocks, within
2 * ceil(S / max_sessions) + 2 * ceil(J / max_journeys) + 1 because buckets
never exceed ceil(J / max_journeys) + 1.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TOUCH_FIELDS = ["position", "session_id", "session_ts", "channel_name",
                "holder_engagement", "closer_engagement", "impression_interaction"]


def journey_payloads(pairs: DataFrame) -> DataFrame:
    """One row per conversion: its touches in position order and their number."""
    touch = F.struct(*[F.col(c) for c in TOUCH_FIELDS])
    return pairs.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(touch)).alias("journey"),
        F.count("*").cast("int").alias("n_sessions"))


def pack_chunks(payloads: DataFrame, max_journeys: int, max_sessions: int,
                bucket_journeys: int = 50_000) -> DataFrame:
    """Assign every journey a chunk id without splitting journeys.

    Packing only sees ids and lengths; the journeys join the result.
    """
    n = payloads.count()
    buckets = max(1, min(math.ceil(n / max(bucket_journeys, max_journeys)),
                         math.ceil(n / max_journeys)))
    j = payloads.select("conv_id", "n_sessions").withColumn("bucket", F.pmod(F.xxhash64("conv_id"), F.lit(buckets)))
    j = j.withColumn("oversize", F.col("n_sessions") > max_sessions)
    order = Window.partitionBy("bucket", "oversize").orderBy("conv_id")
    j = j.withColumn("r", F.row_number().over(order) - 1)

    big = j.where("oversize").select(
        "conv_id", "oversize",
        (F.lit(1 << 62) + F.col("bucket") * F.lit(1 << 32) + F.col("r")).alias("chunk_id"))

    small = j.where(~F.col("oversize")).withColumn("block", F.floor(F.col("r") / max_journeys))
    blocks = small.groupBy("bucket", "block").agg(
        F.array_sort(F.collect_list(F.struct("r", "n_sessions", "conv_id"))).alias("items"))
    init = F.struct(F.lit(0).alias("load"), F.lit(0).alias("idx"),
                    F.array().cast("array<int>").alias("out"))

    def step(acc, item):
        fits = acc["load"] + item["n_sessions"] <= max_sessions
        nxt = F.when(fits, acc["idx"]).otherwise(acc["idx"] + 1)
        return F.struct(F.when(fits, acc["load"] + item["n_sessions"])
                        .otherwise(item["n_sessions"]).alias("load"),
                        nxt.alias("idx"),
                        F.concat(acc["out"], F.array(nxt)).alias("out"))

    packed = blocks.select("bucket", "block", "items",
                           F.aggregate("items", init, step)["out"].alias("idx"))
    assigned = packed.select(
        "bucket", "block",
        F.explode(F.arrays_zip(F.col("items.conv_id").alias("conv_id"),
                               F.col("idx").alias("idx"))).alias("z")
    ).select(F.col("z.conv_id").alias("conv_id"),
             (F.col("bucket") * F.lit(1 << 40) + F.col("block") * F.lit(max_journeys)
              + F.col("z.idx")).alias("chunk_id"))
    chunks = big.unionByName(assigned.withColumn("oversize", F.lit(False)))
    return payloads.join(chunks, "conv_id").select(
        "conv_id", F.col("chunk_id").cast("bigint"), "journey", "n_sessions", "oversize")

"""Erasing users from stored tables."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from touchline.sources.store import replace_values


class Stored(NamedTuple):
    """A table on disk, partitioned by a column with few values and no nulls, such as a calendar day."""

    path: str
    part: str
    schema: StructType

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(self.schema).parquet(self.path)


def save(rows: DataFrame, path: str, part: str) -> Stored:
    """Write rows as a new table."""
    rows.hint("rebalance", part).write.partitionBy(part).parquet(path)
    return Stored(path, part, rows.schema)


def erase(keys: DataFrame, table: Stored) -> list:
    """Remove the rows whose key is in `keys`, a table with that one column.

    Only partitions that hold such rows are rewritten; their values are returned.
    A null key matches nothing.  Repeating the call changes nothing.
    """
    spark, key = keys.sparkSession, keys.columns[0]
    stored, keys = table.read(spark), keys.distinct()
    touched = [r[0] for r in stored.join(keys, key, "left_semi").select(table.part).distinct().collect()]
    if touched:
        kept = stored.where(F.col(table.part).isin(touched)).join(keys, key, "left_anti")
        replace_values(spark, kept, table.path, table.part, table.schema, set(touched))
    return sorted(touched)


def erase_users(users: DataFrame, conversions: Stored, attribution: Stored, others: list[Stored]) -> dict[str, list]:
    """Remove users (one column, user_id) from every stored table; returns the rewritten partitions by path.

    Credit belongs to the user of its conversion, so it goes before the
    conversions do: a run that is cut short can be repeated.
    """
    theirs = conversions.read(users.sparkSession).join(users, "user_id", "left_semi").select("conv_id")
    rewritten = {attribution.path: erase(theirs, attribution)}
    return rewritten | {table.path: erase(users, table) for table in [*others, conversions]}

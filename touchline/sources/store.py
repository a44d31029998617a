"""Result tables: attribution credit and the channel report, stored as Parquet.

Both tables are keyed but Parquet has no MERGE, so updates are partition
replacements.  Attribution is partitioned by conversion date and the report
by session date; a write replaces exactly the partitions it touches
(dynamic partition overwrite) and keeps every other partition as it is.
Rewritten partitions are first staged in the shared work folder, so a table
is never read and overwritten by the same job and a failed write can simply
be replayed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.session import shared_dir

ATTRIBUTION_SCHEMA = T.StructType([
    T.StructField("conv_id", T.StringType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("ihc", T.DoubleType()),
    T.StructField("conv_date", T.DateType()),
])

REPORT_SCHEMA = T.StructType([
    T.StructField("channel_name", T.StringType()),
    T.StructField("cost", T.DoubleType()),
    T.StructField("ihc", T.DoubleType()),
    T.StructField("ihc_revenue", T.DoubleType()),
    T.StructField("date", T.DateType()),
])


@dataclass(frozen=True)
class ResultTables:
    root: str

    @property
    def attribution(self) -> str:
        return f"{self.root}/attribution_customer_journey"

    @property
    def channel_reporting(self) -> str:
        return f"{self.root}/channel_reporting"

    @property
    def export(self) -> str:
        return f"{self.root}/export/channel_reporting_csv"

    def quarantine(self, table: str) -> str:
        return f"{self.root}/quarantine/{table}"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def _empty(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


def create_result_tables(spark: SparkSession, root: str) -> ResultTables:
    """Create the attribution and report tables when missing; existing ones stay as they are."""
    tables = ResultTables(root.rstrip("/"))
    for path, schema, part in ((tables.attribution, ATTRIBUTION_SCHEMA, "conv_date"),
                               (tables.channel_reporting, REPORT_SCHEMA, "date")):
        if not path_exists(spark, path):
            _empty(spark, schema).write.mode("ignore").partitionBy(part).parquet(path)
    return tables


def read_attribution(spark: SparkSession, tables: ResultTables) -> DataFrame:
    return spark.read.schema(ATTRIBUTION_SCHEMA).parquet(tables.attribution)


def read_channel_reporting(spark: SparkSession, tables: ResultTables) -> DataFrame:
    return (spark.read.schema(REPORT_SCHEMA).parquet(tables.channel_reporting)
            .select("channel_name", "date", "cost", "ihc", "ihc_revenue"))


def _is_staged(df: DataFrame) -> bool:
    """True when the plan only reads files and projects columns (re-reading is cheap)."""
    plan = df._jdf.queryExecution().optimizedPlan()
    return "Relation" in plan.nodeName() or (
        plan.nodeName() == "Project" and "Relation" in plan.children().head().nodeName())


def stage(spark: SparkSession, df: DataFrame, purpose: str) -> DataFrame:
    """Write a DataFrame to a fresh folder of the shared work area and read it back.

    Cuts the lineage of an intermediate that several later steps read, so a
    lost executor costs one re-read instead of recomputing the whole plan.
    """
    path = shared_dir(spark, purpose)
    df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def _replace_partitions(df: DataFrame, path: str, part: str) -> None:
    """Dynamic overwrite of the partitions present in ``df``.

    Rows of a partition value are brought together, so a day gets a few files
    instead of one per task; adaptive execution splits values that are large.
    """
    (df.hint("rebalance", part).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(part).parquet(path))


def has_rows(spark: SparkSession, path: str, schema: T.StructType) -> bool:
    """Whether a stored table exists and holds at least one row."""
    return path_exists(spark, path) and bool(
        spark.read.schema(schema).parquet(path).limit(1).count())


def clear_partitions(spark: SparkSession, path: str, part: str,
                      schema: T.StructType, values: list) -> None:
    """Leave partitions that lost all their rows holding an empty file."""
    data_schema = T.StructType([f for f in schema.fields if f.name != part])
    for v in values:
        _empty(spark, data_schema).write.mode("overwrite").parquet(f"{path}/{part}={v}")


def replace_values(spark: SparkSession, rows: DataFrame, path: str, part: str, schema: T.StructType,
                   values: set) -> None:
    """Make ``rows`` all that a table holds under the given partition values; others stay untouched."""
    staged = stage(spark, rows.select(*schema.names), "replaced")
    _replace_partitions(staged, path, part)
    present = {r[0] for r in staged.select(part).distinct().collect()}
    clear_partitions(spark, path, part, schema, sorted(set(values) - present))


def winning_rows(spark: SparkSession, new: DataFrame, path: str, key: list[str],
                 schema: T.StructType, winner: list[str]) -> DataFrame:
    """Rows that a keyed table lacks or holds a later version of; ``replaced`` is the stored version.

    Versions are ordered by the winner columns, then by the other columns.
    ``new`` has one row per key.  The stored table is read once.
    """
    new = new.select(*schema.names)
    if not path_exists(spark, path):
        return new.withColumn("replaced", F.lit(None).cast(schema))
    if not _is_staged(new):
        new = stage(spark, new, "merge-new")
    order = winner + [c for c in schema.names if c not in key and c not in winner]
    # few new keys can be broadcast, so that the stored table isn't shuffled
    held = (spark.read.schema(schema).parquet(path).join(new.select(*key), key, "left_semi")
            .select(*key, F.struct(*schema.names).alias("replaced")))
    wins = F.struct(*order) < F.struct(*[F.col(f"replaced.{c}") for c in order])
    return stage(spark, new.join(held, key, "left").where(F.col("replaced").isNull() | wins), "winning-rows")


def store_winning(spark: SparkSession, won: DataFrame, path: str, key: list[str], part: str,
                  schema: T.StructType) -> list | None:
    """Store ``winning_rows`` in place of what they replace; partitions without any stay untouched.

    Returns the rewritten partition values (None on a first write).
    """
    rows = won.select(*schema.names)
    if not path_exists(spark, path):
        _replace_partitions(rows, path, part)
        return None
    # Partition values are calendar days, a bounded list.
    values = [r[0] for r in rows.select(part).union(won.where("replaced IS NOT NULL").select(f"replaced.{part}"))
              .distinct().collect()]
    if values:
        kept = (spark.read.schema(schema).parquet(path).where(F.col(part).isin(values))
                .join(won.select(*key), key, "left_anti"))
        replace_values(spark, kept.unionByName(rows), path, part, schema, set(values))
    return values


def merge_keyed(spark: SparkSession, new: DataFrame, path: str, key: list[str], part: str,
                schema: T.StructType, winner: list[str] | None = None,
                replace_keys: DataFrame | None = None, parts_hint: list | None = None) -> list:
    """Merge rows into a table partitioned by ``part`` and keyed by ``key``.

    With ``winner`` (order columns) one row per key survives among stored and
    new rows: the smallest by the winner columns, then by the other columns.
    New rows that don't win change no partition.
    Without it, the new rows of a key replace all its stored rows (a key may
    hold many rows).  Keys in ``replace_keys`` lose their stored rows even if
    ``new`` has none for them.  Only partitions holding a touched key are
    rewritten; the merge is staged first, so replaying it changes nothing.
    ``parts_hint`` lists every partition that may hold stored rows of the
    touched keys; when given, only those partitions are read.
    Returns the list of touched partition values (None on a first write).
    """
    cols = [f.name for f in schema.fields]
    new = new.select(*cols)
    if winner:
        rest = [c for c in cols if c not in key and c not in winner]
        best = new.groupBy(*key).agg(F.min(F.struct(*winner, *rest)).alias("_b")).select(*key, "_b.*")
        return store_winning(spark, winning_rows(spark, best, path, key, schema, winner), path, key, part, schema)
    if not _is_staged(new):
        new = stage(spark, new, "merge-new")
    if not has_rows(spark, path, schema):
        _replace_partitions(new, path, part)
        return None
    old = spark.read.schema(schema).parquet(path)
    lookup = old if parts_hint is None else old.where(F.col(part).isin(list(parts_hint)))
    keys = new.select(*key)
    if replace_keys is not None:
        keys = keys.unionByName(replace_keys.select(*key))
    keys = keys.distinct()
    old_hit = lookup.join(keys, key, "left_semi")
    # Partition values are calendar days, a bounded list.
    touched = [r[0] for r in new.select(part).union(old_hit.select(part)).distinct().collect()]
    kept = old.where(F.col(part).isin(touched)).join(keys, key, "left_anti")
    merged = stage(spark, kept.unionByName(new), "merge-merged")
    _replace_partitions(merged, path, part)
    present = {r[0] for r in merged.select(part).distinct().collect()}
    clear_partitions(spark, path, part, schema, [v for v in touched if v not in present])
    return touched


def upsert_attribution(spark: SparkSession, credit: DataFrame, tables: ResultTables,
                       replace_conversions: DataFrame | None = None,
                       dates_hint: list | None = None) -> list:
    """Store credit rows, replacing every stored row of the conversions they contain.

    ``credit`` has conv_id, session_id, ihc and conv_date.  Rows of other
    conversions stay untouched, also within rewritten partitions; a
    conversion whose date moved is removed from its old partition too.
    ``replace_conversions`` (conv_id) also clears conversions that no
    longer have any credit.  Repeating the same write changes nothing.
    """
    return merge_keyed(spark, credit, tables.attribution, ["conv_id"], "conv_date",
                       ATTRIBUTION_SCHEMA, replace_keys=replace_conversions,
                       parts_hint=dates_hint)


def upsert_channel_report(report: DataFrame, tables: ResultTables) -> None:
    """Store report rows, replacing the stored rows of every date they contain."""
    _replace_partitions(report.select("channel_name", "cost", "ihc", "ihc_revenue", "date"),
                        tables.channel_reporting, "date")


def export_report_csv(report: DataFrame, path: str) -> None:
    """Write the report with CPO and ROAS as CSV with one header line.

    The report has one row per channel and day, so one output file is a
    bounded amount of data and the export gets a single header.
    """
    (report.coalesce(1).write.mode("overwrite")
     .option("header", True).option("escape", '"').option("nullValue", "")
     .option("dateFormat", "yyyy-MM-dd")
     .csv(path))


def read_report_csv(spark: SparkSession, path: str) -> DataFrame:
    schema = T.StructType([
        T.StructField("channel_name", T.StringType()),
        T.StructField("date", T.DateType()),
        *[T.StructField(c, T.DoubleType()) for c in ("cost", "ihc", "ihc_revenue", "CPO", "ROAS")],
    ])
    return (spark.read.schema(schema).option("header", True).option("escape", '"')
            .option("dateFormat", "yyyy-MM-dd").option("mode", "FAILFAST").csv(path))

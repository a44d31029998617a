"""Declared schemas of the landed tables and a reader that never infers.

Dates and times stay text on read, exactly as the source database keeps them;
conforming them is a separate, auditable step (``operators.conform``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S = T.StringType()
_I = T.IntegerType()
_L = T.LongType()
_D = T.DoubleType()
_TS = T.TimestampType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


TOUCH_STRUCT = _struct(
    ("session_id", _S), ("session_ts", _TS), ("channel_name", _S),
    ("holder_engagement", _I), ("closer_engagement", _I),
    ("impression_interaction", _I))

ATTACHMENT_STRUCT = _struct(
    ("file_name", _S), ("content_type", _S), ("content", T.BinaryType()))

SCHEMAS: dict[str, T.StructType] = {
    "session_sources": _struct(
        ("session_id", _S), ("user_id", _S), ("event_date", _S), ("event_time", _S),
        ("channel_name", _S), ("campaign_name", _S), ("campaign_id", _S),
        ("market", _S), ("device", _S), ("holder_engagement", _I),
        ("closer_engagement", _I), ("impression_interaction", _I), ("loaded_at", _TS)),
    "session_costs": _struct(("session_id", _S), ("cost", _D)),
    "adwords_costs": _struct(
        ("event_date", _S), ("campaign_id", _S), ("cost", _D), ("clicks", _L)),
    "conversions": _struct(
        ("conv_id", _S), ("user_id", _S), ("conv_date", _S), ("conv_time", _S),
        ("market", _S), ("revenue", _D), ("loaded_at", _TS)),
    "conversions_backend": _struct(
        ("conv_id", _S), ("user_id", _S), ("conv_date", _S), ("market", _S),
        ("revenue", _D)),
    "attribution_customer_journey": _struct(
        ("conv_id", _S), ("session_id", _S), ("ihc", _D)),
    "journey_samples": _struct(
        ("journey_id", _S), ("user_id", _S), ("conversion_type", _S),
        ("converted", _I), ("conv_ts", _TS), ("revenue", _D),
        ("sessions", T.ArrayType(TOUCH_STRUCT))),
    "weekly_media": _struct(
        ("series_id", _S), ("start_of_week", _S), ("revenue", _D),
        *[(f"spend_channel_{i}", _D) for i in range(1, 8)]),
    "price_records": _struct(
        ("record_id", _L), ("loc1", _S), ("loc2", _S), ("para1", _I), ("dow", _S),
        ("para2", _I), ("para3", _D), ("para4", _D), ("price", _D)),
    "class_samples": _struct(
        ("sample_id", _L), *[(f"f{i:03d}", _D) for i in range(1, 296)], ("label", _S)),
    "mail_messages": _struct(
        ("message_id", _L), ("sender", _S), ("recipients", T.ArrayType(_S)),
        ("subject", _S), ("body", _S), ("sent_at", _TS), ("labels", T.ArrayType(_S)),
        ("attachments", T.ArrayType(ATTACHMENT_STRUCT))),
}

FEATURE_COLUMNS = [f"f{i:03d}" for i in range(1, 296)]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, tasks: int | None = None) -> DataFrame:
    """Read one landed table with its declared schema.

    ``tasks`` deals the rows to so many tasks before any per-row work; it
    helps with tables landed as a few files that Spark can't split.
    """
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
    return df.repartition(tasks) if tasks else df


def pin_utc(spark: SparkSession) -> None:
    """Dates and times in the landed tables are UTC; parse and print them as UTC."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


class Tables:
    """Lazy accessor for the landed tables of one folder (pins the session to UTC)."""

    def __init__(self, spark: SparkSession, data_dir: str):
        pin_utc(spark)
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.data_dir, name)
        raise AttributeError(name)

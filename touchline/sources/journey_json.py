"""Customer journeys delivered as JSON files, one object per line and journey."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.sources.tables import SCHEMAS

_BROKEN = "_broken"


def read_journeys_json(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Journeys by their declared schema, and the lines that can't be read: (raw, file).

    A line is broken if it isn't a whole JSON object or a value has another type
    than declared.  Fields may be missing, null or in any order.  Timestamps
    without a zone are UTC.
    """
    schema = T.StructType([*SCHEMAS["journey_samples"].fields, T.StructField(_BROKEN, T.StringType())])
    lines = spark.read.text(path).select("value", F.col("_metadata.file_path").alias("file")).where("trim(value) != ''")
    # parsing whole lines tells a broken one whatever columns are read afterwards
    parsed = lines.withColumn("journey", F.from_json("value", schema, {
        "mode": "PERMISSIVE", "columnNameOfCorruptRecord": _BROKEN, "timeZone": "UTC"}))
    broken = F.col("journey").isNull() | F.col(f"journey.{_BROKEN}").isNotNull()
    return (parsed.where(~broken).select("journey.*").drop(_BROKEN),
            parsed.where(broken).select(F.col("value").alias("raw"), "file"))

"""Predict prices for records as they arrive, with a stored model.

The stream remembers the ids it has scored in its state, so a record that is
delivered again adds nothing, and a batch costs as much as its own records,
however many came before.  Files of predictions count only once their batch is
complete; a restart repeats an unfinished batch and resumes after it.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from touchline.sources.tables import SCHEMAS
from touchline.streaming.ingest import stream_new_files

#: Landed price records without the price that is to be predicted.
RECORD_SCHEMA = T.StructType([f for f in SCHEMAS["price_records"].fields if f.name != "price"])
PREDICTION_SCHEMA = T.StructType([T.StructField("record_id", T.LongType()),
                                  T.StructField("predicted_price", T.DoubleType())])
_STATE_ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def predict_prices(records: DataFrame, model: PipelineModel) -> DataFrame:
    """Price per record; the model has answers for missing values and for unseen categories."""
    return model.transform(records).select("record_id", F.col("prediction").alias("predicted_price"))


def score_arriving_prices(spark: SparkSession, landing: str, model_path: str, output: str, checkpoint: str,
                          files_per_batch: int | None = None) -> StreamingQuery:
    """Score all records that landed since the last run; the model is loaded and never refitted."""
    # ids of all records scored so far may exceed memory
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", _STATE_ON_DISK)
    records = stream_new_files(spark, landing, RECORD_SCHEMA, files_per_batch).dropDuplicates(["record_id"])
    return (predict_prices(records, PipelineModel.load(model_path))
            .writeStream.format("parquet").option("path", output).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def read_predictions(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.schema(PREDICTION_SCHEMA).parquet(output)

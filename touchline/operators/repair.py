"""Repair of delivered credit: keep what adds up, compute the rest."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.operators.conform import CONVERSIONS_CONFORMED_CTE, SESSIONS_CONFORMED_CTE
from touchline.operators.journeys import JOURNEY_CREDIT_CTE

#: How far a conversion's credit may be from one.
SUM_TOLERANCE = 1e-6


class Repaired(NamedTuple):
    """Usable credit (conv_id, session_id, ihc, source, conv_date), and refused vendor rows with a reason."""
    rows: DataFrame
    refused: DataFrame


def judge_credit(vendor: DataFrame, pairs: DataFrame) -> DataFrame:
    """Every vendor row and journey session with what is kept of it and what is refused.

    Both tables are dealt once by conversion, and all sums are taken from that
    dealing.  ``source`` is null where nothing is kept, ``reason`` where nothing
    is refused.  See `repair_credit`.
    """
    given, computed = F.col("given"), F.col("computed")
    both = vendor.select("conv_id", "session_id", F.col("ihc").alias("given"), F.lit(True).alias("delivered")).unionByName(
        pairs.select("conv_id", "session_id", "conv_date", F.col("ihc").alias("computed"),
                     F.lit(False).alias("delivered")), allowMissingColumns=True)
    # a missing session id is not equal to another
    met = both.where("conv_id is not null").repartition("conv_id").groupBy(
        "conv_id", "session_id", F.when(F.col("session_id").isNull(), F.col("delivered")).alias("_apart")).agg(
        F.min("given").alias("given"), F.max("given").alias("highest"),
        F.count_if(F.col("delivered") & given.isNull()).alias("missing"), F.max("computed").alias("computed"),
        F.max("conv_date").alias("conv_date"), F.max("delivered").alias("delivered"))
    delivered, known = F.col("delivered"), computed.isNotNull()
    # NaN is above every number in Spark's order
    valid = F.coalesce((F.col("missing") == 0) & (given >= 0) & (F.col("highest") <= 1)
                       & (given == F.col("highest")), F.lit(False))
    conversion = Window.partitionBy("conv_id")
    judged = met.withColumn("valid", valid).select(
        "*", F.max(known).over(conversion).alias("has_journey"),
        F.count(F.when(delivered, 1)).over(conversion).alias("_delivered"),
        F.count(F.when(delivered & ~(F.col("valid") & known), 1)).over(conversion).alias("_unsound"),
        F.sum("given").over(conversion).alias("_sum"))
    judged = judged.withColumn("adds_up", F.coalesce(
        (F.col("_delivered") > 0) & (F.col("_unsound") == 0) & (F.abs(F.col("_sum") - 1) <= SUM_TOLERANCE), F.lit(False)))
    adds_up = F.col("adds_up")
    kept, refused = F.when(adds_up, delivered).otherwise(known), delivered & ~adds_up
    reason = (F.when(~F.col("has_journey"), "conversion without a journey")
              .when(~known, "session outside the journey").when(~F.col("valid"), "invalid credit")
              .otherwise("credit of the conversion not usable"))
    return judged.select(
        "conv_id", "session_id", F.when(kept, F.when(adds_up, given).otherwise(computed)).alias("ihc"),
        F.when(kept, F.when(adds_up, "vendor").otherwise("computed")).alias("source"), "conv_date",
        F.when(refused, given).alias("refused_ihc"), F.when(refused, reason).alias("reason"))


def split_judged(judged: DataFrame) -> Repaired:
    """Kept and refused rows of `judge_credit`."""
    return Repaired(
        judged.where("source is not null").select("conv_id", "session_id", "ihc", "source", "conv_date"),
        judged.where("reason is not null").select("conv_id", "session_id", F.col("refused_ihc").alias("ihc"), "reason"))


def repair_credit(vendor: DataFrame, pairs: DataFrame) -> Repaired:
    """Vendor credit of conversions where all of it is sound, computed credit for every other journey.

    `pairs` holds conv_id, session_id, conv_date and the computed ihc, one row
    per journey session.  A vendor row is sound if its session belongs to the
    journey and its credit lies between 0 and 1.  Copies of a row count once; if
    they differ, none is sound.
    """
    return split_judged(judge_credit(vendor, pairs))


VENDOR_CREDIT_REPAIR_SQL = f"""WITH {SESSIONS_CONFORMED_CTE},
{CONVERSIONS_CONFORMED_CTE},
{JOURNEY_CREDIT_CTE},
delivered AS (SELECT DISTINCT conv_id, session_id, ihc FROM attribution_customer_journey),
usable AS (
    SELECT d.conv_id FROM delivered d LEFT JOIN credit_ihc c ON c.conv_id = d.conv_id AND c.session_id = d.session_id
    GROUP BY d.conv_id
    HAVING bool_and(coalesce(c.session_id IS NOT NULL AND d.ihc >= 0 AND d.ihc <= 1 AND NOT isnan(d.ihc), false))
       AND abs(sum(CASE WHEN d.ihc BETWEEN 0 AND 1 THEN d.ihc END) - 1) <= {SUM_TOLERANCE}
       AND count(*) = count(DISTINCT d.session_id)
)
SELECT conv_id, session_id, ihc, 'vendor' AS source FROM delivered WHERE conv_id IN (SELECT conv_id FROM usable)
UNION ALL
SELECT conv_id, session_id, ihc, 'computed' FROM credit_ihc WHERE conv_id NOT IN (SELECT conv_id FROM usable)"""

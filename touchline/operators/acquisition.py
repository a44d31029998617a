"""What customers won by each channel are worth over time, against what winning them cost."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.kpis import ratio
from touchline.operators.campaigns import engagement_phases
from touchline.operators.conform import CONVERSIONS_CONFORMED_CTE, SESSIONS_CONFORMED_CTE
from touchline.operators.journeys import JOURNEY_CREDIT_CTE, journey_pairs


def customer_shares(sessions: DataFrame, conversions: DataFrame) -> DataFrame:
    """(user_id, cohort, channel_name, share): each customer shared by the credit of the first purchase.

    The cohort is the month of that purchase.  Without an earlier session the
    customer belongs whole to the null channel.
    """
    first = (conversions.groupBy("user_id").agg(
        F.min(F.struct("conv_ts", "conv_id", "conv_date", "revenue")).alias("first"))
        .select("user_id", "first.*"))
    # only the first purchase's journey matters, so later purchases stay out of the scan
    credit = journey_pairs(sessions, first).groupBy("conv_id", "channel_name").agg(
        F.sum("ihc").alias("ihc")).where("ihc > 0")
    return first.join(credit, "conv_id", "left").select(
        "user_id", F.trunc("conv_date", "month").alias("cohort"), "channel_name",
        F.coalesce("ihc", F.lit(1.0)).alias("share"))


def acquisition_value(sessions_with_cost: DataFrame, conversions: DataFrame) -> DataFrame:
    """One row per cohort, channel and age in months, up to the month of the latest conversion.

    `revenue` accumulates all purchases of the cohort's customers, in proportion
    to the channel's share of each.  `cost` is that of the channel's sessions in
    the cohort month whose users had not bought before.
    """
    latest = conversions.agg(F.max("conv_date")).first()[0]
    shares = customer_shares(sessions_with_cost.drop("cost", "has_cost_row"), conversions)
    # a customer has one row a month here, however often they buy
    monthly = conversions.groupBy("user_id", F.trunc("conv_date", "month").alias("month")).agg(
        F.sum("revenue").alias("revenue"))
    age = F.months_between("month", "cohort").cast("int").alias("age")
    cells = shares.join(monthly, "user_id").groupBy("cohort", "channel_name", age).agg(
        # every customer bought in the cohort month, so age 0 counts each once
        F.sum(F.when(F.col("month") == F.col("cohort"), F.col("share"))).alias("customers"),
        F.sum(F.col("share") * F.col("revenue")).alias("revenue"))
    last = F.months_between(F.trunc(F.lit(latest).cast("date"), "month"), "cohort").cast("int")
    every = cells.where("age = 0").select(
        "cohort", "channel_name", F.explode(F.sequence(F.lit(0), last)).alias("age"),
        F.lit(None).cast("double").alias("customers"), F.lit(0.0).alias("revenue"))
    filled = cells.unionByName(every).groupBy("cohort", "channel_name", "age").agg(
        F.sum("customers").alias("customers"), F.sum("revenue").alias("revenue"))
    so_far = Window.partitionBy("cohort", "channel_name").orderBy("age")
    grown = filled.select("cohort", "channel_name", "age", F.sum("customers").over(so_far).alias("customers"),
                          F.sum("revenue").over(so_far).alias("revenue"))
    spent = (engagement_phases(sessions_with_cost, conversions).where("engagement_phase = 'new'")
             .groupBy(F.trunc("event_date", "month").alias("cohort"), "channel_name")
             .agg(F.sum("cost").alias("cost")))
    return grown.join(spent, ["cohort", "channel_name"], "left").fillna(0.0, ["cost"]).select(
        "cohort", "channel_name", "age", "customers", "revenue", "cost", ratio("revenue", "cost").alias("payback"))


#: The same table written directly: every age sums its purchases anew.
ACQUISITION_CHANNEL_VALUE_SQL = f"""WITH {SESSIONS_CONFORMED_CTE},
{CONVERSIONS_CONFORMED_CTE},
{JOURNEY_CREDIT_CTE},
firsts AS (
    SELECT *, CAST(date_trunc('month', conv_date) AS DATE) AS cohort FROM conversions_c
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY conv_ts, conv_id) = 1
),
credit_share AS (SELECT conv_id, channel_name, sum(ihc) AS ihc FROM credit_ihc GROUP BY 1, 2 HAVING sum(ihc) > 0),
shares AS (
    SELECT f.user_id, f.cohort, c.channel_name, coalesce(c.ihc, 1.0) AS share
    FROM firsts f LEFT JOIN credit_share c ON c.conv_id = f.conv_id
),
cells AS (
    SELECT cohort, channel_name, sum(share) AS customers, unnest(generate_series(0, date_diff('month', cohort,
        (SELECT date_trunc('month', max(conv_date)) FROM conversions_c)))) AS age
    FROM shares GROUP BY cohort, channel_name
),
bought AS (
    SELECT s.cohort, s.channel_name, date_diff('month', s.cohort, date_trunc('month', c.conv_date)) AS age,
           s.share * c.revenue AS revenue
    FROM shares s JOIN conversions_c c ON c.user_id = s.user_id
),
spent AS (
    SELECT CAST(date_trunc('month', s.event_date) AS DATE) AS cohort, s.channel_name, sum(k.cost) AS cost
    FROM sessions_c s JOIN session_costs k ON k.session_id = s.session_id
    WHERE NOT EXISTS (SELECT 1 FROM conversions_c c WHERE c.user_id = s.user_id AND c.conv_ts < s.session_ts)
    GROUP BY 1, 2
),
grown AS (
    SELECT g.cohort, g.channel_name, CAST(g.age AS INTEGER) AS age, g.customers, coalesce(sum(b.revenue), 0.0) AS revenue
    FROM cells g LEFT JOIN bought b
      ON b.cohort = g.cohort AND b.age <= g.age AND b.channel_name IS NOT DISTINCT FROM g.channel_name
    GROUP BY ALL
)
SELECT g.*, coalesce(s.cost, 0.0) AS cost, g.revenue / nullif(s.cost, 0) AS payback
FROM grown g LEFT JOIN spent s ON s.cohort = g.cohort AND s.channel_name = g.channel_name"""

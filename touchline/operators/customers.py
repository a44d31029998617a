"""Customer analytics: overview, cohorts, order history, RFM, distributions, trends.

Per-user facts (first purchase, last purchase, order count) come from grouped
aggregates joined back by user, never from windows over a whole user, so a
user with a huge history is split by the join rather than sorted in one task.
The running order history uses the same segmented scan as the journeys:
windows over (user, month) plus prefix values over the small month table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.operators.conform import CONVERSIONS_CONFORMED_CTE as _CONV
from touchline.operators.conform import SESSIONS_CONFORMED_CTE as _SESS
from touchline.operators.journeys import JOURNEY_CREDIT_CTE as _CREDIT
from touchline.operators.stats import exact_quantiles, quantile_columns
from touchline.sources.store import stage


def _first_purchase(conversions: DataFrame) -> DataFrame:
    return conversions.groupBy("user_id").agg(F.min("conv_ts").alias("first_ts"),
                                              F.min("conv_date").alias("first_date"))


def period_overview(conversions: DataFrame) -> DataFrame:
    """Monthly revenue, orders, customers and the share of returning customers."""
    c = conversions.join(_first_purchase(conversions), "user_id").withColumn(
        "period", F.trunc("conv_date", "month"))
    returning = F.when(F.col("conv_ts") > F.col("first_ts"), F.col("user_id"))
    per = c.groupBy("period").agg(
        F.sum("revenue").alias("revenue"), F.count("*").alias("orders"),
        F.count_distinct("user_id").alias("customers"),
        F.count_distinct(returning).alias("returning_customers"))
    return per.select("period", "revenue", "orders", "customers", "returning_customers",
                      F.try_divide(F.col("returning_customers").cast("double"),
                                   F.col("customers")).alias("returning_share"))


def cohort_retention(conversions: DataFrame) -> DataFrame:
    """Customers, retention and revenue by month of first purchase and months since."""
    c = conversions.join(_first_purchase(conversions), "user_id").select(
        "user_id", "revenue",
        F.trunc("first_date", "month").alias("cohort"),
        F.trunc("conv_date", "month").alias("month"))
    c = c.withColumn("age", (F.months_between("month", "cohort")).cast("int"))
    per = c.groupBy("cohort", "age").agg(F.count_distinct("user_id").alias("customers"),
                                         F.sum("revenue").alias("revenue"))
    size = per.where(F.col("age") == 0).select("cohort", F.col("customers").alias("cohort_size"))
    return per.join(size, "cohort").select(
        "cohort", "age", "customers", "cohort_size",
        (F.col("customers") / F.col("cohort_size")).alias("retention"), "revenue")


def customer_development(conversions: DataFrame, segment: str = "month") -> DataFrame:
    """Each order's number, days since the previous order, revenue change and running value.

    Orders are numbered per user by (conv_ts, conv_id).  Running values are
    computed per (user, month) and offset by the prefix over earlier months,
    and the previous order of a month's first order is the last order of the
    user's previous month, both read from the small month table.
    """
    c = conversions.select("conv_id", "user_id", "conv_ts", "conv_date", "revenue").withColumn(
        "seg", F.date_trunc(segment, "conv_ts"))
    last = F.struct("conv_ts", "conv_id", "conv_date", "revenue")
    months = c.groupBy("user_id", "seg").agg(
        F.count("*").alias("m_n"), F.sum("revenue").alias("m_rev"), F.max(last).alias("m_last"))
    before = Window.partitionBy("user_id").orderBy("seg").rowsBetween(Window.unboundedPreceding, -1)
    offsets = months.select(
        "user_id", "seg",
        F.coalesce(F.sum("m_n").over(before), F.lit(0)).alias("o_n"),
        F.coalesce(F.sum("m_rev").over(before), F.lit(0.0)).alias("o_rev"),
        F.max("m_last").over(before).alias("o_last"))
    order = Window.partitionBy("user_id", "seg").orderBy("conv_ts", "conv_id")
    run = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    j = c.join(offsets, ["user_id", "seg"])
    j = j.select(
        "*",
        (F.col("o_n") + F.row_number().over(order)).cast("int").alias("order_number"),
        (F.col("o_rev") + F.sum("revenue").over(run)).alias("cumulative_revenue"),
        F.lag("conv_date").over(order).alias("_pd"),
        F.lag("revenue").over(order).alias("_pr"),
        F.row_number().over(order).alias("_local"))
    prev_date = F.when(F.col("_local") == 1, F.col("o_last.conv_date")).otherwise(F.col("_pd"))
    prev_rev = F.when(F.col("_local") == 1, F.col("o_last.revenue")).otherwise(F.col("_pr"))
    return j.select("conv_id", "user_id", "order_number",
                    F.datediff("conv_date", prev_date).alias("days_since_previous"),
                    (F.col("revenue") - prev_rev).alias("revenue_change"),
                    "cumulative_revenue")


RFM_PROBS = [0.2, 0.4, 0.6, 0.8]


def rfm_segments(conversions: DataFrame, as_of: str = "2024-01-01") -> DataFrame:
    """Recency, frequency and monetary quintile scores and the segment label.

    Cut points are exact nearest-rank percentiles over all users, computed
    without a global sort; the four cut points per measure (twelve numbers)
    are read back and applied to every user as literals.
    """
    users = conversions.groupBy("user_id").agg(
        F.datediff(F.lit(as_of).cast("date"), F.max("conv_date")).alias("recency_days"),
        F.count("*").alias("frequency"), F.round(F.sum("revenue"), 6).alias("monetary"))
    long = users.select(F.explode(F.array(
        F.struct(F.lit("r").alias("m"), F.col("recency_days").cast("double").alias("x")),
        F.struct(F.lit("f").alias("m"), F.col("frequency").cast("double").alias("x")),
        F.struct(F.lit("m").alias("m"), F.col("monetary").alias("x")))).alias("s")).select("s.*")
    cuts = {r["m"]: [r[f"c{int(p * 100)}"] for p in RFM_PROBS] for r in quantile_columns(
        exact_quantiles(long, "x", ["m"], RFM_PROBS), ["m"], RFM_PROBS,
        ["c20", "c40", "c60", "c80"]).collect()}

    def below(measure, value):
        points = [c for c in cuts.get(measure, []) if c is not None]
        terms = [(value.cast("double") > F.lit(float(c))).cast("int") for c in points]
        return sum(terms[1:], terms[0]) if terms else F.lit(0)

    return users.select(
        "user_id", F.col("recency_days").cast("int"), F.col("frequency").cast("bigint"), "monetary",
        (5 - below("r", F.col("recency_days"))).cast("int").alias("r_score"),
        (1 + below("f", F.col("frequency"))).cast("int").alias("f_score"),
        (1 + below("m", F.col("monetary"))).cast("int").alias("m_score")
    ).withColumn("segment", F.concat(F.col("r_score").cast("string"), F.col("f_score").cast("string"),
                                     F.col("m_score").cast("string")))


def histogram(df: DataFrame, col: str, lo: float, hi: float, bins: int) -> DataFrame:
    """Equal-width bin counts with empty bins; bin i covers [lo+(i-1)w, lo+iw), the last includes hi."""
    w = (hi - lo) / bins
    x = F.col(col)
    b = F.when((x >= lo) & (x < hi), F.floor((x - F.lit(lo)) / F.lit(w)).cast("int") + 1) \
         .when(x == hi, F.lit(bins))
    counts = df.select(b.alias("bin")).where(F.col("bin").isNotNull()).groupBy("bin").agg(
        F.count("*").alias("count"))
    spark = df.sparkSession
    all_bins = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return (all_bins.join(counts, "bin", "left")
            .select("bin", (F.lit(lo) + (F.col("bin") - 1) * F.lit(w)).alias("lower"),
                    (F.lit(lo) + F.col("bin") * F.lit(w)).alias("upper"),
                    F.coalesce("count", F.lit(0)).cast("bigint").alias("count")))


STAT_PROBS = [0.5, 0.9]


def journey_facts(pairs: DataFrame) -> DataFrame:
    """Per journey: touches, distinct channels and hours from first touch to conversion."""
    per = pairs.groupBy("conv_id").agg(
        F.max("journey_length").alias("touches"),
        F.count_distinct("channel_name").alias("distinct_channels"),
        F.min("session_ts").alias("first_ts"), F.max("conv_ts").alias("conv_ts"))
    hours = (F.unix_micros("conv_ts") - F.unix_micros("first_ts")) / 3.6e9
    return per.select("conv_id", F.col("touches").cast("double"),
                      F.col("distinct_channels").cast("double"), hours.alias("hours_to_convert"))


def _long_facts(facts: DataFrame) -> DataFrame:
    return facts.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("statistic"), F.col(n).alias("x"))
        for n in ("touches", "distinct_channels", "hours_to_convert")])).alias("s")).select("s.*")


def journey_statistics(pairs: DataFrame) -> DataFrame:
    """Count, mean, min, exact nearest-rank p50 and p90, and max per statistic.

    The per-journey facts are written once because both the moments and the
    quantiles read them.
    """
    long = _long_facts(stage(pairs.sparkSession, journey_facts(pairs), "journey-facts"))
    base = long.groupBy("statistic").agg(
        F.count("x").alias("journeys"), F.avg("x").alias("mean"),
        F.min("x").alias("min"), F.max("x").alias("max"))
    q = quantile_columns(exact_quantiles(long, "x", ["statistic"], STAT_PROBS),
                         ["statistic"], STAT_PROBS, ["p50", "p90"])
    return base.join(q, "statistic", "left").select(
        "statistic", "journeys", "mean", "min", "p50", "p90", "max")


def approx_journey_statistics(pairs: DataFrame, accuracy: int = 10000) -> DataFrame:
    """As journey_statistics with percentile_approx; rank error about 1/accuracy."""
    long = _long_facts(journey_facts(pairs))
    q = F.percentile_approx("x", STAT_PROBS, accuracy)
    return long.groupBy("statistic").agg(
        F.count("x").alias("journeys"), F.avg("x").alias("mean"), F.min("x").alias("min"),
        q[0].alias("p50"), q[1].alias("p90"), F.max("x").alias("max"))


def approx_channel_reach(sessions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Sessions (exact) and distinct users (HyperLogLog, relative error about rsd) per channel and month."""
    return sessions.groupBy("channel_name", F.trunc("event_date", "month").alias("month")).agg(
        F.count("*").alias("sessions"), F.approx_count_distinct("user_id", rsd).alias("users"))


def channel_revenue(shares: DataFrame, conversions: DataFrame) -> DataFrame:
    """Channel share times conversion revenue, dated by the conversion; null channels dropped."""
    c = conversions.select("conv_id", "user_id", "conv_date", "revenue")
    return (shares.where(F.col("channel_name").isNotNull()).join(c, "conv_id")
            .withColumn("channel_revenue", F.col("ihc_conv") * F.col("revenue")))


def channel_trend(channel_rev: DataFrame) -> DataFrame:
    """Monthly revenue per channel with share, month-on-month change and 3-month average."""
    m = channel_rev.withColumn("month", F.trunc("conv_date", "month"))
    per = m.groupBy("month", "channel_name").agg(F.sum("channel_revenue").alias("revenue"))
    per = stage(per.sparkSession, per, "channel-month-revenue")
    lo, hi = per.agg(F.min("month"), F.max("month")).first()
    if lo is None:
        return per.select("month", "channel_name", "revenue",
                          *[F.lit(None).cast("double").alias(c)
                            for c in ("share", "change", "moving_avg_3")])
    grid = per.select("channel_name").distinct().select("channel_name", F.explode(
        F.sequence(F.lit(lo), F.lit(hi), F.expr("INTERVAL 1 MONTH"))).alias("month"))
    g = grid.join(per, ["month", "channel_name"], "left").withColumn(
        "revenue", F.coalesce("revenue", F.lit(0.0)))
    month_total = F.sum("revenue").over(Window.partitionBy("month"))
    order = Window.partitionBy("channel_name").orderBy("month")
    return g.select(
        "month", "channel_name", "revenue",
        F.try_divide(F.col("revenue"), month_total).alias("share"),
        (F.col("revenue") - F.lag("revenue").over(order)).alias("change"),
        F.avg("revenue").over(order.rowsBetween(-2, 0)).alias("moving_avg_3"))


def top_channels_per_user(channel_rev: DataFrame, k: int = 3) -> DataFrame:
    """Each user's top k channels by summed credit, ties by channel name.

    After the per-(user, channel) aggregate a user has at most one row per
    channel, and the rank filter lets Spark keep only k rows per user
    before the shuffle.
    """
    per = channel_rev.groupBy("user_id", "channel_name").agg(F.sum("ihc_conv").alias("credit"))
    w = Window.partitionBy("user_id").orderBy(F.desc(F.round("credit", 9)), F.asc("channel_name"))
    return (per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("user_id", F.col("rank").cast("int"), "channel_name", "credit"))


# ------------------------------------------------------- reference SQL (DuckDB)

_C = f"WITH {_CONV},\n" + """first_purchase AS (
    SELECT user_id, min(conv_ts) AS first_ts, min(conv_date) AS first_date
    FROM conversions_c GROUP BY user_id
)
"""

PERIOD_OVERVIEW_SQL = _C + """SELECT CAST(date_trunc('month', conv_date) AS DATE) AS period,
    sum(revenue) AS revenue, count(*) AS orders, count(DISTINCT user_id) AS customers,
    count(DISTINCT user_id) FILTER (WHERE conv_ts > first_ts) AS returning_customers,
    count(DISTINCT user_id) FILTER (WHERE conv_ts > first_ts) / count(DISTINCT user_id) AS returning_share
FROM conversions_c JOIN first_purchase USING (user_id) GROUP BY 1"""

COHORT_RETENTION_SQL = _C + """, o AS (
    SELECT user_id, revenue, CAST(date_trunc('month', first_date) AS DATE) AS cohort,
           CAST(date_diff('month', date_trunc('month', first_date), date_trunc('month', conv_date)) AS INTEGER) AS age
    FROM conversions_c JOIN first_purchase USING (user_id)
), per AS (SELECT cohort, age, count(DISTINCT user_id) AS customers, sum(revenue) AS revenue
           FROM o GROUP BY 1, 2)
SELECT p.cohort, p.age, p.customers, s.customers AS cohort_size,
       p.customers / s.customers AS retention, p.revenue
FROM per p JOIN per s ON p.cohort = s.cohort AND s.age = 0"""

CUSTOMER_DEVELOPMENT_SQL = f"WITH {_CONV}\n" + """SELECT conv_id, user_id,
    CAST(row_number() OVER w AS INTEGER) AS order_number,
    CAST(conv_date - lag(conv_date) OVER w AS INTEGER) AS days_since_previous,
    revenue - lag(revenue) OVER w AS revenue_change,
    sum(revenue) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_revenue
FROM conversions_c WINDOW w AS (PARTITION BY user_id ORDER BY conv_ts, conv_id)"""

RFM_SEGMENTS_SQL = f"WITH {_CONV},\n" + """u AS (
    SELECT user_id, CAST(DATE '2024-01-01' - max(conv_date) AS INTEGER) AS recency_days,
           count(*) AS frequency, sum(revenue) AS monetary FROM conversions_c GROUP BY user_id
), c AS (
    SELECT quantile_disc(recency_days, [0.2, 0.4, 0.6, 0.8]) AS r,
           quantile_disc(frequency, [0.2, 0.4, 0.6, 0.8]) AS f,
           quantile_disc(monetary, [0.2, 0.4, 0.6, 0.8]) AS m FROM u
), s AS (
    SELECT u.*,
        CAST(5 - len(list_filter(c.r, lambda x: x < recency_days)) AS INTEGER) AS r_score,
        CAST(1 + len(list_filter(c.f, lambda x: x < frequency)) AS INTEGER) AS f_score,
        CAST(1 + len(list_filter(c.m, lambda x: x < monetary)) AS INTEGER) AS m_score
    FROM u, c
)
SELECT *, CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS segment FROM s"""

REVENUE_HISTOGRAM_SQL = f"WITH {_CONV},\n" + """b AS (
    SELECT CASE WHEN revenue >= 0 AND revenue < 500 THEN CAST(floor(revenue / 25.0) AS INTEGER) + 1
                WHEN revenue = 500 THEN 20 END AS bin FROM conversions_c
), bins AS (SELECT CAST(range AS INTEGER) AS bin FROM range(1, 21))
SELECT bins.bin, (bins.bin - 1) * 25.0 AS lower, bins.bin * 25.0 AS upper,
       CAST(count(b.bin) AS BIGINT) AS count
FROM bins LEFT JOIN b ON bins.bin = b.bin GROUP BY bins.bin"""

_JOURNEY_FACTS = f"WITH {_SESS},\n{_CONV},\n{_CREDIT},\n" + """facts AS (
    SELECT conv_id, CAST(max(journey_length) AS DOUBLE) AS touches,
           CAST(count(DISTINCT channel_name) AS DOUBLE) AS distinct_channels,
           (epoch_us(max(conv_ts)) - epoch_us(min(session_ts))) / 3.6e9 AS hours_to_convert
    FROM journeys GROUP BY conv_id
), long AS (
    SELECT 'touches' AS statistic, touches AS x FROM facts
    UNION ALL SELECT 'distinct_channels', distinct_channels FROM facts
    UNION ALL SELECT 'hours_to_convert', hours_to_convert FROM facts
)
"""

JOURNEY_STATISTICS_SQL = _JOURNEY_FACTS + """SELECT statistic, count(x) AS journeys, avg(x) AS mean,
    min(x) AS min, quantile_disc(x, 0.5) AS p50, quantile_disc(x, 0.9) AS p90, max(x) AS max
FROM long GROUP BY statistic"""

APPROX_CHANNEL_REACH_SQL = f"WITH {_SESS}\n" + """SELECT channel_name,
    CAST(date_trunc('month', event_date) AS DATE) AS month, count(*) AS sessions,
    count(DISTINCT user_id) AS users
FROM sessions_c GROUP BY 1, 2"""

_VENDOR = f"WITH {_SESS},\n{_CONV},\n" + """shares AS (
    SELECT a.conv_id, s.channel_name,
           coalesce(sum(a.ihc) FILTER (WHERE a.ihc IS NOT NULL AND (isfinite(a.ihc) OR isinf(a.ihc))), 0.0) AS ihc_conv
    FROM attribution_customer_journey a LEFT JOIN sessions_c s USING (session_id)
    GROUP BY 1, 2
), chrev AS (
    SELECT shares.*, c.user_id, c.conv_date, shares.ihc_conv * c.revenue AS channel_revenue
    FROM shares JOIN conversions_c c USING (conv_id) WHERE shares.channel_name IS NOT NULL
)
"""

CHANNEL_CREDIT_SHARES_SQL = _VENDOR + "SELECT conv_id, channel_name, ihc_conv FROM shares"

CHANNEL_TREND_SQL = _VENDOR + """, per AS (
    SELECT CAST(date_trunc('month', conv_date) AS DATE) AS month, channel_name,
           sum(channel_revenue) AS revenue FROM chrev GROUP BY 1, 2
), months AS (
    SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM per
), chans AS (SELECT DISTINCT channel_name FROM per),
g AS (
    SELECT m.month, c.channel_name, coalesce(p.revenue, 0.0) AS revenue
    FROM months m, chans c LEFT JOIN per p ON p.month = m.month AND p.channel_name = c.channel_name
)
SELECT month, channel_name, revenue,
       revenue / nullif(sum(revenue) OVER (PARTITION BY month), 0) AS share,
       revenue - lag(revenue) OVER (PARTITION BY channel_name ORDER BY month) AS change,
       avg(revenue) OVER (PARTITION BY channel_name ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS moving_avg_3
FROM g"""

TOP_CHANNELS_PER_USER_SQL = _VENDOR + """, per AS (
    SELECT user_id, channel_name, sum(ihc_conv) AS credit FROM chrev GROUP BY 1, 2
), r AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY round(credit, 9) DESC, channel_name) AS rank FROM per
)
SELECT user_id, CAST(rank AS INTEGER) AS rank, channel_name, credit FROM r WHERE rank <= 3"""

VENDOR_MODEL_CREDIT_GAP_SQL = f"WITH {_SESS},\n{_CONV},\n{_CREDIT},\n" + """shares AS (
    SELECT a.conv_id, s.channel_name,
           coalesce(sum(a.ihc) FILTER (WHERE a.ihc IS NOT NULL AND (isfinite(a.ihc) OR isinf(a.ihc))), 0.0) AS ihc_conv
    FROM attribution_customer_journey a LEFT JOIN sessions_c s USING (session_id) GROUP BY 1, 2
),
vendor AS (
    SELECT CAST(date_trunc('month', c.conv_date) AS DATE) AS month, shares.channel_name,
           sum(ihc_conv) AS vendor_ihc
    FROM shares JOIN conversions_c c USING (conv_id) WHERE shares.channel_name IS NOT NULL GROUP BY 1, 2
),
model AS (
    SELECT CAST(date_trunc('month', conv_date) AS DATE) AS month, channel_name, sum(ihc) AS model_ihc
    FROM credit_ihc GROUP BY 1, 2
),
both_sides AS (
    SELECT coalesce(v.month, m.month) AS month, coalesce(v.channel_name, m.channel_name) AS channel_name,
           coalesce(vendor_ihc, 0.0) AS vendor_ihc, coalesce(model_ihc, 0.0) AS model_ihc
    FROM vendor v FULL JOIN model m ON v.month = m.month AND v.channel_name = m.channel_name
)
SELECT month, channel_name, vendor_ihc, model_ihc, vendor_ihc - model_ihc AS ihc_gap,
       vendor_ihc / nullif(sum(vendor_ihc) OVER (PARTITION BY month), 0) AS vendor_share,
       model_ihc / nullif(sum(model_ihc) OVER (PARTITION BY month), 0) AS model_share
FROM both_sides"""

"""Data quality audits over costs, sessions, conversions and delivered credit.

Audits return findings as rows and never raise on bad data.  Every check is a
grouped aggregate, an anti/semi join or a window over a bounded daily series,
so each scales with the tables without collecting anything.
"""

from __future__ import annotations

import datetime
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.parsing import TIME_PATTERN, strict_date
from touchline.operators.conform import (
    CONVERSIONS_CONFORMED_CTE as _CONV, SESSIONS_CONFORMED_CTE as _SESS)
from touchline.operators.reporting import attach_costs
from touchline.sources import store

MONEY_TOLERANCE = 0.01
# Money is summed as an exact decimal so that tolerance checks such as
# |gap| <= 0.01 do not depend on the order in which a cluster adds values.
MONEY = "decimal(38,10)"
CREDIT_TOLERANCE = 1e-6
STABILITY_WINDOW = 7
STABILITY_SIGMAS = 3.0


# ---------------------------------------------------------------- cost checks

def cost_coverage(adwords: DataFrame, sessions: DataFrame, costs: DataFrame) -> DataFrame:
    """Platform cost and clicks against tracked session cost and count per day and campaign."""
    ad = (adwords.withColumn("date", strict_date("event_date"))
          .where(F.col("date").isNotNull())
          .groupBy("date", "campaign_id")
          .agg(F.sum(F.col("cost").cast(MONEY)).alias("ad_cost"),
               F.sum("clicks").alias("ad_clicks")))
    campaigns = adwords.select("campaign_id").distinct()
    tracked = (attach_costs(sessions.join(campaigns, "campaign_id", "left_semi"), costs)
               .groupBy(F.col("event_date").alias("date"), "campaign_id")
               .agg(F.sum(F.col("cost").cast(MONEY)).alias("session_cost"),
                    F.count("*").alias("sessions")))
    both = ad.join(tracked, ["date", "campaign_id"], "full")
    zero = F.lit(0).cast(MONEY)
    ad_cost = F.coalesce("ad_cost", zero)
    s_cost = F.coalesce("session_cost", zero)
    ad_clicks = F.coalesce("ad_clicks", F.lit(0)).cast("bigint")
    s_n = F.coalesce("sessions", F.lit(0)).cast("bigint")
    gap = ad_cost - s_cost
    return both.select(
        "date", "campaign_id", ad_cost.cast("double").alias("ad_cost"),
        ad_clicks.alias("ad_clicks"), s_cost.cast("double").alias("session_cost"),
        s_n.alias("sessions"), gap.cast("double").alias("cost_gap"),
        (ad_clicks - s_n).alias("click_gap"),
        ((F.abs(gap) <= MONEY_TOLERANCE) & (ad_clicks == s_n)).alias("covered"))


def campaign_cost_issues(coverage: DataFrame, k: int = 10) -> DataFrame:
    """The k campaigns whose daily cost gaps add up to the most, worst first."""
    def money_sum(c):
        return F.sum(c.cast(MONEY)).cast("double")

    per = coverage.groupBy("campaign_id").agg(
        money_sum(F.abs("cost_gap")).alias("abs_gap"),
        money_sum(F.col("cost_gap")).alias("net_gap"),
        F.count("*").alias("days"),
        F.count_if(~F.col("covered")).alias("days_off"),
        money_sum(F.col("ad_cost")).alias("ad_cost"),
        money_sum(F.col("session_cost")).alias("session_cost"))
    top = per.orderBy(F.desc("abs_gap"), F.asc("campaign_id")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("abs_gap"), F.asc("campaign_id")))
    return top.select(rank.alias("rank"), "campaign_id", "abs_gap", "net_gap", "days",
                      "days_off", "ad_cost", "session_cost")


# ---------------------------------------------------------- stability checks

def daily_calendar(df: DataFrame, date_col: str) -> DataFrame:
    """Every calendar date from the first to the last value of ``date_col``."""
    bounds = df.agg(F.min(date_col).alias("lo"), F.max(date_col).alias("hi"))
    return bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi")).alias("date"))


def _flag(value: str, w: Window, idx: F.Column) -> tuple[F.Column, F.Column]:
    mean = F.avg(value).over(w)
    sd = F.stddev_samp(value).over(w)
    diff = F.abs(F.col(value) - mean)
    # The mean of equal values may be off by a rounding error, so compare with the value itself.
    low, high = F.min(value).over(w), F.max(value).over(w)
    flag = (idx > STABILITY_WINDOW) & F.when(
        low == high, F.col(value) != low).otherwise(diff > STABILITY_SIGMAS * sd)
    return mean, F.coalesce(flag, F.lit(False))


def daily_conversions(conversions: DataFrame) -> DataFrame:
    """Gap-free daily count and revenue of conformed conversions, 0 on empty days."""
    daily = conversions.groupBy(F.col("conv_date").alias("date")).agg(
        F.count("*").alias("conversions"), F.sum("revenue").alias("revenue"))
    return (daily_calendar(conversions, "conv_date").join(daily, "date", "left")
            .select("date", F.coalesce("conversions", F.lit(0)).cast("bigint").alias("conversions"),
                    F.coalesce("revenue", F.lit(0.0)).alias("revenue")))


def conversion_stability(conversions: DataFrame) -> DataFrame:
    """Days whose count or revenue leaves 3 standard deviations of the previous week.

    The series has one row per calendar day, so its single ordered window is
    bounded by the length of the date span, not by the data volume.
    """
    series = daily_conversions(conversions)
    order = Window.orderBy("date")
    prev = order.rowsBetween(-STABILITY_WINDOW, -1)
    idx = F.row_number().over(order)
    c_mean, c_flag = _flag("conversions", prev, idx)
    r_mean, r_flag = _flag("revenue", prev, idx)
    return series.select("date", "conversions", "revenue",
                         c_mean.alias("count_mean7"), c_flag.alias("count_flag"),
                         r_mean.alias("revenue_mean7"), r_flag.alias("revenue_flag"))


def conversion_patterns(conversions: DataFrame) -> DataFrame:
    """Weekday index (1 = Monday) and the linear trend of daily conversions.

    Overall mean and slope are window aggregates over the daily series (one
    row per day), carried onto every weekday row.
    """
    whole = Window.partitionBy()
    day = daily_conversions(conversions)
    day = day.withColumn("t", F.datediff("date", F.min("date").over(whole)).cast("double"))
    day = day.select(
        "*", F.avg("conversions").over(whole).alias("mean_all"),
        F.regr_slope(F.col("conversions").cast("double"), "t").over(whole).alias("trend_slope"))
    per = day.groupBy((F.weekday("date") + 1).cast("int").alias("weekday")).agg(
        F.count("*").alias("days"), F.avg("conversions").alias("avg_conversions"),
        F.first("mean_all").alias("mean_all"), F.first("trend_slope").alias("trend_slope"))
    return per.select("weekday", "days", "avg_conversions",
                      F.try_divide("avg_conversions", "mean_all").alias("weekday_index"),
                      "trend_slope")


def channel_stability(sessions: DataFrame) -> DataFrame:
    """Daily sessions and share per channel with shift flags; absent days count 0.

    Sessions are counted once, to one row per channel and day.  Date span and
    channels come from those counts, and each channel is exploded over the span.
    """
    daily = store.stage(sessions.sparkSession, sessions.groupBy(
        F.col("event_date").alias("date"), "channel_name").agg(F.count("*").alias("sessions")), "daily-sessions")
    lo, hi = daily.agg(F.min("date"), F.max("date")).first()
    if lo is None:
        lo = hi = datetime.date(1970, 1, 1)
    grid = daily.select("channel_name").distinct().select(
        "channel_name", F.explode(F.sequence(F.lit(lo), F.lit(hi))).alias("date"))
    g = (grid.join(daily, ["date", "channel_name"], "left")
         .withColumn("sessions", F.coalesce("sessions", F.lit(0)).cast("bigint")))
    day_total = F.sum("sessions").over(Window.partitionBy("date"))
    g = g.withColumn("share", F.coalesce(F.try_divide(F.col("sessions").cast("double"),
                                                      day_total), F.lit(0.0)))
    order = Window.partitionBy("channel_name").orderBy("date")
    prev = order.rowsBetween(-STABILITY_WINDOW, -1)
    idx = F.row_number().over(order)
    _, s_flag = _flag("sessions", prev, idx)
    _, sh_flag = _flag("share", prev, idx)
    return g.select("date", "channel_name", "sessions", "share",
                    s_flag.alias("sessions_flag"), sh_flag.alias("share_flag"))


# ------------------------------------------------------ conversion reconciliation

_ROW_KEYS = ["conv_id", "user_id", "conv_date", "market", "revenue"]


def backend_row_diff(conversions: DataFrame, backend: DataFrame) -> DataFrame:
    """Tracked and backend rows compared as multisets, repeated rows kept."""
    t = conversions.groupBy(*_ROW_KEYS).agg(F.count("*").alias("t"))
    b = backend.groupBy(*_ROW_KEYS).agg(F.count("*").alias("b")).select(
        *[F.col(k).alias(f"b_{k}") for k in _ROW_KEYS], "b")
    cond = [F.col(k).eqNullSafe(F.col(f"b_{k}")) for k in _ROW_KEYS]
    j = t.join(b, cond, "full").select(
        *[F.coalesce(F.col(k), F.col(f"b_{k}")).alias(k) for k in _ROW_KEYS],
        F.coalesce("t", F.lit(0)).alias("t"), F.coalesce("b", F.lit(0)).alias("b"))
    both = F.least("t", "b")
    sides = F.array(
        F.struct(F.lit("both").alias("side"), both.alias("n")),
        F.struct(F.lit("tracked_only").alias("side"), (F.col("t") - both).alias("n")),
        F.struct(F.lit("backend_only").alias("side"), (F.col("b") - both).alias("n")))
    return (j.select(*_ROW_KEYS, F.explode(sides).alias("x"))
            .select(*_ROW_KEYS, "x.side", F.col("x.n").cast("bigint").alias("n"))
            .where(F.col("n") > 0))


def backend_field_diff(conversions: DataFrame, backend: DataFrame) -> DataFrame:
    """Per conv_id: missing, extra, repeated or mismatching tracked conversions."""
    first = F.min(F.struct("conv_date", "conv_time", "loaded_at", "user_id", "market",
                           "revenue"))
    t = conversions.groupBy("conv_id").agg(F.count("*").alias("tracked_rows"),
                                           first.alias("t"))
    b = backend.groupBy("conv_id").agg(
        F.count("*").alias("backend_rows"),
        F.min(F.struct("conv_date", "user_id", "market", "revenue")).alias("b"))
    j = t.join(b, "conv_id", "full")
    present = F.col("t").isNotNull() & F.col("b").isNotNull()

    def diff(field):
        return present & ~F.col(f"t.{field}").eqNullSafe(F.col(f"b.{field}"))

    out = j.select(
        "conv_id",
        F.coalesce("tracked_rows", F.lit(0)).alias("tracked_rows"),
        F.coalesce("backend_rows", F.lit(0)).alias("backend_rows"),
        diff("user_id").alias("user_diff"),
        diff("conv_date").alias("date_diff"),
        diff("market").alias("market_diff"),
        (present & F.coalesce(F.abs(F.col("t.revenue").cast(MONEY)
                                    - F.col("b.revenue").cast(MONEY)) > MONEY_TOLERANCE,
                              F.col("t.revenue").isNull() != F.col("b.revenue").isNull())
         ).alias("revenue_diff"))
    issue = (F.when(F.col("tracked_rows") == 0, "missing")
             .when(F.col("backend_rows") == 0, "extra")
             .when(F.col("tracked_rows") > 1, "repeated")
             .when(F.col("user_diff") | F.col("date_diff") | F.col("market_diff")
                   | F.col("revenue_diff"), "mismatch"))
    return (out.withColumn("issue", issue).where(F.col("issue").isNotNull())
            .select("conv_id", "issue", "tracked_rows", "backend_rows", "user_diff",
                    "date_diff", "market_diff", "revenue_diff"))


# ------------------------------------------------------------- credit checks

def _is_number(c: str) -> F.Column:
    return F.col(c).isNotNull() & ~F.isnan(c)


def attribution_sum_check(attribution: DataFrame) -> DataFrame:
    """Conversions whose credit is invalid or does not sum to 1."""
    agg = attribution.groupBy("conv_id").agg(
        F.count("*").alias("rows"),
        F.coalesce(F.sum(F.when(_is_number("ihc"), F.col("ihc"))), F.lit(0.0)).alias("total_ihc"),
        F.count_if(~_is_number("ihc")).alias("invalid"))
    return agg.where((F.col("invalid") > 0)
                     | (F.abs(F.col("total_ihc") - 1) > CREDIT_TOLERANCE))


def attribution_range_check(attribution: DataFrame) -> DataFrame:
    """Credit values that are null, NaN, negative or above one."""
    problem = (F.when(F.col("ihc").isNull(), "null")
               .when(F.isnan("ihc"), "nan")
               .when(F.col("ihc") < 0, "negative")
               .when(F.col("ihc") > 1, "above_one"))
    return (attribution.withColumn("problem", problem)
            .where(F.col("problem").isNotNull())
            .select("conv_id", "session_id", "ihc", "problem"))


def orphan_check(attribution: DataFrame, costs: DataFrame, conversions: DataFrame,
                 sessions: DataFrame) -> DataFrame:
    """Attribution and cost rows pointing to no known conversion or session.

    Known ids are all ids of the landed tables, valid rows or not.
    """
    conv_ids = conversions.select("conv_id").distinct()
    sess_ids = sessions.select("session_id").distinct()
    a = attribution.select("conv_id", "session_id")
    src = F.lit("attribution_customer_journey").alias("source")
    no_conv = a.join(conv_ids, "conv_id", "left_anti").select(
        src, "conv_id", "session_id", F.lit("conversion").alias("missing"))
    no_sess = a.join(sess_ids, "session_id", "left_anti").select(
        src, "conv_id", "session_id", F.lit("session").alias("missing"))
    cost_orphans = costs.join(sess_ids, "session_id", "left_anti").select(
        F.lit("session_costs").alias("source"), F.lit(None).cast("string").alias("conv_id"),
        "session_id", F.lit("session").alias("missing"))
    return no_conv.unionByName(no_sess).unionByName(cost_orphans)


def journey_validity_check(attribution: DataFrame, sessions: DataFrame,
                           conversions: DataFrame) -> DataFrame:
    """Credited sessions of another user or not strictly before the conversion."""
    s = sessions.select("session_id", F.col("user_id").alias("session_user"), "session_ts")
    c = conversions.select("conv_id", F.col("user_id").alias("conv_user"), "conv_ts")
    j = attribution.select("conv_id", "session_id").join(s, "session_id").join(c, "conv_id")
    problems = F.array_compact(F.array(
        F.when(~F.col("session_user").eqNullSafe(F.col("conv_user")), F.lit("other_user")),
        F.when(~F.coalesce(F.col("session_ts") < F.col("conv_ts"), F.lit(False)),
               F.lit("not_before"))))
    return (j.select("*", F.explode(problems).alias("problem"))
            .select("conv_id", "session_id", "problem", "session_user", "conv_user",
                    "session_ts", "conv_ts"))


# ------------------------------------------------------------ schema checks

KEYS = {
    "session_sources": ["session_id"],
    "session_costs": ["session_id"],
    "conversions": ["conv_id"],
    "conversions_backend": ["conv_id"],
    "adwords_costs": ["event_date", "campaign_id"],
    "attribution_customer_journey": ["conv_id", "session_id"],
}


def duplicate_keys(df: DataFrame, table: str, keys: list[str]) -> DataFrame:
    """Key values held by more than one row, with the number of distinct full rows.

    Counting distinct rows as a grouped count over all columns first keeps
    both steps partial aggregates, even when one key holds most rows.
    """
    others = [c for c in df.columns if c not in keys]
    per_row = df.groupBy(*keys, *others).agg(F.count("*").alias("n"))
    per_key = per_row.groupBy(*keys).agg(F.sum("n").alias("rows"),
                                         F.count("*").alias("distinct_rows"))
    return per_key.where(F.col("rows") > 1).select(
        F.lit(table).alias("table_name"),
        F.concat_ws("|", *[F.col(k).cast("string") for k in keys]).alias("key_value"),
        F.col("rows").cast("bigint"), F.col("distinct_rows").cast("bigint"))


def duplicate_key_check(tables: dict[str, DataFrame]) -> DataFrame:
    """Repeated primary keys across the landed tables."""
    parts = [duplicate_keys(df, name, KEYS[name]) for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


REQUIRED_EXEMPT = {("session_sources", "device"), ("session_costs", "cost"),
                   ("session_sources", "loaded_at"), ("conversions", "loaded_at")}
FLAG_COLUMNS = {"session_sources": ["holder_engagement", "closer_engagement",
                                    "impression_interaction"]}
DATE_COLUMNS = {"session_sources": ["event_date"], "conversions": ["conv_date"],
                "conversions_backend": ["conv_date"], "adwords_costs": ["event_date"]}
TIME_COLUMNS = {"session_sources": ["event_time"], "conversions": ["conv_time"]}
NEGATIVE_COLUMNS = {"session_costs": ["cost"], "conversions": ["revenue"],
                    "conversions_backend": ["revenue"], "adwords_costs": ["cost", "clicks"]}


def constraint_rules(table: str, columns: list[str]) -> list[tuple[str, str, F.Column]]:
    """The fixed rule list of one table as (column, rule, violation predicate)."""
    rules = []
    for c in columns:
        if (table, c) not in REQUIRED_EXEMPT:
            rules.append((c, "required", F.col(c).isNull()))
    for c in FLAG_COLUMNS.get(table, []):
        rules.append((c, "flag", F.col(c).isNotNull() & ~F.col(c).isin(0, 1)))
    for c in DATE_COLUMNS.get(table, []):
        rules.append((c, "date", F.col(c).isNotNull() & strict_date(c).isNull()))
    for c in TIME_COLUMNS.get(table, []):
        rules.append((c, "time", F.col(c).isNotNull() & ~F.col(c).rlike(TIME_PATTERN)))
    for c in NEGATIVE_COLUMNS.get(table, []):
        rules.append((c, "negative", F.col(c).isNotNull() & (F.col(c) < 0)))
    return rules


def constraint_check(tables: dict[str, DataFrame]) -> DataFrame:
    """Violations per (table, column, rule); one aggregate pass per table."""
    parts = []
    for name, df in tables.items():
        rules = constraint_rules(name, df.columns)
        agg = df.agg(*[F.count_if(pred).alias(f"v{i}") for i, (_, _, pred) in enumerate(rules)])
        rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(r).alias("rule"),
                                  F.col(f"v{i}").cast("bigint").alias("violations"))
                         for i, (c, r, _) in enumerate(rules)])
        parts.append(agg.select(F.lit(name).alias("table_name"), F.explode(rows).alias("x"))
                     .select("table_name", "x.column_name", "x.rule", "x.violations"))
    return reduce(DataFrame.unionByName, parts)


def channel_mapping_check(sessions: DataFrame) -> DataFrame:
    """Campaign ids filed under several channels or several campaign names."""
    per = (sessions.where(F.col("campaign_id").isNotNull())
           .groupBy("campaign_id")
           .agg(F.array_sort(F.collect_set("channel_name")).alias("channels"),
                F.array_sort(F.collect_set("campaign_name")).alias("names"),
                F.count("*").alias("sessions")))
    return per.where((F.size("channels") > 1) | (F.size("names") > 1))


__all__ = [
    "cost_coverage", "campaign_cost_issues", "conversion_stability",
    "conversion_patterns", "channel_stability", "backend_row_diff",
    "backend_field_diff", "attribution_sum_check", "attribution_range_check",
    "orphan_check", "journey_validity_check", "duplicate_key_check",
    "constraint_check", "channel_mapping_check"]


# ------------------------------------------------------- reference SQL (DuckDB)
# Each audit written directly in SQL over the landed tables, for comparison.

_ISO = r"'[0-9]{4}-[0-9]{2}-[0-9]{2}'"
_TIME = r"'([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]+)?'"

_COVERAGE_CTE = f"""
cost_per_session AS (SELECT session_id, sum(cost) AS cost FROM session_costs GROUP BY session_id),
ad_campaigns AS (SELECT DISTINCT campaign_id FROM adwords_costs),
ad AS (
    SELECT d AS date, campaign_id, sum(CAST(cost AS DECIMAL(38,10))) AS ad_cost, sum(clicks) AS ad_clicks
    FROM (SELECT *, CASE WHEN regexp_full_match(event_date, {_ISO})
                         THEN try_cast(event_date AS DATE) END AS d FROM adwords_costs)
    WHERE d IS NOT NULL GROUP BY d, campaign_id
),
tracked AS (
    SELECT s.event_date AS date, s.campaign_id,
           sum(CAST(coalesce(k.cost, 0) AS DECIMAL(38,10))) AS session_cost,
           count(*) AS sessions
    FROM sessions_c s JOIN ad_campaigns a ON s.campaign_id = a.campaign_id
    LEFT JOIN cost_per_session k ON s.session_id = k.session_id
    GROUP BY 1, 2
),
coverage AS (
    SELECT coalesce(ad.date, tracked.date) AS date,
           coalesce(ad.campaign_id, tracked.campaign_id) AS campaign_id,
           CAST(coalesce(ad_cost, 0) AS DOUBLE) AS ad_cost, CAST(coalesce(ad_clicks, 0) AS BIGINT) AS ad_clicks,
           CAST(coalesce(session_cost, 0) AS DOUBLE) AS session_cost,
           CAST(coalesce(sessions, 0) AS BIGINT) AS sessions,
           coalesce(ad_cost, 0) - coalesce(session_cost, 0) AS dgap,
           CAST(coalesce(ad_cost, 0) - coalesce(session_cost, 0) AS DOUBLE) AS cost_gap,
           CAST(coalesce(ad_clicks, 0) - coalesce(sessions, 0) AS BIGINT) AS click_gap
    FROM ad FULL JOIN tracked ON ad.date = tracked.date AND ad.campaign_id = tracked.campaign_id
),
coverage_flagged AS (
    SELECT * EXCLUDE (dgap), abs(dgap) <= 0.01 AND click_gap = 0 AS covered FROM coverage
)"""

COST_COVERAGE_SQL = f"WITH {_SESS},\n{_COVERAGE_CTE}\nSELECT * FROM coverage_flagged"

CAMPAIGN_COST_ISSUES_SQL = f"""WITH {_SESS},
{_COVERAGE_CTE},
per AS (
    SELECT campaign_id, CAST(sum(CAST(abs(cost_gap) AS DECIMAL(38,10))) AS DOUBLE) AS abs_gap,
           CAST(sum(CAST(cost_gap AS DECIMAL(38,10))) AS DOUBLE) AS net_gap,
           count(*) AS days, count(*) FILTER (WHERE NOT covered) AS days_off,
           CAST(sum(CAST(ad_cost AS DECIMAL(38,10))) AS DOUBLE) AS ad_cost,
           CAST(sum(CAST(session_cost AS DECIMAL(38,10))) AS DOUBLE) AS session_cost
    FROM coverage_flagged GROUP BY campaign_id
)
SELECT CAST(row_number() OVER (ORDER BY abs_gap DESC, campaign_id) AS INTEGER) AS rank,
       campaign_id, abs_gap, net_gap, days, days_off, ad_cost, session_cost
FROM per ORDER BY abs_gap DESC, campaign_id LIMIT 10"""

_DAILY_CTE = """
daily AS (SELECT conv_date AS date, count(*) AS n, sum(revenue) AS rev FROM conversions_c GROUP BY 1),
cal AS (SELECT CAST(unnest(generate_series(min(conv_date), max(conv_date), INTERVAL 1 DAY)) AS DATE) AS date
        FROM conversions_c),
series AS (
    SELECT cal.date, CAST(coalesce(n, 0) AS BIGINT) AS conversions, coalesce(rev, 0.0) AS revenue
    FROM cal LEFT JOIN daily USING (date)
)"""


def _flag_sql(col: str, part: str = "") -> tuple[str, str]:
    w = f"OVER ({part} ORDER BY date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)"
    mean = f"avg({col}) {w}"
    sd = f"stddev_samp({col}) {w}"
    idx = f"row_number() OVER ({part} ORDER BY date)"
    flag = (f"coalesce({idx} > 7 AND CASE WHEN {sd} = 0 THEN abs({col} - {mean}) > 0 "
            f"ELSE abs({col} - {mean}) > 3 * {sd} END, false)")
    return mean, flag


_cm, _cf = _flag_sql("conversions")
_rm, _rf = _flag_sql("revenue")
CONVERSION_STABILITY_SQL = f"""WITH {_CONV},
{_DAILY_CTE}
SELECT date, conversions, revenue, {_cm} AS count_mean7, {_cf} AS count_flag,
       {_rm} AS revenue_mean7, {_rf} AS revenue_flag
FROM series"""

CONVERSION_PATTERNS_SQL = f"""WITH {_CONV},
{_DAILY_CTE},
t AS (SELECT *, CAST(date - min(date) OVER () AS DOUBLE) AS x FROM series),
overall AS (SELECT avg(conversions) AS mean_all, regr_slope(conversions, x) AS slope FROM t)
SELECT CAST(isodow(date) AS INTEGER) AS weekday, count(*) AS days,
       avg(conversions) AS avg_conversions,
       avg(conversions) / nullif(any_value(mean_all), 0) AS weekday_index,
       any_value(slope) AS trend_slope
FROM t, overall GROUP BY 1"""

_sf_mean, _sf_flag = _flag_sql("sessions", "PARTITION BY channel_name")
_sh_mean, _sh_flag = _flag_sql("share", "PARTITION BY channel_name")
CHANNEL_STABILITY_SQL = f"""WITH {_SESS},
bounds AS (SELECT min(event_date) AS lo, max(event_date) AS hi FROM sessions_c),
channels AS (SELECT DISTINCT channel_name FROM sessions_c),
cal AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM bounds),
grid AS (SELECT date, channel_name FROM cal, channels),
daily AS (SELECT event_date AS date, channel_name, count(*) AS n FROM sessions_c GROUP BY 1, 2),
g AS (SELECT grid.date, grid.channel_name, CAST(coalesce(n, 0) AS BIGINT) AS sessions
      FROM grid LEFT JOIN daily USING (date, channel_name)),
s AS (SELECT *, coalesce(sessions / nullif(sum(sessions) OVER (PARTITION BY date), 0), 0.0) AS share
      FROM g)
SELECT date, channel_name, sessions, share, {_sf_flag} AS sessions_flag, {_sh_flag} AS share_flag
FROM s"""

BACKEND_ROW_DIFF_SQL = """WITH
t AS (SELECT conv_id, user_id, conv_date, market, revenue, count(*) AS t FROM conversions GROUP BY ALL),
b AS (SELECT conv_id, user_id, conv_date, market, revenue, count(*) AS b FROM conversions_backend GROUP BY ALL),
j AS (
    SELECT coalesce(t.conv_id, b.conv_id) AS conv_id, coalesce(t.user_id, b.user_id) AS user_id,
           coalesce(t.conv_date, b.conv_date) AS conv_date, coalesce(t.market, b.market) AS market,
           coalesce(t.revenue, b.revenue) AS revenue, coalesce(t, 0) AS t, coalesce(b, 0) AS b
    FROM t FULL JOIN b ON t.conv_id IS NOT DISTINCT FROM b.conv_id
        AND t.user_id IS NOT DISTINCT FROM b.user_id AND t.conv_date IS NOT DISTINCT FROM b.conv_date
        AND t.market IS NOT DISTINCT FROM b.market AND t.revenue IS NOT DISTINCT FROM b.revenue
),
sides AS (
    SELECT conv_id, user_id, conv_date, market, revenue, 'both' AS side, least(t, b) AS n FROM j
    UNION ALL SELECT conv_id, user_id, conv_date, market, revenue, 'tracked_only', t - least(t, b) FROM j
    UNION ALL SELECT conv_id, user_id, conv_date, market, revenue, 'backend_only', b - least(t, b) FROM j
)
SELECT conv_id, user_id, conv_date, market, revenue, side, CAST(n AS BIGINT) AS n FROM sides WHERE n > 0"""

BACKEND_FIELD_DIFF_SQL = """WITH
t AS (
    SELECT conv_id, count(*) AS tracked_rows,
           arg_min(user_id, (conv_date, conv_time, loaded_at)) AS user_id,
           arg_min(conv_date, (conv_date, conv_time, loaded_at)) AS conv_date,
           arg_min(market, (conv_date, conv_time, loaded_at)) AS market,
           arg_min(revenue, (conv_date, conv_time, loaded_at)) AS revenue
    FROM conversions GROUP BY conv_id
),
b AS (SELECT conv_id, count(*) AS backend_rows, min(user_id) AS user_id, min(conv_date) AS conv_date,
             min(market) AS market, min(revenue) AS revenue FROM conversions_backend GROUP BY conv_id),
j AS (
    SELECT coalesce(t.conv_id, b.conv_id) AS conv_id,
           coalesce(tracked_rows, 0) AS tracked_rows, coalesce(backend_rows, 0) AS backend_rows,
           t.conv_id IS NOT NULL AND b.conv_id IS NOT NULL AND t.user_id IS DISTINCT FROM b.user_id AS user_diff,
           t.conv_id IS NOT NULL AND b.conv_id IS NOT NULL AND t.conv_date IS DISTINCT FROM b.conv_date AS date_diff,
           t.conv_id IS NOT NULL AND b.conv_id IS NOT NULL AND t.market IS DISTINCT FROM b.market AS market_diff,
           t.conv_id IS NOT NULL AND b.conv_id IS NOT NULL AND abs(CAST(t.revenue AS DECIMAL(38,10)) - CAST(b.revenue AS DECIMAL(38,10))) > 0.01 AS revenue_diff
    FROM t FULL JOIN b ON t.conv_id = b.conv_id
),
i AS (
    SELECT *, CASE WHEN tracked_rows = 0 THEN 'missing' WHEN backend_rows = 0 THEN 'extra'
                   WHEN tracked_rows > 1 THEN 'repeated'
                   WHEN user_diff OR date_diff OR market_diff OR revenue_diff THEN 'mismatch' END AS issue
    FROM j
)
SELECT conv_id, issue, tracked_rows, backend_rows, user_diff, date_diff, market_diff, revenue_diff
FROM i WHERE issue IS NOT NULL"""

ATTRIBUTION_SUM_CHECK_SQL = """SELECT conv_id, rows, total_ihc, invalid FROM (
    SELECT conv_id, count(*) AS rows,
           coalesce(sum(ihc) FILTER (WHERE ihc IS NOT NULL AND isfinite(ihc) OR isinf(ihc)), 0.0) AS total_ihc,
           count(*) FILTER (WHERE ihc IS NULL OR (NOT isfinite(ihc) AND NOT isinf(ihc))) AS invalid
    FROM attribution_customer_journey GROUP BY conv_id)
WHERE invalid > 0 OR abs(total_ihc - 1) > 1e-6"""

ATTRIBUTION_RANGE_CHECK_SQL = """SELECT conv_id, session_id, ihc, problem FROM (
    SELECT *, CASE WHEN ihc IS NULL THEN 'null' WHEN NOT isfinite(ihc) AND NOT isinf(ihc) THEN 'nan'
                   WHEN ihc < 0 THEN 'negative' WHEN ihc > 1 THEN 'above_one' END AS problem
    FROM attribution_customer_journey)
WHERE problem IS NOT NULL"""

ORPHAN_CHECK_SQL = """
SELECT 'attribution_customer_journey' AS source, conv_id, session_id, 'conversion' AS missing
FROM attribution_customer_journey a WHERE NOT EXISTS (SELECT 1 FROM conversions c WHERE c.conv_id = a.conv_id)
UNION ALL
SELECT 'attribution_customer_journey', conv_id, session_id, 'session'
FROM attribution_customer_journey a WHERE NOT EXISTS (SELECT 1 FROM session_sources s WHERE s.session_id = a.session_id)
UNION ALL
SELECT 'session_costs', NULL, session_id, 'session'
FROM session_costs k WHERE NOT EXISTS (SELECT 1 FROM session_sources s WHERE s.session_id = k.session_id)"""

JOURNEY_VALIDITY_CHECK_SQL = f"""WITH {_SESS},
{_CONV},
j AS (
    SELECT a.conv_id, a.session_id, s.user_id AS session_user, c.user_id AS conv_user,
           s.session_ts, c.conv_ts
    FROM attribution_customer_journey a
    JOIN sessions_c s ON a.session_id = s.session_id
    JOIN conversions_c c ON a.conv_id = c.conv_id
)
SELECT conv_id, session_id, 'other_user' AS problem, session_user, conv_user, session_ts, conv_ts
FROM j WHERE session_user IS DISTINCT FROM conv_user
UNION ALL
SELECT conv_id, session_id, 'not_before', session_user, conv_user, session_ts, conv_ts
FROM j WHERE NOT coalesce(session_ts < conv_ts, false)"""


_TABLE_COLUMNS = {
    "session_sources": ["session_id", "user_id", "event_date", "event_time", "channel_name",
                        "campaign_name", "campaign_id", "market", "device",
                        "holder_engagement", "closer_engagement", "impression_interaction",
                        "loaded_at"],
    "session_costs": ["session_id", "cost"],
    "conversions": ["conv_id", "user_id", "conv_date", "conv_time", "market", "revenue",
                    "loaded_at"],
    "conversions_backend": ["conv_id", "user_id", "conv_date", "market", "revenue"],
    "adwords_costs": ["event_date", "campaign_id", "cost", "clicks"],
    "attribution_customer_journey": ["conv_id", "session_id", "ihc"],
}


def _dup_sql(table: str, keys: list[str]) -> str:
    key = " || '|' || ".join(f"CAST({k} AS VARCHAR)" for k in keys)
    return (f"SELECT '{table}' AS table_name, {key} AS key_value, count(*) AS rows, "
            f"count(DISTINCT ({', '.join(_TABLE_COLUMNS[table])},)) AS distinct_rows FROM {table} "
            f"GROUP BY {', '.join(keys)} HAVING count(*) > 1")


DUPLICATE_KEY_CHECK_SQL = "\nUNION ALL\n".join(_dup_sql(t, k) for t, k in KEYS.items())

def _constraint_sql() -> str:
    parts = []
    for table, cols in _TABLE_COLUMNS.items():
        for c in cols:
            if (table, c) not in REQUIRED_EXEMPT:
                parts.append((table, c, "required", f"{c} IS NULL"))
        for c in FLAG_COLUMNS.get(table, []):
            parts.append((table, c, "flag", f"{c} IS NOT NULL AND {c} NOT IN (0, 1)"))
        for c in DATE_COLUMNS.get(table, []):
            parts.append((table, c, "date",
                          f"{c} IS NOT NULL AND (NOT regexp_full_match({c}, {_ISO}) "
                          f"OR try_cast({c} AS DATE) IS NULL)"))
        for c in TIME_COLUMNS.get(table, []):
            parts.append((table, c, "time", f"{c} IS NOT NULL AND NOT regexp_full_match({c}, {_TIME})"))
        for c in NEGATIVE_COLUMNS.get(table, []):
            parts.append((table, c, "negative", f"{c} IS NOT NULL AND {c} < 0"))
    return "\nUNION ALL\n".join(
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, '{r}' AS rule, "
        f"count(*) FILTER (WHERE {p}) AS violations FROM {t}" for t, c, r, p in parts)


CONSTRAINT_CHECK_SQL = _constraint_sql()

CHANNEL_MAPPING_CHECK_SQL = f"""WITH {_SESS}
SELECT * FROM (
    SELECT campaign_id,
           list_sort(list_distinct(list(channel_name) FILTER (WHERE channel_name IS NOT NULL))) AS channels,
           list_sort(list_distinct(list(campaign_name) FILTER (WHERE campaign_name IS NOT NULL))) AS names,
           count(*) AS sessions
    FROM sessions_c WHERE campaign_id IS NOT NULL GROUP BY campaign_id)
WHERE len(channels) > 1 OR len(names) > 1"""

"""Session cost, attributed revenue and the daily channel report.

The report sums cost per session date and channel, each session once, and
next to it the credit and credited revenue of the same sessions.  Cost and
credit are aggregated separately and only then joined: joining credit rows to
cost first would count a session's cost once per journey it belongs to.  Both
aggregates have one row per (channel, day), so the final join is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.kpis import cpo, roas
from touchline.operators.conform import CONVERSIONS_CONFORMED_CTE as _CONV
from touchline.operators.conform import SESSIONS_CONFORMED_CTE as _SESS
from touchline.operators.journeys import JOURNEY_CREDIT_CTE as _CREDIT

REPORT_COLUMNS = ["channel_name", "date", "cost", "ihc", "ihc_revenue"]
REPORT_KPI_COLUMNS = REPORT_COLUMNS + ["CPO", "ROAS"]


def attach_costs(sessions: DataFrame, costs: DataFrame) -> DataFrame:
    """Every conformed session with its cost, 0 when there is no row or it is null.

    Cost rows of unknown sessions drop out.  ``session_costs`` holds one row
    per session id; should a feed repeat an id, its costs are summed rather
    than multiplying sessions.
    """
    per_session = costs.groupBy("session_id").agg(
        F.sum("cost").alias("_cost"), F.lit(True).alias("has_cost_row"))
    return (sessions.join(per_session, "session_id", "left")
            .withColumn("cost", F.coalesce(F.col("_cost"), F.lit(0.0)))
            .withColumn("has_cost_row", F.coalesce(F.col("has_cost_row"), F.lit(False)))
            .drop("_cost"))


def attributed_revenue(credit: DataFrame, conversions: DataFrame) -> DataFrame:
    """ihc * revenue per credit row, revenue from the conformed conversion."""
    rev = conversions.select("conv_id", "revenue")
    return (credit.join(rev, "conv_id")
            .withColumn("ihc_revenue", F.col("ihc") * F.col("revenue")))


def credit_by_channel_day(pairs: DataFrame) -> DataFrame:
    """Sum of credit and credited revenue per session channel and session date.

    ``pairs`` needs channel_name, event_date, ihc and revenue per credit row.
    """
    return pairs.groupBy("channel_name", F.col("event_date").alias("date")).agg(
        F.sum("ihc").alias("ihc"),
        F.sum(F.col("ihc") * F.col("revenue")).alias("ihc_revenue"))


def channel_report(sessions_with_cost: DataFrame, pairs: DataFrame,
                   with_kpis: bool = True) -> DataFrame:
    """One row per (channel_name, date) that has a session, with CPO and ROAS."""
    cost = sessions_with_cost.groupBy(
        "channel_name", F.col("event_date").alias("date")).agg(F.sum("cost").alias("cost"))
    credit = credit_by_channel_day(pairs)
    report = (cost.join(credit, ["channel_name", "date"], "left")
              .select("channel_name", "date", "cost",
                      F.coalesce("ihc", F.lit(0.0)).alias("ihc"),
                      F.coalesce("ihc_revenue", F.lit(0.0)).alias("ihc_revenue")))
    if with_kpis:
        report = add_report_kpis(report)
    return report


def add_report_kpis(report: DataFrame) -> DataFrame:
    """Append CPO = cost / ihc and ROAS = ihc_revenue / cost, null on a zero divisor."""
    return report.select(*REPORT_COLUMNS,
                         cpo("cost", "ihc").alias("CPO"),
                         roas("ihc_revenue", "cost").alias("ROAS"))


def credit_with_session_and_revenue(credit: DataFrame, sessions: DataFrame,
                                    conversions: DataFrame) -> DataFrame:
    """Stored or vendor credit joined to the session's channel and date and the revenue.

    Only rows whose conversion and session are both known and whose credit
    is a number take part.
    """
    good = credit.where(F.col("ihc").isNotNull() & ~F.isnan("ihc"))
    s = sessions.select("session_id", "channel_name", "event_date")
    c = conversions.select("conv_id", "revenue")
    return good.join(s, "session_id").join(c, "conv_id")


# ------------------------------------------------------- reference SQL (DuckDB)

_COST_CTE = """
cost_per_session AS (SELECT session_id, sum(cost) AS cost FROM session_costs GROUP BY session_id),
sess_cost AS (
    SELECT s.*, coalesce(k.cost, 0.0) AS cost, k.session_id IS NOT NULL AS has_cost_row
    FROM sessions_c s LEFT JOIN cost_per_session k USING (session_id)
),
cost_day AS (SELECT channel_name, event_date AS date, sum(cost) AS cost FROM sess_cost GROUP BY 1, 2)"""

_REPORT_SELECT = """SELECT a.channel_name, a.date, a.cost, coalesce(b.ihc, 0.0) AS ihc,
       coalesce(b.ihc_revenue, 0.0) AS ihc_revenue{kpis}
FROM cost_day a LEFT JOIN credit_day b ON a.channel_name = b.channel_name AND a.date = b.date"""

_KPIS = """,
       a.cost / nullif(coalesce(b.ihc, 0.0), 0) AS CPO,
       coalesce(b.ihc_revenue, 0.0) / nullif(a.cost, 0) AS ROAS"""

_COMPUTED_CREDIT_DAY = """
credit_day AS (SELECT channel_name, event_date AS date, sum(ihc) AS ihc,
                      sum(ihc * revenue) AS ihc_revenue FROM credit_ihc GROUP BY 1, 2)"""

_VENDOR_CREDIT_DAY = """
vendor AS (
    SELECT a.ihc, s.channel_name, s.event_date, c.revenue
    FROM attribution_customer_journey a
    JOIN sessions_c s USING (session_id) JOIN conversions_c c USING (conv_id)
    WHERE a.ihc IS NOT NULL AND (isfinite(a.ihc) OR isinf(a.ihc))
),
credit_day AS (SELECT channel_name, event_date AS date, sum(ihc) AS ihc,
                      sum(ihc * revenue) AS ihc_revenue FROM vendor GROUP BY 1, 2)"""

_ALL = f"WITH {_SESS},\n{_CONV},\n{_CREDIT},\n{_COST_CTE},\n"

CHANNEL_REPORT_SQL = _ALL + _COMPUTED_CREDIT_DAY + "\n" + _REPORT_SELECT.format(kpis=_KPIS)

CHANNEL_REPORT_NO_KPI_SQL = _ALL + _COMPUTED_CREDIT_DAY + "\n" + _REPORT_SELECT.format(kpis="")

VENDOR_CHANNEL_REPORT_SQL = _ALL + _VENDOR_CREDIT_DAY + "\n" + _REPORT_SELECT.format(kpis=_KPIS)

SESSION_COSTS_ATTACHED_SQL = _ALL + """
noop AS (SELECT 1)
SELECT session_id, user_id, event_date, channel_name, campaign_id, cost, has_cost_row FROM sess_cost"""

ATTRIBUTED_REVENUE_SQL = _ALL + """
noop AS (SELECT 1)
SELECT conv_id, session_id, ihc, revenue, ihc * revenue AS ihc_revenue FROM credit_ihc"""

STORED_ATTRIBUTION_SQL = _ALL + """
noop AS (SELECT 1)
SELECT conv_id, session_id, ihc, conv_date FROM credit_ihc"""

CREDIT_ONLY_SQL = _ALL + """
noop AS (SELECT 1)
SELECT conv_id, session_id, ihc FROM credit_ihc"""

LEARNED_CHANNEL_REPORT_SQL = _ALL + """
exposed AS (
    SELECT DISTINCT journey_id, converted, lower(regexp_replace(t.channel_name, '^\\s+|\\s+$', '', 'g')) AS channel_name
    FROM (SELECT journey_id, converted, unnest(sessions) AS t FROM journey_samples WHERE conversion_type = 'purchase')
),
learned AS (SELECT channel_name, (sum(converted) + 1) / (count(*) + 2) AS weight FROM exposed
            WHERE channel_name IS NOT NULL GROUP BY 1),
weighted AS (SELECT c.*, coalesce(l.weight, 0.5) AS weight
             FROM credit c LEFT JOIN learned l ON l.channel_name = c.channel_name),
shared AS (
    SELECT *, (initializer + closer + CASE
        WHEN n_holders > 0 THEN holder_engagement * weight / sum(holder_engagement * weight) OVER (PARTITION BY conv_id)
        ELSE weight / sum(weight) OVER (PARTITION BY conv_id) END) / 3.0 AS learned_ihc FROM weighted
),
credit_day AS (SELECT channel_name, event_date AS date, sum(learned_ihc) AS ihc,
                      sum(learned_ihc * revenue) AS ihc_revenue FROM shared GROUP BY 1, 2)
SELECT r.*, coalesce(l.weight, 0.5) AS weight FROM (
""" + _REPORT_SELECT.format(kpis=_KPIS) + ") r LEFT JOIN learned l ON l.channel_name = r.channel_name"

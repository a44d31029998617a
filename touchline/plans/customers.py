"""Named campaign and customer analytics jobs over the landed tables of one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators import campaigns, customers
from touchline.operators.attribution import channel_credit_shares
from touchline.plans.common import Conformed
from touchline.operators.journeys import journey_pairs, user_scan
from touchline.operators.reporting import attach_costs
from touchline.sources.tables import Tables


class _Inputs:
    def __init__(self, spark: SparkSession, data_dir: str):
        self.t = Tables(spark, data_dir)
        self._c = Conformed(self.t)

    @property
    def sessions(self) -> DataFrame:
        return self._c.sessions

    @property
    def conversions(self) -> DataFrame:
        return self._c.conversions

    def pairs(self) -> DataFrame:
        return journey_pairs(self.sessions, self.conversions)

    def sessions_cost_phase(self) -> DataFrame:
        return attach_costs(campaigns.engagement_phases(self.sessions, self.conversions),
                            self.t.session_costs)

    def channel_revenue(self) -> DataFrame:
        shares = channel_credit_shares(self.t.attribution_customer_journey, self.sessions)
        return customers.channel_revenue(shares, self.conversions)


def engagement_phase_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each session labelled new or return by whether its user had bought before."""
    i = _Inputs(spark, data_dir)
    return campaigns.engagement_phases(i.sessions, i.conversions).select(
        "session_id", "user_id", "session_ts", "engagement_phase")


def engagement_phase_from_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same labels read off the per-user ordered scan used by the journeys."""
    i = _Inputs(spark, data_dir)
    scanned = user_scan(i.sessions, i.conversions)
    return scanned.where(F.col("kind") == 1).select(
        F.col("eid").alias("session_id"), "user_id", F.col("ts").alias("session_ts"),
        "engagement_phase")


def campaign_performance_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily campaign performance by date, channel, campaign, device and phase."""
    i = _Inputs(spark, data_dir)
    return campaigns.campaign_performance(i.sessions_cost_phase(), i.pairs())


def influenced_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per channel: distinct conversions touched, touches and credit."""
    return campaigns.influenced_conversions(_Inputs(spark, data_dir).pairs())


def kpi_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Campaign KPIs with channel subtotals and a grand total."""
    i = _Inputs(spark, data_dir)
    return campaigns.kpi_rollup(attach_costs(i.sessions, i.t.session_costs), i.pairs(), i.sessions)


def kpi_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversion rate by channel and device."""
    i = _Inputs(spark, data_dir)
    return campaigns.kpi_pivot(i.sessions, i.pairs())


def phase_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credit by phase per channel, shares and main role."""
    return campaigns.phase_profile(_Inputs(spark, data_dir).pairs())


def campaign_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per campaign: cpc, roi, cpa, cpro and cvr."""
    i = _Inputs(spark, data_dir)
    return campaigns.campaign_kpis(i.sessions_cost_phase(), i.pairs())


def top_channel_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent channel sequences over the last four touches."""
    return campaigns.top_channel_paths(_Inputs(spark, data_dir).pairs())


def period_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue, orders, customers and returning share."""
    return customers.period_overview(_Inputs(spark, data_dir).conversions)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohorts by first purchase month with retention by age."""
    return customers.cohort_retention(_Inputs(spark, data_dir).conversions)


def customer_development(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order history per customer: number, gap, revenue change, running value."""
    return customers.customer_development(_Inputs(spark, data_dir).conversions)


def rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency, frequency and monetary quintiles per customer."""
    return customers.rfm_segments(_Inputs(spark, data_dir).conversions)


def revenue_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal-width histogram of conversion revenue over [0, 500] in 20 bins."""
    return customers.histogram(_Inputs(spark, data_dir).conversions, "revenue", 0.0, 500.0, 20)


def journey_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distribution of journey length, channel variety and time to convert."""
    return customers.journey_statistics(_Inputs(spark, data_dir).pairs())


def approx_journey_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The journey distribution with approximate percentiles."""
    return customers.approx_journey_statistics(_Inputs(spark, data_dir).pairs())


def approx_channel_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct users and exact sessions per channel and month."""
    return customers.approx_channel_reach(_Inputs(spark, data_dir).sessions)


def channel_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly vendor-attributed revenue per channel with share, change and moving average."""
    return customers.channel_trend(_Inputs(spark, data_dir).channel_revenue())


def top_channels_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's three most credited channels."""
    return customers.top_channels_per_user(_Inputs(spark, data_dir).channel_revenue())

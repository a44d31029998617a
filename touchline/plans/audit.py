"""Named data quality jobs over the landed tables of one folder."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators import quality
from touchline.operators.conform import conform_conversions, conform_sessions
from touchline.operators.journeys import unattributed_conversions
from touchline.plans.common import Conformed
from touchline.sources.tables import Tables

AUDITED_TABLES = ["session_sources", "session_costs", "conversions",
                  "conversions_backend", "adwords_costs", "attribution_customer_journey"]


def _raw_tables(t: Tables) -> dict[str, DataFrame]:
    return {name: getattr(t, name) for name in AUDITED_TABLES}


def cost_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Platform cost and clicks against tracked sessions per day and search campaign."""
    t = Tables(spark, data_dir)
    return quality.cost_coverage(t.adwords_costs, conform_sessions(t.session_sources).rows,
                                 t.session_costs)


def campaign_cost_issues(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Campaigns ranked by summed absolute daily cost gap."""
    return quality.campaign_cost_issues(cost_coverage(spark, data_dir), k)


def conversion_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily conversion count and revenue with jump and drop flags."""
    t = Tables(spark, data_dir)
    return quality.conversion_stability(conform_conversions(t.conversions).rows)


def conversion_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekday rhythm and linear trend of daily conversions."""
    t = Tables(spark, data_dir)
    return quality.conversion_patterns(conform_conversions(t.conversions).rows)


def channel_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily sessions and share per channel with shift flags."""
    t = Tables(spark, data_dir)
    return quality.channel_stability(conform_sessions(t.session_sources).rows)


def backend_row_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracked against backend conversions as multisets of rows."""
    t = Tables(spark, data_dir)
    tracked = t.conversions.select("conv_id", "user_id", "conv_date", "market", "revenue")
    return quality.backend_row_diff(tracked, t.conversions_backend)


def backend_field_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per conversion id: missing, extra, repeated or mismatching fields."""
    t = Tables(spark, data_dir)
    return quality.backend_field_diff(t.conversions, t.conversions_backend)


def attribution_sum_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversions whose delivered credit does not sum to one."""
    return quality.attribution_sum_check(Tables(spark, data_dir).attribution_customer_journey)


def attribution_range_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered credit that is missing, NaN, negative or above one."""
    return quality.attribution_range_check(Tables(spark, data_dir).attribution_customer_journey)


def orphan_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribution and cost rows that point to no known conversion or session."""
    t = Tables(spark, data_dir)
    return quality.orphan_check(t.attribution_customer_journey, t.session_costs,
                                t.conversions, t.session_sources)


def journey_validity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credited sessions of another user or not before the conversion."""
    t = Tables(spark, data_dir)
    return quality.journey_validity_check(
        t.attribution_customer_journey, conform_sessions(t.session_sources).rows,
        conform_conversions(t.conversions).rows)


def duplicate_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated primary keys in the landed tables."""
    return quality.duplicate_key_check(_raw_tables(Tables(spark, data_dir)))


def constraint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule violations per table, column and rule."""
    return quality.constraint_check(_raw_tables(Tables(spark, data_dir)))


def channel_mapping_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Campaign ids filed under several channels or names."""
    t = Tables(spark, data_dir)
    return quality.channel_mapping_check(conform_sessions(t.session_sources).rows)


def data_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Findings of every audit as (check, finding) rows, the finding as JSON.

    Descriptive results (the weekday rhythm) are reported whole; the other
    checks contribute only rows that signal a problem.
    """
    t = Tables(spark, data_dir)
    c = Conformed(t)
    sessions, convs = c.sessions, c.conversions
    raw = _raw_tables(t)
    coverage = quality.cost_coverage(t.adwords_costs, sessions, t.session_costs)
    tracked = t.conversions.select("conv_id", "user_id", "conv_date", "market", "revenue")
    checks = {
        "cost_coverage": coverage.where(~F.col("covered")),
        "campaign_cost_issues": quality.campaign_cost_issues(coverage),
        "conversion_stability": quality.conversion_stability(convs).where(
            F.col("count_flag") | F.col("revenue_flag")),
        "conversion_patterns": quality.conversion_patterns(convs),
        "channel_stability": quality.channel_stability(sessions).where(
            F.col("sessions_flag") | F.col("share_flag")),
        "backend_row_diff": quality.backend_row_diff(tracked, t.conversions_backend).where(
            F.col("side") != "both"),
        "backend_field_diff": quality.backend_field_diff(t.conversions, t.conversions_backend),
        "attribution_sum_check": quality.attribution_sum_check(t.attribution_customer_journey),
        "attribution_range_check": quality.attribution_range_check(t.attribution_customer_journey),
        "orphan_check": quality.orphan_check(t.attribution_customer_journey, t.session_costs,
                                             t.conversions, t.session_sources),
        "journey_validity_check": quality.journey_validity_check(
            t.attribution_customer_journey, sessions, convs),
        "duplicate_key_check": quality.duplicate_key_check(raw),
        "constraint_check": quality.constraint_check(raw).where(F.col("violations") > 0),
        "channel_mapping_check": quality.channel_mapping_check(sessions),
        "unattributed_conversions": unattributed_conversions(sessions, convs),
    }
    parts = [df.select(F.lit(name).alias("check_name"),
                       F.to_json(F.struct(*df.columns)).alias("finding"))
             for name, df in checks.items()]
    return reduce(DataFrame.unionByName, parts)

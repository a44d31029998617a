"""Named jobs of the attribution core, each reading the landed tables of one folder.

Every function takes a session and the folder of landed tables and returns
the result as a DataFrame; jobs that store tables write them under a fresh
sub-folder of the shared work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.operators import acquisition, conform, journeys, lookbacks, maturity, repair, reporting, true_figures
from touchline.operators.attribution import channel_credit_shares, vendor_credit
from touchline.plans.attribution import run_attribution
from touchline.plans.common import Conformed
from touchline.session import shared_dir
from touchline.sources import store
from touchline.sources.tables import Tables


def _sessions(t: Tables) -> DataFrame:
    return conform.conform_sessions(t.session_sources).rows


def _conversions(t: Tables) -> DataFrame:
    return conform.conform_conversions(t.conversions).rows


def conformed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed row per session; invalid dates or times are quarantined."""
    return _sessions(Tables(spark, data_dir))


def conformed_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed row per conversion, repeats collapsed to the earliest."""
    return _conversions(Tables(spark, data_dir))


def conversions_in_range(spark: SparkSession, data_dir: str,
                         start: str = "2023-03-01", end: str = "2023-03-31") -> DataFrame:
    """Conformed conversions of an inclusive date range, the input of a ranged run."""
    raw = conform.landed_up_to(Tables(spark, data_dir).conversions, "conv_date", end)
    return conform.filter_date_range(conform.conform_conversions(raw).rows,
                                     "conv_date", start, end)


def customer_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """All earlier sessions of the buyer per conversion, with position and length."""
    c = Conformed(Tables(spark, data_dir))
    return journeys.customer_journeys(c.sessions, c.conversions)


def phase_credit_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initializer, holder and closer credit per journey row, blended into ihc."""
    c = Conformed(Tables(spark, data_dir))
    return journeys.phase_credits(c.sessions, c.conversions)


def lookback_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credit per channel when journeys reach back 7, 30 or 90 days or without limit."""
    c = Conformed(Tables(spark, data_dir))
    return lookbacks.compare_lookbacks(c.sessions, c.conversions)


def credit_maturity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of a session day's credit that is known after 0 to 90 days, per channel."""
    c = Conformed(Tables(spark, data_dir))
    return maturity.credit_maturity(c.sessions, c.conversions)


def unattributed_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversions without any earlier session of their user."""
    c = Conformed(Tables(spark, data_dir))
    return journeys.unattributed_conversions(c.sessions, c.conversions)


def session_costs_attached(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every session with its cost, 0 when unknown."""
    t = Tables(spark, data_dir)
    return reporting.attach_costs(_sessions(t), t.session_costs).select(
        "session_id", "user_id", "event_date", "channel_name", "campaign_id",
        "cost", "has_cost_row")


def attributed_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every credited session with its share of the conversion's revenue."""
    c = Conformed(Tables(spark, data_dir))
    pairs = journeys.journey_pairs(c.sessions, c.conversions)
    return pairs.select("conv_id", "session_id", "ihc", "revenue",
                        (F.col("ihc") * F.col("revenue")).alias("ihc_revenue"))


def attribution_reporting_run(spark: SparkSession, data_dir: str,
                              start=None, end=None) -> DataFrame:
    """Daily run: journeys, credit, stored tables, report and CSV export."""
    t = Tables(spark, data_dir)
    return run_attribution(spark, t.session_sources, t.session_costs, t.conversions,
                           shared_dir(spark, "attribution-run"), start, end).report


def report_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exported report CSV of a full run, read back with its declared types."""
    t = Tables(spark, data_dir)
    result = run_attribution(spark, t.session_sources, t.session_costs, t.conversions,
                             shared_dir(spark, "attribution-run"))
    return store.read_report_csv(spark, result.tables.export)


def vendor_channel_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily channel report with the vendor's credit instead of computed credit."""
    t = Tables(spark, data_dir)
    sessions, convs = _sessions(t), _conversions(t)
    credit = reporting.credit_with_session_and_revenue(
        vendor_credit(t.attribution_customer_journey), sessions, convs)
    return reporting.channel_report(reporting.attach_costs(sessions, t.session_costs), credit)


def channel_credit_shares_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vendor credit turned into the fraction of each conversion per channel."""
    t = Tables(spark, data_dir)
    return channel_credit_shares(t.attribution_customer_journey, _sessions(t))


def corrected_channel_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The channel report on backend conversions and platform cost, next to the tracked figures.

    Backend and platform rows with an invalid date are written to a quarantine.
    """
    c = Conformed(Tables(spark, data_dir))
    backend = true_figures.with_valid_date(c.t.conversions_backend, "conv_date")
    platform = true_figures.with_valid_date(c.t.adwords_costs, "event_date")
    store.stage(spark, backend.quarantine, "quarantined-backend-conversions")
    store.stage(spark, platform.quarantine, "quarantined-platform-costs")
    sessions = store.stage(spark, reporting.attach_costs(c.sessions, c.t.session_costs), "session-costs")
    return true_figures.corrected_report(sessions, c.conversions, backend.rows, platform.rows)


def acquisition_channel_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers, accumulated revenue and cost per month of first purchase, channel and age."""
    c = Conformed(Tables(spark, data_dir))
    sessions = store.stage(spark, reporting.attach_costs(c.sessions, c.t.session_costs), "session-costs")
    return acquisition.acquisition_value(sessions, c.conversions)


def vendor_credit_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vendor credit where it adds up, computed credit for all other conversions with a journey.

    The repaired credit is stored as an attribution table, refused vendor rows in its quarantine.
    """
    c = Conformed(Tables(spark, data_dir))
    pairs = store.stage(spark, journeys.journey_pairs(c.sessions, c.conversions).select(
        "conv_id", "session_id", "conv_date", "ihc"), "journey-pairs")
    repaired = repair.split_judged(store.stage(
        spark, repair.judge_credit(c.t.attribution_customer_journey, pairs), "judged-credit"))
    tables = store.create_result_tables(spark, shared_dir(spark, "repaired-credit"))
    repaired.refused.write.parquet(tables.quarantine("attribution_customer_journey"))
    store.upsert_attribution(spark, repaired.rows, tables)
    return repaired.rows.drop("conv_date")


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined landed rows per table, reason and arrival day."""
    t = Tables(spark, data_dir)
    parts = [conform.conform_sessions(t.session_sources).quarantine.select(
                 F.lit("session_sources").alias("table_name"), "reason", "loaded_at"),
             conform.conform_conversions(t.conversions).quarantine.select(
                 F.lit("conversions").alias("table_name"), "reason", "loaded_at")]
    return (parts[0].unionByName(parts[1])
            .groupBy("table_name", "reason", F.to_date("loaded_at").alias("arrival_date"))
            .agg(F.count("*").alias("rows")))


def vendor_model_credit_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vendor credit against computed phase credit per channel and conversion month.

    Both sides are reduced to (month, channel) before they meet; shares are
    each side's fraction of that month's credit.
    """
    c = Conformed(Tables(spark, data_dir))
    month = F.trunc("conv_date", "month").alias("month")
    model = journeys.journey_pairs(c.sessions, c.conversions).groupBy(month, "channel_name").agg(
        F.sum("ihc").alias("model_ihc"))
    shares = channel_credit_shares(c.t.attribution_customer_journey, c.sessions).where(
        F.col("channel_name").isNotNull())
    vendor = (shares.join(c.conversions.select("conv_id", "conv_date"), "conv_id")
              .groupBy(month, "channel_name").agg(F.sum("ihc_conv").alias("vendor_ihc")))
    both = vendor.join(model, ["month", "channel_name"], "full").select(
        "month", "channel_name", F.coalesce("vendor_ihc", F.lit(0.0)).alias("vendor_ihc"),
        F.coalesce("model_ihc", F.lit(0.0)).alias("model_ihc"))
    per_month = Window.partitionBy("month")
    return both.select(
        "month", "channel_name", "vendor_ihc", "model_ihc",
        (F.col("vendor_ihc") - F.col("model_ihc")).alias("ihc_gap"),
        F.try_divide(F.col("vendor_ihc"), F.sum("vendor_ihc").over(per_month)).alias("vendor_share"),
        F.try_divide(F.col("model_ihc"), F.sum("model_ihc").over(per_month)).alias("model_share"))


RECONCILIATION_TOLERANCE = 1e-6


def _law_values(df: DataFrame, side: str, values: dict[str, str]) -> DataFrame:
    return df.select(F.explode(F.array(*[
        F.struct(F.lit(law).alias("law"), F.lit(side).alias("side"),
                 F.col(col).cast("double").alias("value"))
        for law, col in values.items()])).alias("x")).select("x.*")


def channel_report_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The laws of the daily report: its stored totals against totals of the inputs.

    One row per law: total report cost equals the cost recorded for known
    sessions, total credit the number of conversions with an earlier session,
    and credited revenue the revenue of those conversions.  The expected side
    takes neither journeys nor report tables, so a lost conversion or a cost
    counted twice shows.  ``holds`` allows a relative tolerance of 1e-6.
    """
    t = Tables(spark, data_dir)
    run = run_attribution(spark, t.session_sources, t.session_costs, t.conversions,
                          shared_dir(spark, "reconciled-run"), export=False)
    return reconcile_report(store.read_channel_reporting(spark, run.tables),
                            Conformed(t, sessions=run.sessions, conversions=run.conversions))


def reconcile_report(report: DataFrame, inputs: Conformed) -> DataFrame:
    """Totals of a channel report against those of the conformed inputs, one row per law."""
    actual = report.agg(F.sum("cost").alias("c"), F.sum("ihc").alias("i"),
                        F.sum("ihc_revenue").alias("r"))
    lone = journeys.unattributed_conversions(inputs.sessions, inputs.conversions)
    expected_conv = inputs.conversions.join(lone, "conv_id", "left_anti").agg(
        F.count("*").alias("n"), F.sum("revenue").alias("r"))
    expected_cost = inputs.t.session_costs.join(inputs.sessions, "session_id", "left_semi").agg(
        F.sum("cost").alias("c"))
    long = (_law_values(actual, "actual", {"total_cost": "c", "total_ihc": "i",
                                           "total_ihc_revenue": "r"})
            .unionByName(_law_values(expected_cost, "expected", {"total_cost": "c"}))
            .unionByName(_law_values(expected_conv, "expected",
                                     {"total_ihc": "n", "total_ihc_revenue": "r"})))
    per = long.groupBy("law").agg(
        F.coalesce(F.max(F.when(F.col("side") == "expected", F.col("value"))), F.lit(0.0))
        .alias("expected"),
        F.coalesce(F.max(F.when(F.col("side") == "actual", F.col("value"))), F.lit(0.0))
        .alias("actual"))
    diff = F.col("actual") - F.col("expected")
    return per.select("law", "expected", "actual", diff.alias("difference"),
                      (F.abs(diff) <= RECONCILIATION_TOLERANCE
                       * F.greatest(F.lit(1.0), F.abs("expected"))).alias("holds"))

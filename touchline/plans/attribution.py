"""The attribution pipeline as runnable jobs.

``run_attribution`` is the daily run: conform the landed tables, build the
journeys of the conversions in an optional date range, attribute them, store
the credit, fill the channel report per session date and export it as CSV.
``rerun_attribution_range`` re-attributes one range against the stored credit
and rewrites the report dates this touches.

The journey pairs are the one large intermediate.  They are written once to
the shared work folder and both the attribution store and the report read
that copy, so nothing recomputes the journey join.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators.conform import (
    conform_conversions, conform_sessions, filter_date_range)
from touchline.operators.journeys import CREDITED_SESSION_COLUMNS, journey_pairs
from touchline.operators.reporting import (
    add_report_kpis, attach_costs, channel_report, credit_with_session_and_revenue)
from touchline.sources import store
from touchline.sources.tables import Tables

_PAIR_COLUMNS = ["conv_id", "session_id", "ihc", "conv_date", "channel_name",
                 "event_date", "revenue"]


class RunResult(NamedTuple):
    """Report and result tables of a run, and the staged rows that it conformed."""
    report: DataFrame
    tables: store.ResultTables
    sessions: DataFrame
    conversions: DataFrame


def _write_quarantine(quarantine: DataFrame, path: str) -> None:
    quarantine.write.mode("overwrite").parquet(path)


def run_attribution(spark: SparkSession, session_sources: DataFrame,
                    session_costs: DataFrame, conversions: DataFrame, root: str,
                    start=None, end=None, export: bool = True) -> RunResult:
    """Daily end-to-end run; returns the report of this run with CPO and ROAS.

    With a date range, only its conversions are attributed and reported.  The
    stored report keeps the credit of all others, and gets every session date it
    lacks, so runs over separate ranges add up to one run over all dates.
    """
    tables = store.create_result_tables(spark, root)
    sessions = conform_sessions(session_sources)
    convs = conform_conversions(conversions)
    _write_quarantine(sessions.quarantine, tables.quarantine("session_sources"))
    _write_quarantine(convs.quarantine, tables.quarantine("conversions"))
    session_rows = store.stage(spark, sessions.rows, "conformed-sessions")
    conv_rows = store.stage(spark, convs.rows, "conformed-conversions")

    in_range = filter_date_range(conv_rows, "conv_date", start, end)
    ranged = start is not None or end is not None
    buyers = _buyers_sessions(spark, session_rows, in_range) if ranged else session_rows
    pairs = store.stage(spark, journey_pairs(buyers, in_range).select(*_PAIR_COLUMNS),
                        "journey-pairs")
    if ranged:
        affected = _replace_credit(spark, tables, in_range, pairs, session_rows)
    else:
        store.upsert_attribution(spark, pairs, tables, replace_conversions=in_range.select("conv_id"))

    # One row per (channel, day): written once and used for the store, the
    # export and the returned result instead of re-reading every day partition.
    report = store.stage(spark, channel_report(attach_costs(session_rows, session_costs), pairs,
                                               with_kpis=False), "report")
    if ranged:
        _rebuild_report(spark, tables, session_rows, session_costs, conv_rows, affected)
    else:
        store.upsert_channel_report(report, tables)
    result = add_report_kpis(report)
    if export:
        store.export_report_csv(result, tables.export)
    return RunResult(result, tables, session_rows, conv_rows)


def _buyers_sessions(spark: SparkSession, sessions: DataFrame, in_range: DataFrame) -> DataFrame:
    """Sessions of those who buy in the range, with what credit takes from them.

    Journeys read their sessions several times; a range has few of all buyers.
    """
    return store.stage(spark, sessions.select(*CREDITED_SESSION_COLUMNS).join(
        in_range.select("user_id"), "user_id", "left_semi"), "buyers-sessions")


def _replace_credit(spark: SparkSession, tables: store.ResultTables, in_range: DataFrame,
                    pairs: DataFrame, sessions: DataFrame) -> list:
    """Store new credit of the conversions in range; returns the session dates whose report changes.

    They change by credit that came or went, or because the store doesn't hold them yet.
    """
    conversions = in_range.select("conv_id")
    old = store.stage(spark, store.read_attribution(spark, tables).join(conversions, "conv_id", "left_semi")
                      .select("session_id", "conv_date"), "replaced-credit")
    credited = old.select("session_id", F.lit(True).alias("credited")).distinct()
    days = (sessions.select("session_id", "event_date").join(credited, "session_id", "left")
            .groupBy("event_date").agg(F.max("credited").alias("credited")))
    stored = store.read_channel_reporting(spark, tables).select(
        F.col("date").alias("event_date"), F.lit(True).alias("stored")).distinct()
    affected = days.join(stored, "event_date", "left").where("credited OR stored IS NULL").select("event_date")
    # Session and conversion dates are calendar days, bounded lists.
    dates = [r[0] for r in affected.union(pairs.select("event_date")).distinct().collect()]
    store.upsert_attribution(spark, pairs, tables, replace_conversions=conversions,
                             dates_hint=[r[0] for r in old.select("conv_date").distinct().collect()])
    return dates


def _rebuild_report(spark: SparkSession, tables: store.ResultTables, sessions: DataFrame,
                    session_costs: DataFrame, convs: DataFrame, dates: list) -> DataFrame:
    """Report of the whole stored credit; its rows of the given dates replace the stored ones."""
    credit = credit_with_session_and_revenue(
        store.read_attribution(spark, tables), sessions, convs)
    report = store.stage(
        spark, channel_report(attach_costs(sessions, session_costs), credit, with_kpis=False),
        "report")
    store.upsert_channel_report(report.where(F.col("date").isin(dates)), tables)
    return report


def rerun_attribution_range(spark: SparkSession, session_sources: DataFrame,
                            session_costs: DataFrame, conversions: DataFrame,
                            root: str, start, end) -> RunResult:
    """Re-attribute conversions of [start, end] and rebuild the report dates it touches.

    Stored credit of conversions in the range is replaced; credit of every
    other conversion is kept.  The report is computed from the whole stored
    table, so journey sessions before the range update earlier dates.
    """
    tables = store.create_result_tables(spark, root)
    sessions = store.stage(spark, conform_sessions(session_sources).rows, "conformed-sessions")
    convs = store.stage(spark, conform_conversions(conversions).rows, "conformed-conversions")
    in_range = filter_date_range(convs, "conv_date", start, end)
    pairs = store.stage(spark, journey_pairs(_buyers_sessions(spark, sessions, in_range), in_range)
                        .select(*_PAIR_COLUMNS), "journey-pairs")

    affected = _replace_credit(spark, tables, in_range, pairs, sessions)
    report = _rebuild_report(spark, tables, sessions, session_costs, convs, affected)
    return RunResult(add_report_kpis(report), tables, sessions, convs)


def attribution_reporting_job(spark: SparkSession, data_dir: str, root: str,
                              start=None, end=None) -> DataFrame:
    """Daily run over the landed tables of ``data_dir``, results under ``root``."""
    t = Tables(spark, data_dir)
    return run_attribution(spark, t.session_sources, t.session_costs, t.conversions,
                           root, start, end).report

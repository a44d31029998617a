"""Named jobs that serialise journeys for an external scorer and collect its credit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.plans.common import Conformed
from touchline.operators.journeys import journey_pairs
from touchline.operators.payloads import journey_payloads, pack_chunks
from touchline.operators.scoring import phase_rule_scorer, score_chunks
from touchline.sources import store
from touchline.sources.tables import Tables


def _payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Conformed(Tables(spark, data_dir))
    pairs = journey_pairs(c.sessions, c.conversions)
    return journey_payloads(pairs)


def journey_payload_chunks(spark: SparkSession, data_dir: str, max_journeys: int = 50,
                           max_sessions: int = 2000) -> DataFrame:
    """Every journey as an ordered touch list, packed into bounded chunks."""
    payloads = store.stage(spark, _payloads(spark, data_dir), "payloads")
    return pack_chunks(payloads, max_journeys, max_sessions)


def external_journey_scoring(spark: SparkSession, data_dir: str, scorer=phase_rule_scorer,
                             max_journeys: int = 50, max_sessions: int = 2000) -> DataFrame:
    """Score every chunk with ``scorer``; the chunks are stored first so a retry resends the same."""
    chunks = store.stage(spark, journey_payload_chunks(spark, data_dir, max_journeys, max_sessions),
                         "chunks")
    return score_chunks(chunks, scorer)

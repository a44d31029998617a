"""Conformed inputs shared by the named jobs.

A job that reads the conformed sessions or conversions in several branches
writes them once to the shared work folder and reads that copy: Spark
cannot reuse a shuffle whose branches prune different columns, and
re-running the conforming aggregate per branch would cost more than one
write.  Jobs that read them once use them directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from touchline.operators.conform import conform_conversions, conform_sessions
from touchline.sources import store
from touchline.sources.tables import Tables


class Conformed:
    """Lazily conformed, optionally staged sessions and conversions of one folder.

    Rows that an earlier step of the job has conformed can be passed in.
    """

    def __init__(self, t: Tables, staged: bool = True, sessions: DataFrame | None = None,
                 conversions: DataFrame | None = None):
        self.t = t
        self.staged = staged
        self._sessions = sessions
        self._conversions = conversions

    @property
    def sessions(self) -> DataFrame:
        if self._sessions is None:
            rows = conform_sessions(self.t.session_sources).rows
            self._sessions = (store.stage(self.t.spark, rows, "conformed-sessions")
                              if self.staged else rows)
        return self._sessions

    @property
    def conversions(self) -> DataFrame:
        if self._conversions is None:
            rows = conform_conversions(self.t.conversions).rows
            self._conversions = (store.stage(self.t.spark, rows, "conformed-conversions")
                                 if self.staged else rows)
        return self._conversions

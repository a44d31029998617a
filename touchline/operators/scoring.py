"""Hand journey chunks to a caller-supplied scorer and collect its credit.

Each chunk is one group of ``applyInPandas``; chunk ids are stable, so a
retried task sends the same chunk again and the result is the same.  The
scorer receives a pandas DataFrame of the chunk's touches (conv_id plus the
touch fields) and returns rows of (conv_id, session_id, ihc).
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.session import ship_code

CREDIT_SCHEMA = "conv_id string, session_id string, ihc double"

Scorer = Callable[[pd.DataFrame], pd.DataFrame]


def score_chunks(chunks: DataFrame, scorer: Scorer, schema: str = CREDIT_SCHEMA) -> DataFrame:
    """Run ``scorer`` once per chunk; returns its credit rows."""
    ship_code(chunks.sparkSession)
    touches = chunks.select("chunk_id", "conv_id", F.explode("journey").alias("t")).select(
        "chunk_id", "conv_id", "t.*")

    def per_chunk(pdf: pd.DataFrame) -> pd.DataFrame:
        return scorer(pdf.drop(columns=["chunk_id"]))

    return touches.groupBy("chunk_id").applyInPandas(per_chunk, schema)


def phase_rule_scorer(touches: pd.DataFrame) -> pd.DataFrame:
    """An in-process scorer applying the initializer-holder-closer rule per journey."""
    out = []
    for conv_id, j in touches.groupby("conv_id", sort=False):
        j = j.sort_values("position")
        n = len(j)
        init = (j["position"].to_numpy() == 1).astype(float)
        h = j["holder_engagement"].to_numpy().astype(float)
        holder = h / h.sum() if h.sum() > 0 else np.full(n, 1.0 / n)
        imp = j["impression_interaction"].to_numpy()
        clo = j["closer_engagement"].to_numpy()
        cand = np.flatnonzero((imp == 0) & (clo == 1))
        if len(cand) == 0:
            cand = np.flatnonzero(imp == 0)
        last = cand[-1] if len(cand) else n - 1
        closer = np.zeros(n)
        closer[last] = 1.0
        out.append(pd.DataFrame({"conv_id": conv_id, "session_id": j["session_id"].to_numpy(),
                                 "ihc": (init + holder + closer) / 3.0}))
    if not out:
        return pd.DataFrame({"conv_id": [], "session_id": [], "ihc": []})
    return pd.concat(out, ignore_index=True)

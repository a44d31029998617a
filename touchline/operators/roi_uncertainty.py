"""How sure each channel's return on investment is, per weekly series.

With its carry-over decays given, the model of revenue is linear, and effects and
noise have a closed-form posterior (Normal-Inverse-Gamma).  Only the decays are
sampled: a random walk over one decay at a time, accepted by evidence.  Each
draw thus has its own decays, effects and noise, and gives every channel a
return.  A series is a few hundred weeks at most, so one task samples it whole;
series are spread over the cluster.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from touchline.operators.media_mix import CHANNELS, DECAY_MAX, MAX_LAG, by_series, series_terms
from touchline.session import ship_code

DRAWS = 400
BURN_IN = 100
#: Steps of the random walk; decays are between 0 and DECAY_MAX.
STEP = 0.15
STARTS = 60

_OUTPUT = ("series_id string, channel int, spend double, roi_low double, roi_median double, "
           "roi_high double, profitable double, best double")


_LAGS = np.arange(MAX_LAG + 1)


def _weights(decay: float) -> np.ndarray:
    weights = decay ** _LAGS
    return weights / weights.sum()


class _Posterior:
    """Effects and noise of one series, given the decays of its channels.

    A step of the walk moves one channel's decay, so only that channel's
    feature and its products with the others are computed anew.
    """

    def __init__(self, terms: np.ndarray, spend: np.ndarray, revenue: np.ndarray) -> None:
        seen = np.isfinite(revenue)
        self.first, weeks = terms.shape[1], len(spend)
        self.revenue = revenue[seen] - revenue[seen].mean()
        self.terms = terms[seen] - terms[seen].mean(axis=0)
        lagged = np.stack([np.vstack([np.zeros((min(k, weeks), spend.shape[1])), spend[:max(weeks - k, 0)]])
                           for k in _LAGS])
        self.totals = lagged.sum(axis=1).T
        lagged = lagged[:, seen] - lagged[:, seen].mean(axis=1, keepdims=True)
        self.lagged = np.ascontiguousarray(lagged.transpose(2, 1, 0))
        self.shape = 1 + seen.sum() / 2
        self.square = float(self.revenue @ self.revenue)
        self.least = 1e-6 * self.square + 1e-9

    def start(self, decays: np.ndarray) -> None:
        """Take these decays as the current state."""
        self.x = np.column_stack([self.terms, *[lags @ _weights(d) for lags, d in zip(self.lagged, decays)]])
        self.products, self.targets = self.x.T @ self.x, self.revenue @ self.x
        self.now = self.fit(self.products, self.targets)

    def fit(self, products: np.ndarray, targets: np.ndarray) -> tuple[float, np.ndarray, np.ndarray, float]:
        """Log evidence up to a constant, rotated mean effects, Cholesky factor of their precision, and noise scale."""
        prior = np.maximum(products.diagonal(), 1e-9) / len(self.x)
        root = np.linalg.cholesky(products + np.diag(prior))
        half = np.linalg.solve(root, targets)
        scale = self.least + 0.5 * max(self.square - float(half @ half), 0.0)
        evidence = 0.5 * np.log(prior).sum() - np.log(root.diagonal()).sum() - self.shape * math.log(scale)
        return evidence, half, root, scale

    def move(self, channel: int, decay: float, rng: np.random.Generator) -> bool:
        """Give one channel another decay if the evidence accepts it."""
        column, i = self.lagged[channel] @ _weights(decay), self.first + channel
        products, targets = self.products.copy(), self.targets.copy()
        products[i] = products[:, i] = column @ self.x
        products[i, i], targets[i] = column @ column, column @ self.revenue
        found = self.fit(products, targets)
        if math.log(rng.random()) >= found[0] - self.now[0]:
            return False
        self.x[:, i] = column
        self.products, self.targets, self.now = products, targets, found
        return True


def roi_draws(terms: np.ndarray, spend: np.ndarray, revenue: np.ndarray, rng: np.random.Generator,
              draws: int = DRAWS) -> np.ndarray:
    """Draws of each channel's return; every channel needs spend, missing revenue is NaN."""
    model = _Posterior(terms, spend, revenue)

    def evidence(decays: np.ndarray) -> float:
        model.start(decays)
        return model.now[0]

    decays = max([DECAY_MAX * rng.random(spend.shape[1]) for _ in range(STARTS)], key=evidence)
    model.start(decays)
    spent = spend.sum(axis=0)
    out = []
    for turn in range(BURN_IN + draws):
        for c in range(len(decays)):
            moved = abs(decays[c] + STEP * rng.standard_normal())  # reflected at both ends
            moved = DECAY_MAX - abs(DECAY_MAX - moved)
            if moved >= 0 and model.move(c, moved, rng):
                decays[c] = moved
        if turn >= BURN_IN:
            _, half, root, scale = model.now
            noise = math.sqrt(scale / rng.gamma(model.shape))
            effects = np.linalg.solve(root.T, half + noise * rng.standard_normal(len(half)))
            carried = [total @ _weights(d) for total, d in zip(model.totals, decays)]
            out.append(effects[model.first:] * carried / spent - 1)
    return np.array(out)


def channel_roi_uncertainty(weekly: DataFrame, draws: int = DRAWS, seed: int = 31) -> DataFrame:
    """Interval of each channel's return per series, and how likely it is profitable or the best.

    ``weekly`` is a gap-free weekly series.  Return is (revenue brought - spend) /
    spend over all weeks.  ``roi_low``, ``roi_median`` and ``roi_high`` are its
    5th, 50th and 95th percentile.  A channel without spend, and a series with
    fewer than two weeks of revenue, have nulls instead.
    """
    ship_code(weekly.sparkSession)
    columns = [f"spend_{c}" for c in CHANNELS]

    def sample(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("week")
        series = str(rows["series_id"].iloc[0])
        spend = rows[columns].to_numpy(float)
        out = pd.DataFrame({"series_id": series, "channel": CHANNELS, "spend": spend.sum(axis=0)})
        for column in ("roi_low", "roi_median", "roi_high", "profitable", "best"):
            out[column] = np.nan
        used = np.flatnonzero(spend.sum(axis=0) > 0)
        revenue = rows["revenue"].to_numpy(float)
        if len(used) and np.isfinite(revenue).sum() > 1:
            rng = np.random.default_rng([seed, *hashlib.sha256(series.encode()).digest()])
            roi = roi_draws(series_terms(rows["week"]), spend[:, used], revenue, rng, draws)
            out.loc[used, ["roi_low", "roi_median", "roi_high"]] = np.percentile(roi, [5, 50, 95], axis=0).T
            out.loc[used, "profitable"] = (roi > 0).mean(axis=0)
            out.loc[used, "best"] = np.bincount(roi.argmax(axis=1), minlength=len(used)) / len(roi)
        return out.astype(object).where(out.notna(), None)

    return by_series(weekly).groupBy("series_id").applyInPandas(sample, _OUTPUT)

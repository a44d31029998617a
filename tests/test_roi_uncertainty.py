"""Return on investment with its uncertainty, on made-up series with known effects."""

import datetime as dt

import numpy as np
import pytest

from touchline.operators import roi_uncertainty

WEEKLY = "series_id string, week date, observed boolean, revenue double, " + ", ".join(
    f"spend_{c} double" for c in range(1, 8))


def planted(noise, n=20):
    """Weekly rows of n series and the true return of each channel."""
    rows, truth = [], {}
    for s in range(n):
        rng = np.random.default_rng(s)
        spend = rng.gamma(2.0, 400.0, (104, 7)) * (rng.random((104, 7)) < 0.8)
        spend[:, 6] *= s > 0  # the first series never uses channel 7
        decays, effects = rng.uniform(0.1, 0.8, 7), rng.uniform(0.2, 4.0, 7)
        weights = decays ** np.arange(13)[:, None]
        weights /= weights.sum(axis=0)
        carried = sum(weights[k] * np.vstack([np.zeros((k, 7)), spend[:104 - k]]) for k in range(13))
        t = np.arange(104)
        revenue = 9000 + 10 * t + 800 * np.sin(2 * np.pi * t * 7 / 365.25) + carried @ effects
        revenue = revenue + rng.standard_normal(104) * noise * revenue.mean()
        for c in np.flatnonzero(spend.sum(axis=0)):
            truth[f"m{s}", int(c) + 1] = effects[c] * carried[:, c].sum() / spend[:, c].sum() - 1
        rows += [(f"m{s}", dt.date(2021, 1, 3) + dt.timedelta(weeks=k), k != 50, float(revenue[k]) if k != 50 else None,
                  *spend[k].tolist()) for k in range(104)]
    return rows, truth


def test_intervals_hold_the_true_return_and_narrow_with_less_noise(spark):
    widths = []
    for noise in (0.05, 0.01):
        rows, truth = planted(noise)
        found = {(r.series_id, r.channel): r for r in
                 roi_uncertainty.channel_roi_uncertainty(spark.createDataFrame(rows, WEEKLY)).collect()}
        assert len(found) == 140 and found["m0", 7].spend == 0 and found["m0", 7][3:] == (None,) * 5
        held = [found[k].roi_low <= roi <= found[k].roi_high for k, roi in truth.items()]
        assert np.mean(held) >= 0.8
        assert all(found[k].roi_low <= found[k].roi_median <= found[k].roi_high for k in truth)
        for s in range(20):
            assert sum(found[k].best for k in truth if k[0] == f"m{s}") == pytest.approx(1)
        widths.append(np.mean([found[k].roi_high - found[k].roi_low for k in truth]))
    assert widths[1] < 0.5 * widths[0]


def test_short_series_are_not_merged_into_one_task(spark):
    weeks = [dt.date(2023, 1, 1) + dt.timedelta(weeks=k) for k in range(4)]
    weekly = spark.createDataFrame(
        [(f"s{i}", w, True, 100.0 + k, *[float(k + c) for c in range(7)])
         for i in range(6) for k, w in enumerate(weeks)],
        "series_id string, week date, observed boolean, revenue double, "
        + ", ".join(f"spend_{c} double" for c in range(1, 8)))
    found = roi_uncertainty.channel_roi_uncertainty(weekly, draws=5)
    assert found.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))

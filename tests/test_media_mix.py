"""Media mix design against SQL, the least-squares fit against numpy, planted effects."""

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from conftest import assert_matches_sql, sf_dir
from touchline.operators import media_mix as mm
from touchline.plans import media


def test_weekly_series_sql(spark, duck):
    assert_matches_sql(media.weekly_media_series(spark, sf_dir("0.01")), duck,
                       mm.WEEKLY_MEDIA_SERIES_SQL)


def test_unpivot_sql(spark, duck):
    assert_matches_sql(media.spend_unpivot(spark, sf_dir("0.01")), duck, mm.SPEND_UNPIVOT_SQL)


def test_adstock_sql(spark, duck):
    assert_matches_sql(media.media_adstock(spark, sf_dir("0.01")), duck, mm.MEDIA_ADSTOCK_SQL,
                       tol=1e-9)


def test_trend_sql(spark, duck):
    assert_matches_sql(media.trend_seasonality_terms(spark, sf_dir("0.01")), duck,
                       mm.TREND_SEASONALITY_SQL, tol=1e-9)


def test_adstock_never_exceeds_spend(spark):
    a = media.media_adstock(spark, sf_dir("0.01"))
    tot = a.groupBy("series_id", "channel").agg(F.sum("spend").alias("s"), F.sum("adstock").alias("a"))
    assert tot.where("a > s + 1e-6").count() == 0


def test_contributions_match_numpy(spark):
    d = mm.design(media.weekly_media_series(spark, sf_dir("0.01")))
    contrib = mm.channel_contributions(d, mm.ols_coefficients(d))
    pdf = d.toPandas()
    got = contrib.toPandas()
    for sid, g in pdf.groupby("series_id"):
        obs = g[g["observed"] & g["revenue"].notna()]
        x = np.column_stack([np.ones(len(obs)), obs["t"]] + [obs[f"adstock_{c}"] for c in mm.CHANNELS])
        beta = np.linalg.lstsq(x, obs["revenue"].to_numpy(), rcond=None)[0]
        xa = np.column_stack([np.ones(len(g)), g["t"]] + [g[f"adstock_{c}"] for c in mm.CHANNELS])
        fitted = dict(zip(g["week"], xa @ beta))
        s = got[got["series_id"] == sid].groupby("week")["contribution"].sum()
        for week, val in s.items():
            assert abs(val - fitted[week]) <= 1e-6 * max(1.0, abs(fitted[week]))


def _planted(spark):
    """A made-up weekly series with known effects: channel 1 earns 3 per unit, channel 2 nothing."""
    rng = np.random.default_rng(5)
    rows = []
    start = dt.date(2021, 1, 3)
    spend = rng.uniform(0, 1000, size=(104, 7))
    ad = np.zeros_like(spend)
    w = 0.5 ** np.arange(13)
    w /= w.sum()
    for t in range(104):
        for lag in range(13):
            if t - lag >= 0:
                ad[t] += w[lag] * spend[t - lag]
    revenue = 50000 + 100 * np.arange(104) + 3.0 * ad[:, 0] + rng.normal(0, 200, 104)
    for t in range(104):
        day = start + dt.timedelta(days=7 * t)
        rows.append(("planted", day.strftime("%d-%m-%y"), float(revenue[t]),
                     *[float(v) for v in spend[t]]))
    from touchline.sources.tables import SCHEMAS
    return spark.createDataFrame(rows, SCHEMAS["weekly_media"])


def test_candidate_design_neither_joins_nor_broadcasts(spark):
    weekly = mm.weekly_series(_planted(spark)).localCheckpoint()
    found = mm.candidate_design(weekly, 4, 3)
    assert "Join" not in found._jdf.queryExecution().executedPlan().toString()
    usual = mm.design(weekly).select("week", "t", "sin_2", *[f"adstock_{c}" for c in mm.CHANNELS])
    first = found.where("cand = 0").select(usual.columns)
    np.testing.assert_allclose(first.orderBy("week").drop("week").toPandas().to_numpy(float),
                               usual.orderBy("week").drop("week").toPandas().to_numpy(float))


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_candidates_are_fitted_on_their_design(spark):
    weekly = mm.weekly_series(_planted(spark)).localCheckpoint()
    rows = mm.candidate_design(weekly, 3, 3).orderBy("cand", "week").toPandas()
    fits = mm.candidate_posteriors(weekly, 3, 3).orderBy("cand").toPandas()
    for k, part in rows.groupby("cand"):
        x, y = part[mm.BAYES_FEATURES].to_numpy(float), part["revenue"].to_numpy(float)
        x, y = x - x.mean(axis=0), y - y.mean()
        square = x.T @ x
        effects = np.linalg.solve(square + np.diag(np.diag(square)) / len(x), x.T @ y)
        np.testing.assert_allclose(fits["mean"][k], effects, rtol=1e-6)


def test_backtest_neither_joins_nor_broadcasts_candidates(spark):
    weekly = mm.weekly_series(_planted(spark)).localCheckpoint()
    plan = _plan(mm.backtest(weekly, [52, 78], 8, 8, 3))
    assert "Join" not in plan and "Broadcast" not in plan


def test_prior_intervals_neither_join_nor_broadcast_candidates(spark):
    weekly = mm.weekly_series(_planted(spark)).localCheckpoint()
    post = mm.candidate_posteriors(weekly, 8, 3).localCheckpoint()
    plan = _plan(mm.predictive_intervals(weekly, post, 50, prior=True, candidates=8, cand_seed=3))
    assert "Join" not in plan and "Broadcast" not in plan


def test_posterior_intervals_need_no_shuffle_by_week(spark):
    weekly = mm.weekly_series(_planted(spark)).localCheckpoint()
    post = mm.candidate_posteriors(weekly, 8, 3).localCheckpoint()
    found = mm.predictive_intervals(weekly, post, 50, candidates=8, cand_seed=3)
    assert _plan(found).count("Exchange") == 2  # the weeks and the posteriors, each by series
    widths = found.select("lower", "median", "upper").toPandas().to_numpy()
    assert (np.diff(widths, axis=1) > 0).all()


def test_weekly_rows_are_not_broadcast(spark):
    weekly = media.weekly_media_series(spark, sf_dir("0.01"))
    assert "Broadcast" not in _plan(weekly)
    assert "Broadcast" not in _plan(mm.design(weekly))


def test_planted_effect_recovered(spark):
    weekly = mm.weekly_series(_planted(spark))
    coefs = mm.ols_coefficients(mm.design(weekly)).first()
    assert abs(coefs["b_adstock_1"] - 3.0) < 0.3
    assert abs(coefs["b_adstock_2"]) < 0.5
    summary = {r["parameter"]: r for r in mm.posterior_summary(
        mm.candidate_posteriors(weekly, 16, 3)).collect()}
    assert summary["beta_adstock_1"]["p_positive"] > 0.95
    assert summary["beta_adstock_1"]["effective_candidates"] >= 1.0


def test_predictive_and_backtest_shapes(spark):
    weekly = mm.weekly_series(_planted(spark))
    post = mm.candidate_posteriors(weekly, 8, 3)
    fitted = mm.predictive_intervals(weekly, post, 50, candidates=8, cand_seed=3)
    prior = mm.predictive_intervals(weekly, post, 50, prior=True, candidates=8, cand_seed=3)
    assert fitted.count() == 104
    cov = fitted.agg(F.avg(F.col("covered").cast("double"))).first()[0]
    assert cov > 0.7
    assert prior.agg(F.avg("width")).first()[0] > fitted.agg(F.avg("width")).first()[0]
    bt = mm.backtest(weekly, [52, 78], 8, 8, 3).collect()
    assert len(bt) == 2 and all(r["mape"] < 0.05 for r in bt)


def test_backtest_refits_the_seasonal_model(spark):
    weekly = mm.weekly_series(_planted(spark)).withColumn(
        "revenue", F.expr("revenue + 15000 * sin(2 * pi() * datediff(week, date'2021-01-03') / 365.25)"))
    assert mm.backtest(weekly, [78], 8, 8, 3).first()["mape"] < 0.03


def test_prior_intervals_ignore_revenue(spark):
    weekly = mm.weekly_series(_planted(spark))

    def prior(series):
        post = mm.candidate_posteriors(series, 8, 3)
        found = mm.predictive_intervals(series, post, 50, prior=True, candidates=8, cand_seed=3)
        return found.orderBy("week").select("lower", "median", "upper").toPandas().to_numpy()

    np.testing.assert_allclose(prior(weekly), prior(weekly.withColumn("revenue", F.expr("9 * revenue + 7"))))

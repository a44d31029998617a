"""Named media mix jobs over the weekly export in one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators import media_mix as mm
from touchline.operators import roi_uncertainty
from touchline.session import shared_dir
from touchline.sources import store
from touchline.sources.tables import Tables

CANDIDATES = 64
CANDIDATE_SEED = 11
DRAWS = 200


def _weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    return mm.weekly_series(Tables(spark, data_dir).weekly_media)


def weekly_media_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-free weekly revenue and spend per series."""
    return _weekly(spark, data_dir)


def spend_unpivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per export row and channel."""
    return mm.unpivot_spend(Tables(spark, data_dir).weekly_media)


def media_adstock(spark: SparkSession, data_dir: str, decay: float = 0.5) -> DataFrame:
    """Carry-over of each channel's spend with geometric decay, 12 lags."""
    return mm.adstock(_weekly(spark, data_dir), decay)


def trend_seasonality_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trend index and yearly Fourier terms per series and week."""
    return mm.trend_seasonality(_weekly(spark, data_dir))


def channel_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly fitted revenue split into baseline and channel contributions."""
    d = store.stage(spark, mm.design(_weekly(spark, data_dir)), "design")
    return mm.channel_contributions(d, mm.ols_coefficients(d))


def channel_roi(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROI per channel and series from the contributions, with the best channel."""
    weekly = store.stage(spark, _weekly(spark, data_dir), "weekly")
    d = store.stage(spark, mm.design(weekly), "design")
    return mm.channel_roi(mm.channel_contributions(d, mm.ols_coefficients(d)), weekly)


def channel_roi_uncertainty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interval of each channel's return per series, and how likely it is the best."""
    return roi_uncertainty.channel_roi_uncertainty(store.stage(spark, _weekly(spark, data_dir), "weekly"))


def _posteriors(spark: SparkSession, weekly: DataFrame) -> DataFrame:
    return store.stage(spark, mm.candidate_posteriors(weekly, CANDIDATES, CANDIDATE_SEED),
                       "posteriors")


def media_mix_posterior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posterior mean, sd and P(> 0) of effects, noise and decays per series."""
    weekly = store.stage(spark, _weekly(spark, data_dir), "weekly")
    return mm.posterior_summary(_posteriors(spark, weekly))


def prior_predictive_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly revenue intervals implied by the priors alone."""
    weekly = store.stage(spark, _weekly(spark, data_dir), "weekly")
    return mm.predictive_intervals(weekly, _posteriors(spark, weekly), DRAWS, prior=True,
                                   candidates=CANDIDATES, cand_seed=CANDIDATE_SEED)


def posterior_predictive_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posterior weekly intervals with width and coverage, next to the prior intervals."""
    weekly = store.stage(spark, _weekly(spark, data_dir), "weekly")
    post = _posteriors(spark, weekly)
    fitted = mm.predictive_intervals(weekly, post, DRAWS, prior=False,
                                     candidates=CANDIDATES, cand_seed=CANDIDATE_SEED)
    prior = mm.predictive_intervals(weekly, post, DRAWS, prior=True,
                                    candidates=CANDIDATES, cand_seed=CANDIDATE_SEED).select(
        "series_id", "week", F.col("lower").alias("prior_lower"),
        F.col("upper").alias("prior_upper"), F.col("width").alias("prior_width"))
    return fitted.join(prior, ["series_id", "week"]).withColumn(
        "width_ratio", F.try_divide("width", "prior_width"))


def media_mix_backtest(spark: SparkSession, data_dir: str,
                       cutoffs: tuple[int, ...] = (52, 65, 78, 91), horizon: int = 8) -> DataFrame:
    """Forecast error of refits up to each cutoff week on the following weeks."""
    weekly = store.stage(spark, _weekly(spark, data_dir), "weekly")
    return mm.backtest(weekly, list(cutoffs), horizon, CANDIDATES, CANDIDATE_SEED)


def media_mix_modelling_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole run; every result table is written under one fresh folder.

    Returns one row per series with the best channel by ROI, the posterior
    probability that each channel's effect is positive, the coverage of the
    posterior intervals and the mean backtest error.
    """
    root = shared_dir(spark, "media-mix")
    weekly = store.stage(spark, _weekly(spark, data_dir), "weekly")
    d = store.stage(spark, mm.design(weekly), "design")
    coefs = mm.ols_coefficients(d)
    contrib = store.stage(spark, mm.channel_contributions(d, coefs), "contributions")
    roi = mm.channel_roi(contrib, weekly)
    post = _posteriors(spark, weekly)
    summary = mm.posterior_summary(post)
    intervals = mm.predictive_intervals(weekly, post, DRAWS, prior=False,
                                        candidates=CANDIDATES, cand_seed=CANDIDATE_SEED)
    bt = mm.backtest(weekly, [52, 65, 78, 91], 8, CANDIDATES, CANDIDATE_SEED)
    for name, df in (("contributions", contrib), ("roi", roi), ("posterior", summary),
                     ("intervals", intervals), ("backtest", bt)):
        df.write.mode("overwrite").parquet(f"{root}/{name}")
    read = {n: spark.read.parquet(f"{root}/{n}") for n in
            ("roi", "posterior", "intervals", "backtest")}
    best = read["roi"].where("best").select("series_id", F.col("channel").alias("best_channel"),
                                            F.col("roi").alias("best_roi"))
    pos = read["posterior"].where(F.col("parameter").startswith("beta_adstock_")).groupBy(
        "series_id").agg(F.map_from_entries(F.collect_list(F.struct(
            "parameter", "p_positive"))).alias("p_positive"),
        F.first("effective_candidates").alias("effective_candidates"))
    cov = read["intervals"].groupBy("series_id").agg(
        F.avg(F.col("covered").cast("double")).alias("coverage"))
    err = read["backtest"].groupBy("series_id").agg(F.avg("mape").alias("backtest_mape"))
    return best.join(pos, "series_id", "left").join(cov, "series_id", "left").join(
        err, "series_id", "left")

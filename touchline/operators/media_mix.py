"""Media mix modelling over many weekly series (markets, brands).

The weekly design (gap-free weeks, carry-over of spend, trend and yearly
seasonality) is built with windows over (series, channel) ordered by week.
The least-squares fit reduces each series to XᵀX, Xᵀy and yᵀy with grouped
sums.  The Bayesian model is fitted under many carry-over decays, so each task
takes the weeks of one series at a time and derives all candidates from them;
dates have two-digit years, so a series has 5,218 weeks at most.  Series are
spread over the cluster, and no table is repeated per candidate.

Carry-over (adstock) uses geometric weights decay^l for lags 0..L normalised
to sum to one, with zero spend before a series starts (Jin et al., Bayesian
Methods for Media Mix Modeling with Carryover and Shape Effects, 2017).
The Bayesian fit uses a Normal-Inverse-Gamma prior on the effects, which has
a closed-form posterior and evidence per decay vector; seeded decay
candidates drawn from their prior are weighted by evidence.
"""

from __future__ import annotations

import hashlib
import math
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.functions.parsing import day_first_date
from touchline.session import ship_code

CHANNELS = list(range(1, 8))
MAX_LAG = 12
DEFAULT_DECAY = 0.5
HARMONICS = 2
YEAR_DAYS = 365.25


# ------------------------------------------------------------------ design

def parse_weekly(raw: DataFrame) -> DataFrame:
    """The export with start_of_week parsed as dd-MM-yy (years 20yy)."""
    return raw.withColumn("week", day_first_date("start_of_week"))


def weekly_series(raw: DataFrame) -> DataFrame:
    """Gap-free weekly revenue and spend per series, weeks starting on Sunday.

    Repeated (series, week) rows merge to the largest non-null value of each
    measure; missing weeks are unobserved with null revenue and zero spend.
    """
    p = parse_weekly(raw).where(F.col("week").isNotNull())
    p = p.withColumn("week", F.date_sub("week", F.dayofweek("week") - 1))
    merged = p.groupBy("series_id", "week").agg(
        F.max("revenue").alias("revenue"),
        *[F.max(f"spend_channel_{c}").alias(f"spend_{c}") for c in CHANNELS])
    span = merged.groupBy("series_id").agg(F.min("week").alias("lo"), F.max("week").alias("hi"))
    grid = span.select("series_id", F.explode(
        F.sequence("lo", "hi", F.expr("INTERVAL 7 DAYS"))).alias("week"))
    # merged, not broadcast: packed weekly files look small to Spark, but all their rows would pass the driver
    j = grid.join(merged.withColumn("observed", F.lit(True)).hint("merge"), ["series_id", "week"], "left")
    return j.select("series_id", "week", F.coalesce("observed", F.lit(False)).alias("observed"),
                    "revenue", *[F.coalesce(f"spend_{c}", F.lit(0.0)).alias(f"spend_{c}")
                                 for c in CHANNELS])


def unpivot_spend(raw: DataFrame) -> DataFrame:
    """Seven rows per export row: (series_id, week, channel, spend), nulls kept."""
    p = parse_weekly(raw)
    return p.select("series_id", "week", F.explode(F.array(*[
        F.struct(F.lit(c).alias("channel"), F.col(f"spend_channel_{c}").alias("spend"))
        for c in CHANNELS])).alias("x")).select("series_id", "week", "x.channel", "x.spend")


def _long(weekly: DataFrame) -> DataFrame:
    return weekly.select("series_id", "week", F.explode(F.array(*[
        F.struct(F.lit(c).alias("channel"), F.col(f"spend_{c}").alias("spend"))
        for c in CHANNELS])).alias("x")).select("series_id", "week", "x.channel", "x.spend")


def adstock_column(decay: F.Column, order: Window, max_lag: int = MAX_LAG) -> F.Column:
    """Normalised geometric carry-over of ``spend`` along ``order``."""
    return _carried(decay, [F.coalesce(F.lag("spend", lag).over(order), F.lit(0.0))
                            for lag in range(max_lag + 1)])


def _carried(decay: F.Column, spend: list[F.Column]) -> F.Column:
    """Carry-over from the spend of this week and of those before it."""
    weights = [F.pow(decay, F.lit(lag)) for lag in range(len(spend))]
    return (reduce(lambda a, b: a + b, [w * x for w, x in zip(weights, spend)])
            / reduce(lambda a, b: a + b, weights))


def adstock(weekly: DataFrame, decays: dict[int, float] | float = DEFAULT_DECAY,
            max_lag: int = MAX_LAG) -> DataFrame:
    """Per (series, week, channel): spend and its carried-over adstock."""
    if not isinstance(decays, dict):
        decays = {c: float(decays) for c in CHANNELS}
    long = _long(weekly)
    decay = F.element_at(F.create_map(*[x for c in CHANNELS
                                        for x in (F.lit(c), F.lit(decays[c]))]), F.col("channel"))
    order = Window.partitionBy("series_id", "channel").orderBy("week")
    return long.withColumn("adstock", adstock_column(decay, order, max_lag))


def trend_seasonality(weekly: DataFrame, harmonics: int = HARMONICS) -> DataFrame:
    """Week index t from 0 and yearly Fourier terms from days since the series start."""
    first = F.min("week").over(Window.partitionBy("series_id"))
    return weekly.select("series_id", "week", *_calendar_terms(F.datediff("week", first).cast("double"), harmonics))


def _calendar_terms(d: F.Column, harmonics: int = HARMONICS) -> list[F.Column]:
    """Week index and yearly Fourier terms from the days since a series' start."""
    cols = [F.floor(d / 7).cast("int").alias("t")]
    for k in range(1, harmonics + 1):
        cols += [F.sin(2 * math.pi * k * d / YEAR_DAYS).alias(f"sin_{k}"),
                 F.cos(2 * math.pi * k * d / YEAR_DAYS).alias(f"cos_{k}")]
    return cols


def design(weekly: DataFrame, decays: dict[int, float] | float = DEFAULT_DECAY,
           max_lag: int = MAX_LAG) -> DataFrame:
    """Wide design per (series, week): revenue, observed, t, Fourier terms, spend and adstock."""
    ad = adstock(weekly, decays, max_lag)
    wide = ad.groupBy("series_id", "week").agg(
        *[F.max(F.when(F.col("channel") == c, F.col("adstock"))).alias(f"adstock_{c}")
          for c in CHANNELS])
    ts = trend_seasonality(weekly)
    return weekly.join(ts.hint("merge"), ["series_id", "week"]).join(wide.hint("merge"), ["series_id", "week"])


# -------------------------------------------------------------- linear fits

def _gram(df: DataFrame, keys: list[str], features: list[str], target: str) -> DataFrame:
    """Per group: n, sums of features and target, XᵀX, Xᵀy and yᵀy as flat columns."""
    aggs = [F.count("*").alias("n"), F.sum(target).alias("sy"),
            F.sum(F.col(target) * F.col(target)).alias("syy")]
    for i, a in enumerate(features):
        aggs.append(F.sum(a).alias(f"s_{i}"))
        aggs.append(F.sum(F.col(a) * F.col(target)).alias(f"xy_{i}"))
        for j in range(i, len(features)):
            aggs.append(F.sum(F.col(a) * F.col(features[j])).alias(f"xx_{i}_{j}"))
    return df.groupBy(*keys).agg(*aggs)


def _unpack(row: pd.Series, p: int):
    xx = np.zeros((p, p))
    for i in range(p):
        for j in range(i, p):
            xx[i, j] = xx[j, i] = row[f"xx_{i}_{j}"]
    xy = np.array([row[f"xy_{i}"] for i in range(p)])
    sx = np.array([row[f"s_{i}"] for i in range(p)])
    return xx, xy, sx, float(row["sy"]), float(row["syy"]), float(row["n"])


OLS_FEATURES = ["t"] + [f"adstock_{c}" for c in CHANNELS]


def ols_coefficients(design_df: DataFrame, features: list[str] = OLS_FEATURES) -> DataFrame:
    """Per series the least-squares fit of revenue on an intercept and ``features``.

    Uses observed weeks only; when the fit is not unique the minimum-norm
    solution is returned (pseudo-inverse of the normal equations).  Output:
    series_id, intercept, and one column b_<feature> per feature.
    """
    ship_code(design_df.sparkSession)
    obs = design_df.where(F.col("observed") & F.col("revenue").isNotNull())
    aug = obs.withColumn("_one", F.lit(1.0))
    cols = ["_one"] + features
    g = _gram(aug, ["series_id"], cols, "revenue")
    p = len(cols)
    schema = "series_id string, intercept double, " + ", ".join(f"b_{f} double" for f in features)

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        out = []
        for _, row in pdf.iterrows():
            xx, xy, *_ = _unpack(row, p)
            beta = np.linalg.lstsq(xx, xy, rcond=None)[0]
            out.append([row["series_id"], *beta.tolist()])
        return pd.DataFrame(out, columns=["series_id", "intercept"] + [f"b_{f}" for f in features])

    return g.groupBy("series_id").applyInPandas(solve, schema)


def channel_contributions(design_df: DataFrame, coefs: DataFrame) -> DataFrame:
    """Fitted revenue per week split into baseline (intercept + trend) and channels."""
    j = design_df.join(coefs, "series_id")
    parts = [F.struct(F.lit("baseline").alias("component"),
                      (F.col("intercept") + F.col("b_t") * F.col("t")).alias("contribution"))]
    parts += [F.struct(F.lit(f"channel_{c}").alias("component"),
                       (F.col(f"b_adstock_{c}") * F.col(f"adstock_{c}")).alias("contribution"))
              for c in CHANNELS]
    return j.select("series_id", "week", F.explode(F.array(*parts)).alias("x")).select(
        "series_id", "week", "x.component", "x.contribution")


def channel_roi(contributions: DataFrame, weekly: DataFrame) -> DataFrame:
    """ROI per (series, channel) from contributions and spend, and the best channel."""
    contrib = (contributions.where(F.col("component").startswith("channel_"))
               .withColumn("channel", F.substring("component", 9, 2).cast("int"))
               .groupBy("series_id", "channel").agg(F.sum("contribution").alias("contribution")))
    spend = _long(weekly).groupBy("series_id", "channel").agg(F.sum("spend").alias("spend"))
    j = contrib.join(spend, ["series_id", "channel"])
    roi = F.try_divide(F.col("contribution") - F.col("spend"), F.col("spend"))
    w = Window.partitionBy("series_id").orderBy(F.desc_nulls_last("roi"), F.asc("channel"))
    return (j.withColumn("roi", roi).withColumn("rank", F.row_number().over(w).cast("int"))
            .withColumn("best", F.col("rank") == 1)
            .select("series_id", F.col("channel").cast("int"), "contribution", "spend", "roi",
                    "rank", "best"))


# ------------------------------------------------------------ Bayesian fit

BAYES_FEATURES = ["t"] + [f"{f}_{k}" for k in range(1, HARMONICS + 1) for f in ("sin", "cos")] \
    + [f"adstock_{c}" for c in CHANNELS]
DECAY_MAX = 0.9


def _uniform(seed: int, *cols: F.Column) -> F.Column:
    """A reproducible uniform(0, 1) number from a hash of the seed and columns."""
    h = F.xxhash64(F.lit(seed), *cols)
    return (F.pmod(h, F.lit(1 << 30)).cast("double") + 0.5) / float(1 << 30)


def _decays(seed: int) -> list[F.Column]:
    """Each channel's decay under the candidate in column ``cand``."""
    return [F.when(F.col("cand") == 0, F.lit(DEFAULT_DECAY)).otherwise(
        DECAY_MAX * _uniform(seed, F.col("cand"), F.lit(c))).alias(f"decay_{c}") for c in CHANNELS]


def candidate_decays(spark: SparkSession, candidates: int, seed: int) -> np.ndarray:
    """The decays of `candidate_design`, one row per candidate and one column per channel."""
    rows = spark.range(candidates).select(F.col("id").cast("int").alias("cand")).select("cand", *_decays(seed))
    return np.array([r[1:] for r in sorted(rows.collect())], float).reshape(candidates, len(CHANNELS))


def candidate_design(weekly: DataFrame, candidates: int, seed: int,
                     max_lag: int = MAX_LAG) -> DataFrame:
    """Design rows per (series, candidate, week) for seeded decay vectors.

    Candidate 0 uses the default decay for every channel; the others draw
    each channel's decay uniformly from [0, DECAY_MAX].  A row first takes in
    its earlier spend and is then repeated per candidate, so only the weekly
    rows themselves are sorted, and none are joined.
    """
    order = Window.partitionBy("series_id").orderBy("week")
    days = F.datediff("week", F.min("week").over(Window.partitionBy("series_id"))).cast("double")
    past = [F.array(*[F.coalesce(F.lag(f"spend_{c}", lag).over(order), F.lit(0.0))
                      for lag in range(max_lag + 1)]).alias(f"past_{c}") for c in CHANNELS]
    rows = (by_series(weekly).select("*", days.alias("days"), *past)
            .select("*", *_calendar_terms(F.col("days"))))
    rows = rows.withColumn("cand", F.explode(F.sequence(F.lit(0), F.lit(candidates - 1))))
    rows = rows.select("*", *_decays(seed))
    return rows.withColumns({f"adstock_{c}": _carried(
        F.col(f"decay_{c}"), [F.col(f"past_{c}")[lag] for lag in range(max_lag + 1)])
        for c in CHANNELS}).drop("days", *[f"past_{c}" for c in CHANNELS])


POSTERIOR_SCHEMA = ("series_id string, cand int, log_evidence double, weight double, "
                    "a_n double, b_n double, a0 double, b0 double, "
                    "level double, level_var double, prior_level double, "
                    "xbar array<double>, mean array<double>, cov array<double>, "
                    "prior_scale array<double>, decays array<double>, n double")
POSTERIOR_COLUMNS = [c.split()[0] for c in POSTERIOR_SCHEMA.split(", ")]

# Priors in units of a series' mean weekly spend, so that they never depend on revenue.
PRIOR_NOISE = 0.25         # noise sd
PRIOR_LEVEL = 5.0          # revenue of an average week ...
PRIOR_LEVEL_SPREAD = 20.0  # ... and its sd, in noise sds


def by_series(weekly: DataFrame) -> DataFrame:
    """Weekly rows with the series spread over all tasks.

    The number of parts is given: weekly rows are few, and Spark would merge
    them into one or two tasks, however long the work on each series takes.
    """
    parts = int(weekly.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return weekly.where("series_id is not null").repartition(parts, "series_id")


def series_terms(weeks: pd.Series) -> np.ndarray:
    """Week index and yearly Fourier terms of one series' weeks; as in `trend_seasonality`."""
    weeks = pd.to_datetime(weeks)
    days = (weeks - weeks.min()).dt.days.to_numpy(float)
    turns = [2 * math.pi * k * days / YEAR_DAYS for k in range(1, HARMONICS + 1)]
    return np.column_stack([np.floor(days / 7), *[f(x) for x in turns for f in (np.sin, np.cos)]])


def _series_design(rows: pd.DataFrame, decays: np.ndarray) -> np.ndarray:
    """Features (candidate, week, feature) of one series, whose rows are in order of their weeks."""
    spend = rows[[f"spend_{c}" for c in CHANNELS]].astype(float).fillna(0.0).to_numpy()
    weeks = len(spend)
    lagged = np.stack([np.vstack([np.zeros((min(k, weeks), spend.shape[1])), spend[:max(weeks - k, 0)]])
                       for k in range(MAX_LAG + 1)])
    weights = decays[:, None, :] ** np.arange(MAX_LAG + 1)[None, :, None]
    carried = np.einsum("klc,lwc->kwc", weights / weights.sum(axis=1, keepdims=True), lagged)
    terms = series_terms(rows["week"])
    return np.concatenate([np.broadcast_to(terms, (len(decays), *terms.shape)), carried], axis=2)


def _nig_posteriors(series: str, x: np.ndarray, revenue: np.ndarray, decays: np.ndarray,
                    g_prior: float | None = None, a0: float = 2.0) -> pd.DataFrame:
    """Closed-form NIG posterior and evidence for each candidate of one series.

    Features are centred, which keeps the level (revenue of an average week)
    apart from the effects.  Effects get a Zellner-style prior
    N(0, sigma² g diag(Sxx)⁻¹); the level and the noise variance IG(a0, b0)
    have priors in units of the carried-over spend of all channels in a mean
    week, one value for all candidates.
    """
    n, p = float(len(revenue)), x.shape[2]
    g = n if g_prior is None else g_prior
    xbar, ybar = x.mean(axis=1), revenue.mean()
    spend = max(float(xbar[:, -len(CHANNELS):].sum(axis=1).mean()), 1.0)
    b0 = (PRIOR_NOISE * spend) ** 2 * (a0 - 1)
    prior_level, prior_var = PRIOR_LEVEL * spend, PRIOR_LEVEL_SPREAD ** 2
    centred, y = x - xbar[:, None, :], revenue - ybar
    sxx, sxy = centred.transpose(0, 2, 1) @ centred, y @ centred
    scale = np.maximum(np.diagonal(sxx, axis1=1, axis2=2), 1e-12)
    lam_n = sxx + np.eye(p) * (scale / g)[:, None, :]
    cov_n = np.linalg.pinv(lam_n, hermitian=True)
    mu_n = np.einsum("kij,kj->ki", cov_n, sxy)
    level_var = 1 / (n + 1 / prior_var)
    surprise = (ybar - prior_level) ** 2 / (prior_var + 1 / n)
    a_n = a0 + n / 2
    explained = np.einsum("ki,kij,kj->k", mu_n, lam_n, mu_n)
    b_n = b0 + 0.5 * (np.maximum(y @ y - explained, 1e-12) + surprise)
    evidence = (-n / 2 * math.log(2 * math.pi) + 0.5 * np.log(scale / g).sum(axis=1)
                - 0.5 * np.linalg.slogdet(lam_n)[1] + 0.5 * math.log(level_var / prior_var)
                + a0 * math.log(b0) - a_n * np.log(b_n) + math.lgamma(a_n) - math.lgamma(a0))
    weight = np.exp(evidence - evidence.max())
    return pd.DataFrame({
        "series_id": series, "cand": np.arange(len(x), dtype=np.int32), "log_evidence": evidence,
        "weight": weight / weight.sum(), "a_n": a_n, "b_n": b_n, "a0": a0, "b0": b0,
        "level": level_var * (n * ybar + prior_level / prior_var), "level_var": level_var,
        "prior_level": prior_level, "xbar": list(xbar), "mean": list(mu_n), "cov": list(cov_n.reshape(len(x), -1)),
        "prior_scale": list(np.sqrt(g / scale)), "decays": list(decays), "n": n})


def _seen(rows: pd.DataFrame) -> np.ndarray:
    return rows["observed"].to_numpy(bool) & rows["revenue"].notna().to_numpy()


def candidate_posteriors(weekly: DataFrame, candidates: int = 64, seed: int = 11,
                         g_prior: float | None = None, a0: float = 2.0) -> DataFrame:
    """Posterior of effects and noise per (series, decay candidate), weighted by evidence."""
    ship_code(weekly.sparkSession)
    decays = candidate_decays(weekly.sparkSession, candidates, seed)

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("week")
        seen = _seen(rows)
        if not seen.any():
            return pd.DataFrame(columns=POSTERIOR_COLUMNS)
        return _nig_posteriors(rows["series_id"].iloc[0], _series_design(rows, decays)[:, seen],
                               rows["revenue"].to_numpy(float)[seen], decays, g_prior, a0)

    return by_series(weekly).groupBy("series_id").applyInPandas(fit, POSTERIOR_SCHEMA)


def posterior_summary(posteriors: DataFrame) -> DataFrame:
    """Per series and parameter: posterior mean, sd and probability of a positive value.

    Mixes the per-candidate posteriors by their evidence weights; also
    reports the effective number of candidates, 1 / sum(weight²).
    """
    ship_code(posteriors.sparkSession)
    schema = ("series_id string, parameter string, mean double, sd double, "
              "p_positive double, effective_candidates double")

    def summarise(pdf: pd.DataFrame) -> pd.DataFrame:
        w = pdf["weight"].to_numpy()
        ess = 1.0 / float(np.sum(w ** 2)) if len(w) else 0.0
        sid = pdf["series_id"].iloc[0]
        p = len(BAYES_FEATURES)
        means = np.stack(pdf["mean"].to_numpy())
        covs = np.stack([np.asarray(c).reshape(p, p) for c in pdf["cov"]])
        s2 = (pdf["b_n"] / (pdf["a_n"] - 1)).to_numpy()
        rows = []
        for i, name in enumerate(BAYES_FEATURES):
            m_i = means[:, i]
            v_i = covs[:, i, i] * s2
            mean = float(w @ m_i)
            var = float(w @ (v_i + m_i ** 2) - mean ** 2)
            z = m_i / np.sqrt(np.maximum(v_i, 1e-300))
            ppos = float(w @ (0.5 * (1 + np.vectorize(math.erf)(z / math.sqrt(2)))))
            rows.append([sid, f"beta_{name}", mean, math.sqrt(max(var, 0.0)), ppos, ess])
        sig = np.sqrt(s2)
        rows.append([sid, "sigma", float(w @ sig), float(np.sqrt(max(w @ sig ** 2 - (w @ sig) ** 2, 0))),
                     1.0, ess])
        dec = np.stack(pdf["decays"].to_numpy())
        for c in range(dec.shape[1]):
            m = float(w @ dec[:, c])
            rows.append([sid, f"decay_{c + 1}", m,
                         math.sqrt(max(float(w @ dec[:, c] ** 2) - m * m, 0.0)), 1.0, ess])
        return pd.DataFrame(rows, columns=["series_id", "parameter", "mean", "sd", "p_positive",
                                           "effective_candidates"])

    return posteriors.groupBy("series_id").applyInPandas(summarise, schema)


# ------------------------------------------------------ predictive checks

def _normal(seed: int, *cols: F.Column) -> F.Column:
    """A reproducible standard normal draw (Box-Muller on two hashed uniforms)."""
    u1 = _uniform(seed, *cols)
    u2 = _uniform(seed + 1, *cols)
    return F.sqrt(-2 * F.log(u1)) * F.cos(2 * math.pi * u2)


def _draw_parameters(fits: pd.DataFrame, draws: int, seed: int,
                     prior: bool) -> list[tuple[int, float, np.ndarray, float]]:
    """Seeded draws for one series of (decay candidate, level, effects, noise sd).

    Posterior draws pick a candidate by evidence weight, then sigma² from its
    inverse gamma and level and effects from their conditional normals.  Prior
    draws pick candidates uniformly and use the prior of the same model.
    """
    p = len(BAYES_FEATURES)
    rng = np.random.default_rng([seed, *hashlib.sha256(str(fits["series_id"].iloc[0]).encode()).digest()])
    w = np.full(len(fits), 1.0 / len(fits)) if prior else fits["weight"].to_numpy()
    picked = rng.choice(len(fits), size=draws, p=w / w.sum())
    rows = fits.to_dict("records")
    out = []
    for k in picked:
        r = rows[k]
        if prior:
            sigma = math.sqrt(r["b0"] / rng.gamma(r["a0"], 1.0))
            beta = rng.normal(0.0, 1.0, p) * np.asarray(r["prior_scale"]) * sigma
            level = rng.normal(r["prior_level"], PRIOR_LEVEL_SPREAD * sigma)
        else:
            sigma = math.sqrt(r["b_n"] / rng.gamma(r["a_n"], 1.0))
            cov = np.asarray(r["cov"]).reshape(p, p) * sigma ** 2
            beta = rng.multivariate_normal(np.asarray(r["mean"]), cov, method="eigh")
            level = rng.normal(r["level"], math.sqrt(r["level_var"]) * sigma)
        out.append((k, level, beta, sigma))
    return out


def predictive_intervals(weekly: DataFrame, posteriors: DataFrame, draws: int = 200,
                         seed: int = 23, prior: bool = False, candidates: int = 64,
                         cand_seed: int = 11, level: float = 0.9) -> DataFrame:
    """Weekly revenue intervals from prior or posterior draws, per (series, week).

    A draw predicts level + (x - xbar)·beta + sigma·z for every week, where the
    features x follow from the decays of its candidate.  Prior intervals follow
    from spend and calendar alone, whatever revenue was observed.
    """
    ship_code(weekly.sparkSession)
    decays = candidate_decays(weekly.sparkSession, candidates, cand_seed)

    def expect(rows: pd.DataFrame, fits: pd.DataFrame) -> pd.DataFrame:
        if not len(rows) or not len(fits):
            return pd.DataFrame(columns=["series_id", "week", "observed", "revenue", "expected", "sigma"])
        rows, fits = rows.sort_values("week"), fits.sort_values("cand").reset_index(drop=True)
        x = _series_design(rows, decays[fits["cand"]])
        x = x - np.stack(fits["xbar"].to_numpy())[:, None, :]
        drawn = _draw_parameters(fits, draws, seed, prior)
        expected = np.column_stack([base + x[k] @ beta for k, base, beta, _ in drawn])
        sigma = np.array([d[3] for d in drawn])
        return rows[["series_id", "week", "observed", "revenue"]].assign(
            expected=list(expected), sigma=[sigma] * len(rows))

    found = by_series(weekly).groupBy("series_id").cogroup(by_series(posteriors).groupBy("series_id")).applyInPandas(
        expect, "series_id string, week date, observed boolean, revenue double, "
                "expected array<double>, sigma array<double>")
    predicted = F.sort_array(F.transform(
        F.arrays_zip("expected", "sigma"), lambda d, i: d["expected"] + d["sigma"] * _normal(
            seed, F.col("series_id"), F.col("week"), i)))
    lower, median, upper = (F.col("predicted")[max(math.ceil(q * draws), 1) - 1]
                            for q in ((1 - level) / 2, 0.5, 1 - (1 - level) / 2))
    out = found.select("series_id", "week", "observed", "revenue", predicted.alias("predicted")).select(
        "series_id", "week", "observed", "revenue",
        lower.alias("lower"), median.alias("median"), upper.alias("upper"))
    return out.select("*", (F.col("upper") - F.col("lower")).alias("width"),
                      F.when(F.col("revenue").isNotNull(), F.col("revenue").between(F.col("lower"), F.col("upper")))
                      .alias("covered"))


# ---------------------------------------------------------------- backtest

def backtest(weekly: DataFrame, cutoffs: list[int], horizon: int = 8,
             candidates: int = 64, seed: int = 11) -> DataFrame:
    """Refit the Bayesian model on weeks t <= cutoff and score the next ``horizon`` weeks.

    A forecast is the posterior mean over all decay candidates, weighted by
    their evidence up to the cutoff.
    """
    ship_code(weekly.sparkSession)
    decays = candidate_decays(weekly.sparkSession, candidates, seed)

    def refit(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("week")
        series, seen = rows["series_id"].iloc[0], _seen(rows)
        x, revenue = _series_design(rows, decays)[:, seen], rows["revenue"].to_numpy(float)[seen]
        t = x[0, :, 0]
        out = []
        for cutoff in cutoffs:
            past, ahead = t <= cutoff, (t > cutoff) & (t <= cutoff + horizon)
            if not past.any() or not ahead.any():
                continue
            fits = _nig_posteriors(series, x[:, past], revenue[past], decays)
            moved = x[:, ahead] - np.stack(fits["xbar"])[:, None, :]
            each = fits["level"].to_numpy()[:, None] + np.einsum("kwp,kp->kw", moved, np.stack(fits["mean"]))
            actual = revenue[ahead]
            err = np.abs(actual - fits["weight"].to_numpy() @ each)
            sold = actual > 0
            out.append((series, cutoff, len(err), math.sqrt(np.mean(err ** 2)), err.mean(),
                        np.mean(err[sold] / actual[sold]) if sold.any() else None))
        return pd.DataFrame(out, columns=["series_id", "cutoff", "weeks", "rmse", "mae", "mape"])

    return by_series(weekly).groupBy("series_id").applyInPandas(
        refit, "series_id string, cutoff int, weeks long, rmse double, mae double, mape double")


# ------------------------------------------------------- reference SQL (DuckDB)

_PARSE = r"""
parsed AS (
    SELECT *, CASE WHEN regexp_full_match(start_of_week, '[0-9]{2}-[0-9]{2}-[0-9]{2}')
        THEN try_cast('20' || substr(start_of_week, 7, 2) || '-' || substr(start_of_week, 4, 2)
                      || '-' || substr(start_of_week, 1, 2) AS DATE) END AS d
    FROM weekly_media
)"""

_SERIES = _PARSE + """,
merged AS (
    SELECT series_id, CAST(d - CAST(dayofweek(d) AS INTEGER) AS DATE) AS week, max(revenue) AS revenue,
""" + ",\n".join(f"           max(spend_channel_{c}) AS spend_{c}" for c in CHANNELS) + """
    FROM parsed WHERE d IS NOT NULL GROUP BY 1, 2
),
span AS (SELECT series_id, min(week) AS lo, max(week) AS hi FROM merged GROUP BY 1),
grid AS (SELECT series_id, CAST(unnest(generate_series(lo, hi, INTERVAL 7 DAY)) AS DATE) AS week FROM span),
series AS (
    SELECT g.series_id, g.week, m.series_id IS NOT NULL AS observed, m.revenue,
""" + ",\n".join(f"           coalesce(m.spend_{c}, 0.0) AS spend_{c}" for c in CHANNELS) + """
    FROM grid g LEFT JOIN merged m USING (series_id, week)
)"""

WEEKLY_MEDIA_SERIES_SQL = f"WITH {_SERIES}\nSELECT * FROM series"

SPEND_UNPIVOT_SQL = f"WITH {_PARSE}\n" + "\nUNION ALL\n".join(
    f"SELECT series_id, d AS week, {c} AS channel, spend_channel_{c} AS spend FROM parsed"
    for c in CHANNELS)

_W = [0.5 ** k for k in range(MAX_LAG + 1)]
_ADSTOCK_EXPR = " + ".join(
    f"{w / sum(_W)!r} * coalesce(lag(spend, {k}) OVER (PARTITION BY series_id, channel ORDER BY week), 0)"
    for k, w in enumerate(_W))

MEDIA_ADSTOCK_SQL = f"WITH {_SERIES},\n" + "long AS (\n" + "\nUNION ALL\n".join(
    f"    SELECT series_id, week, {c} AS channel, spend_{c} AS spend FROM series" for c in CHANNELS
) + f"\n)\nSELECT series_id, week, channel, spend, {_ADSTOCK_EXPR} AS adstock FROM long"

TREND_SEASONALITY_SQL = f"WITH {_SERIES}\n" + """SELECT series_id, week,
    CAST(floor((week - min(week) OVER (PARTITION BY series_id)) / 7) AS INTEGER) AS t,
    sin(2 * pi() * 1 * (week - min(week) OVER (PARTITION BY series_id)) / 365.25) AS sin_1,
    cos(2 * pi() * 1 * (week - min(week) OVER (PARTITION BY series_id)) / 365.25) AS cos_1,
    sin(2 * pi() * 2 * (week - min(week) OVER (PARTITION BY series_id)) / 365.25) AS sin_2,
    cos(2 * pi() * 2 * (week - min(week) OVER (PARTITION BY series_id)) / 365.25) AS cos_2
FROM series"""

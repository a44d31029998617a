"""Campaign performance, KPIs and channel roles from sessions, cost and credit.

Session measures (users, sessions, cost) and credit measures (influenced and
attributed conversions, revenue) are aggregated separately at the wanted
grain and joined only as aggregates, so a session's cost is never repeated
per journey and no session-level join of credit is needed.  ``pairs`` is the
output of ``journeys.journey_pairs`` and already carries the session's
dimensions and phase.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.kpis import cpc, cpo, cvr, ratio, roi
from touchline.operators.conform import CONVERSIONS_CONFORMED_CTE as _CONV
from touchline.operators.conform import SESSIONS_CONFORMED_CTE as _SESS
from touchline.operators.journeys import JOURNEY_CREDIT_CTE as _CREDIT

DEVICES = ["desktop", "mobile", "tablet"]


def engagement_phases(sessions: DataFrame, conversions: DataFrame) -> DataFrame:
    """Label each session 'return' when its user bought strictly earlier, else 'new'.

    Only the first purchase of a user matters, so conversions reduce to one
    row per user before meeting the sessions.
    """
    first = conversions.groupBy("user_id").agg(F.min("conv_ts").alias("_first"))
    return (sessions.join(first, "user_id", "left")
            .withColumn("engagement_phase",
                        F.when(F.col("_first") < F.col("session_ts"), F.lit("return"))
                        .otherwise(F.lit("new")))
            .drop("_first"))


def _null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str) -> DataFrame:
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = [F.col(k).eqNullSafe(F.col(f"_r_{k}")) for k in keys]
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])


_PERF_KEYS = ["Event_Date", "Channel", "Campaign", "Browser_type", "Engagement_Phase"]


def campaign_performance(sessions_cost_phase: DataFrame, pairs: DataFrame) -> DataFrame:
    """Daily performance per date, channel, campaign, device and phase.

    ``sessions_cost_phase`` has one row per session with cost and phase.
    Users and Influenced_Conversions are distinct counts and must not be
    summed across rows.
    """
    def dims(df):
        return [F.col("event_date").alias("Event_Date"), F.col("channel_name").alias("Channel"),
                F.col("campaign_name").alias("Campaign"), F.col("device").alias("Browser_type"),
                F.col("engagement_phase").alias("Engagement_Phase")]

    sess = sessions_cost_phase.groupBy(*dims(sessions_cost_phase)).agg(
        F.count_distinct("user_id").alias("Users"), F.count("*").alias("Sessions"),
        F.sum("cost").alias("Costs"))
    cred = pairs.groupBy(*dims(pairs)).agg(
        F.count_distinct("conv_id").alias("Influenced_Conversions"),
        F.sum("initializer").alias("Attributed_Initializer_Conversions"),
        F.sum("holder").alias("Attributed_Holder_Conversions"),
        F.sum("closer").alias("Attributed_Closer_Conversions"),
        F.sum("ihc").alias("Attributed_IHC_Conversions"),
        F.sum(F.col("ihc") * F.col("revenue")).alias("Attributed_IHC_Revenue"))
    j = _null_safe_join(sess, cred, _PERF_KEYS, "left")
    zero = F.lit(0.0)
    return j.select(
        *_PERF_KEYS, "Users", "Sessions", "Costs",
        F.coalesce("Influenced_Conversions", F.lit(0)).cast("bigint").alias("Influenced_Conversions"),
        *[F.coalesce(c, zero).alias(c) for c in [
            "Attributed_Initializer_Conversions", "Attributed_Holder_Conversions",
            "Attributed_Closer_Conversions", "Attributed_IHC_Conversions",
            "Attributed_IHC_Revenue"]])


def influenced_conversions(pairs: DataFrame) -> DataFrame:
    """Per channel: distinct conversions touched, journey rows and credit received."""
    return pairs.groupBy("channel_name").agg(
        F.count_distinct("conv_id").alias("influenced"),
        F.count("*").alias("touches"),
        F.sum("ihc").alias("ihc"))


def _users_by_level(sessions: DataFrame) -> DataFrame:
    """Distinct users per (level, channel_name, campaign_name), as in `kpi_rollup`.

    Each user's campaigns are gathered once, and all levels are read off them.
    So a user's id isn't shuffled again for every level and campaign.
    """
    def key(level, channel=None, campaign=None):
        none = F.lit(None).cast("string")
        return F.struct(F.lit(level).alias("level"), (none if channel is None else channel).alias("channel_name"),
                        (none if campaign is None else campaign).alias("campaign_name"))

    seen = sessions.where("user_id is not null").groupBy("user_id").agg(
        F.collect_set(F.struct("channel_name", "campaign_name")).alias("_seen"))
    keys = F.array_distinct(F.flatten(F.transform("_seen", lambda c: F.array(
        key(0, c["channel_name"], c["campaign_name"]), key(1, c["channel_name"]), key(2)))))
    return seen.select(F.explode(keys).alias("_key")).groupBy("_key.level", "_key.channel_name", "_key.campaign_name").agg(
        F.count("*").alias("users"))


def kpi_rollup(sessions_cost: DataFrame, pairs: DataFrame, sessions: DataFrame | None = None) -> DataFrame:
    """KPIs per (channel, campaign), per channel and overall, each level recomputed.

    Level 0 is per (channel_name, campaign_name), level 1 per channel_name,
level 2 the grand total.  Users are recounted at every level; every ratio
    is a ratio of the level's sums.  Users are counted in ``sessions`` if given:
    the same sessions, before costs were joined.
 are recounted at every level; every ratio
    is a ratio of the level's sums.
    """
    keys = ["level", "channel_name", "campaign_name"]

    def level(gid):
        return (F.when(gid == 0, 0).when(gid == 1, 1).otherwise(2)).cast("int")

    sess = sessions_cost.rollup("channel_name", "campaign_name").agg(
        F.grouping_id().alias("_g"), F.count("*").alias("sessions"), F.sum("cost").alias("cost"))
    sess = sess.withColumn("level", level(F.col("_g"))).drop("_g")
    users = _users_by_level(sessions_cost if sessions is None else sessions)
    sess = _null_safe_join(sess, users, keys, "left").withColumn("users", F.coalesce("users", F.lit(0).cast("long")))
    cred = pairs.rollup("channel_name", "campaign_name").agg(
        F.grouping_id().alias("_g"), F.sum("ihc").alias("ihc"),
        F.sum(F.col("ihc") * F.col("revenue")).alias("ihc_revenue"))
    cred = cred.withColumn("level", level(F.col("_g"))).drop("_g")
    j = _null_safe_join(sess, cred, keys, "left")
    ihc = F.coalesce("ihc", F.lit(0.0))
    rev = F.coalesce("ihc_revenue", F.lit(0.0))
    return j.select(
        "level", "channel_name", "campaign_name", "users", "sessions", "cost",
        ihc.alias("ihc"), rev.alias("ihc_revenue"),
        cpc("cost", "sessions").alias("cpc"), roi(rev, F.col("cost")).alias("roi"),
        cvr(ihc, F.col("sessions")).alias("cvr"), cpo(F.col("cost"), ihc).alias("cpo"))


def kpi_pivot(sessions: DataFrame, pairs: DataFrame) -> DataFrame:
    """Conversion rate (credit per session) by channel across device columns."""
    sess = sessions.groupBy("channel_name", "device").agg(F.count("*").alias("sessions"))
    cred = pairs.groupBy("channel_name", "device").agg(F.sum("ihc").alias("ihc"))
    j = _null_safe_join(sess, cred, ["channel_name", "device"], "left").withColumn(
        "ihc", F.coalesce("ihc", F.lit(0.0)))

    def cell(cond):
        return ratio(F.sum(F.when(cond, F.col("ihc"))), F.sum(F.when(cond, F.col("sessions"))))

    cols = [cell(F.col("device") == d).alias(d) for d in DEVICES]
    cols.append(cell(F.col("device").isNull()).alias("unknown"))
    cols.append(ratio(F.sum("ihc"), F.sum("sessions")).alias("total"))
    return j.groupBy("channel_name").agg(*cols)


def phase_profile(pairs: DataFrame) -> DataFrame:
    """Credit per phase and channel, phase shares and the channel's main role."""
    agg = pairs.groupBy("channel_name").agg(
        F.sum("initializer").alias("initializer"), F.sum("holder").alias("holder"),
        F.sum("closer").alias("closer"))
    total = F.col("initializer") + F.col("holder") + F.col("closer")
    main = (F.when((F.col("initializer") >= F.col("holder"))
                   & (F.col("initializer") >= F.col("closer")), "initializer")
            .when(F.col("holder") >= F.col("closer"), "holder").otherwise("closer"))
    return agg.select("channel_name", "initializer", "holder", "closer",
                      ratio("initializer", total).alias("initializer_share"),
                      ratio("holder", total).alias("holder_share"),
                      ratio("closer", total).alias("closer_share"),
                      main.alias("main_role"))


def campaign_kpis(sessions_cost_phase: DataFrame, pairs: DataFrame) -> DataFrame:
    """Per campaign: cpc, roi, cpa (new sessions), cpro (return sessions) and cvr."""
    sess = (sessions_cost_phase.where(F.col("campaign_id").isNotNull())
            .groupBy("campaign_id", "engagement_phase")
            .agg(F.count("*").alias("sessions"), F.sum("cost").alias("cost")))
    cred = (pairs.where(F.col("campaign_id").isNotNull())
            .groupBy("campaign_id", "engagement_phase")
            .agg(F.sum("ihc").alias("ihc"),
                 F.sum(F.col("ihc") * F.col("revenue")).alias("ihc_revenue")))
    j = (sess.join(cred, ["campaign_id", "engagement_phase"], "left")
         .fillna(0.0, ["ihc", "ihc_revenue"]))

    def phase_sum(c, phase):
        return F.sum(F.when(F.col("engagement_phase") == phase, F.col(c)).otherwise(0.0))

    per = j.groupBy("campaign_id").agg(
        F.sum("sessions").alias("sessions"), F.sum("cost").alias("cost"),
        F.sum("ihc").alias("ihc"), F.sum("ihc_revenue").alias("ihc_revenue"),
        ratio(phase_sum("cost", "new"), phase_sum("ihc", "new")).alias("cpa"),
        ratio(phase_sum("cost", "return"), phase_sum("ihc", "return")).alias("cpro"))
    return per.select("campaign_id", F.col("sessions").cast("bigint"), "cost", "ihc",
                      "ihc_revenue", cpc("cost", "sessions").alias("cpc"),
                      roi("ihc_revenue", "cost").alias("roi"), "cpa", "cpro",
                      cvr("ihc", "sessions").alias("cvr"))


def top_channel_paths(pairs: DataFrame, last_n: int = 4, k: int = 20) -> DataFrame:
    """The k most frequent channel sequences over the last n touches of a journey.

    Each journey contributes at most ``last_n`` rows to its path, so the
    per-conversion list is bounded whatever the journey length.
    """
    tail = pairs.where(F.col("position") > F.col("journey_length") - last_n)
    paths = tail.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("position", "channel_name"))).alias("t"))
    paths = paths.select(F.array_join(F.transform("t", lambda x: x["channel_name"]),
                                      " > ").alias("path"))
    counts = paths.groupBy("path").agg(F.count("*").alias("journeys"))
    total = F.sum("journeys").over(Window.partitionBy())
    ranked = counts.select("path", "journeys", (F.col("journeys") / total).alias("share"))
    top = ranked.orderBy(F.desc("journeys"), F.asc("path")).limit(k)
    return top.select(F.row_number().over(Window.orderBy(F.desc("journeys"), F.asc("path")))
                      .alias("rank"), "path", "journeys", "share")


# ------------------------------------------------------- reference SQL (DuckDB)

_BASE = f"WITH {_SESS},\n{_CONV},\n{_CREDIT},\n" + """
cost_per_session AS (SELECT session_id, sum(cost) AS cost FROM session_costs GROUP BY session_id),
first_conv AS (SELECT user_id, min(conv_ts) AS first_ts FROM conversions_c GROUP BY user_id),
sess AS (
    SELECT s.*, coalesce(k.cost, 0.0) AS cost,
           CASE WHEN f.first_ts < s.session_ts THEN 'return' ELSE 'new' END AS engagement_phase
    FROM sessions_c s LEFT JOIN cost_per_session k USING (session_id)
    LEFT JOIN first_conv f USING (user_id)
),
cred AS (
    SELECT ci.*, sess.engagement_phase FROM credit_ihc ci JOIN sess USING (session_id)
)
"""

ENGAGEMENT_PHASE_SQL = _BASE + "SELECT session_id, user_id, session_ts, engagement_phase FROM sess"

CAMPAIGN_PERFORMANCE_SQL = _BASE + """,
sa AS (SELECT event_date, channel_name, campaign_name, device, engagement_phase,
              count(DISTINCT user_id) AS users, count(*) AS sessions, sum(cost) AS costs
       FROM sess GROUP BY ALL),
ca AS (SELECT event_date, channel_name, campaign_name, device, engagement_phase,
              count(DISTINCT conv_id) AS infl, sum(initializer) AS i, sum(holder) AS h,
              sum(closer) AS c, sum(ihc) AS ihc, sum(ihc * revenue) AS rev
       FROM cred GROUP BY ALL)
SELECT sa.event_date AS Event_Date, sa.channel_name AS Channel, sa.campaign_name AS Campaign,
       sa.device AS Browser_type, sa.engagement_phase AS Engagement_Phase,
       users AS Users, sessions AS Sessions, costs AS Costs,
       CAST(coalesce(infl, 0) AS BIGINT) AS Influenced_Conversions,
       coalesce(i, 0.0), coalesce(h, 0.0), coalesce(c, 0.0), coalesce(ihc, 0.0), coalesce(rev, 0.0)
FROM sa LEFT JOIN ca ON sa.event_date = ca.event_date AND sa.channel_name = ca.channel_name
  AND sa.campaign_name IS NOT DISTINCT FROM ca.campaign_name
  AND sa.device IS NOT DISTINCT FROM ca.device AND sa.engagement_phase = ca.engagement_phase"""

INFLUENCED_CONVERSIONS_SQL = _BASE + """SELECT channel_name, count(DISTINCT conv_id) AS influenced,
    count(*) AS touches, sum(ihc) AS ihc FROM cred GROUP BY channel_name"""

KPI_ROLLUP_SQL = _BASE + """,
lv AS (SELECT * FROM (VALUES (0), (1), (2)) t(level)),
sa AS (
    SELECT level, CASE WHEN level < 2 THEN channel_name END AS channel_name,
           CASE WHEN level = 0 THEN campaign_name END AS campaign_name,
           count(DISTINCT user_id) AS users, count(*) AS sessions, sum(cost) AS cost
    FROM sess, lv GROUP BY ALL
),
ca AS (
    SELECT level, CASE WHEN level < 2 THEN channel_name END AS channel_name,
           CASE WHEN level = 0 THEN campaign_name END AS campaign_name,
           sum(ihc) AS ihc, sum(ihc * revenue) AS ihc_revenue
    FROM cred, lv GROUP BY ALL
)
SELECT CAST(sa.level AS INTEGER) AS level, sa.channel_name, sa.campaign_name, users, sessions, cost,
       coalesce(ihc, 0.0) AS ihc, coalesce(ihc_revenue, 0.0) AS ihc_revenue,
       cost / nullif(sessions, 0) AS cpc,
       (coalesce(ihc_revenue, 0.0) - cost) / nullif(cost, 0) AS roi,
       coalesce(ihc, 0.0) / nullif(sessions, 0) AS cvr,
       cost / nullif(coalesce(ihc, 0.0), 0) AS cpo
FROM sa LEFT JOIN ca ON sa.level = ca.level
  AND sa.channel_name IS NOT DISTINCT FROM ca.channel_name
  AND sa.campaign_name IS NOT DISTINCT FROM ca.campaign_name"""

KPI_PIVOT_SQL = _BASE + """,
per_session AS (SELECT session_id, sum(ihc) AS ihc FROM cred GROUP BY session_id),
s AS (SELECT sess.channel_name, sess.device, coalesce(p.ihc, 0.0) AS ihc
      FROM sess LEFT JOIN per_session p USING (session_id))
SELECT channel_name,
  sum(ihc) FILTER (WHERE device = 'desktop') / nullif(count(*) FILTER (WHERE device = 'desktop'), 0) AS desktop,
  sum(ihc) FILTER (WHERE device = 'mobile') / nullif(count(*) FILTER (WHERE device = 'mobile'), 0) AS mobile,
  sum(ihc) FILTER (WHERE device = 'tablet') / nullif(count(*) FILTER (WHERE device = 'tablet'), 0) AS tablet,
  sum(ihc) FILTER (WHERE device IS NULL) / nullif(count(*) FILTER (WHERE device IS NULL), 0) AS unknown,
  sum(ihc) / count(*) AS total
FROM s GROUP BY channel_name"""

PHASE_PROFILE_SQL = _BASE + """,
a AS (SELECT channel_name, sum(initializer) AS i, sum(holder) AS h, sum(closer) AS c
      FROM cred GROUP BY channel_name)
SELECT channel_name, i AS initializer, h AS holder, c AS closer,
       i / nullif(i + h + c, 0) AS initializer_share, h / nullif(i + h + c, 0) AS holder_share,
       c / nullif(i + h + c, 0) AS closer_share,
       CASE WHEN i >= h AND i >= c THEN 'initializer' WHEN h >= c THEN 'holder' ELSE 'closer' END AS main_role
FROM a"""

CAMPAIGN_KPIS_SQL = _BASE + """,
per_session AS (SELECT session_id, sum(ihc) AS ihc, sum(ihc * revenue) AS rev FROM cred GROUP BY session_id),
s AS (SELECT sess.*, coalesce(p.ihc, 0.0) AS ihc, coalesce(p.rev, 0.0) AS ihc_revenue
      FROM sess LEFT JOIN per_session p USING (session_id) WHERE campaign_id IS NOT NULL)
SELECT campaign_id, count(*) AS sessions, sum(cost) AS cost, sum(ihc) AS ihc,
       sum(ihc_revenue) AS ihc_revenue, sum(cost) / nullif(count(*), 0) AS cpc,
       (sum(ihc_revenue) - sum(cost)) / nullif(sum(cost), 0) AS roi,
       sum(CASE WHEN engagement_phase = 'new' THEN cost ELSE 0 END)
         / nullif(sum(CASE WHEN engagement_phase = 'new' THEN ihc ELSE 0 END), 0) AS cpa,
       sum(CASE WHEN engagement_phase = 'return' THEN cost ELSE 0 END)
         / nullif(sum(CASE WHEN engagement_phase = 'return' THEN ihc ELSE 0 END), 0) AS cpro,
       sum(ihc) / nullif(count(*), 0) AS cvr
FROM s GROUP BY campaign_id"""

TOP_CHANNEL_PATHS_SQL = _BASE + """,
paths AS (
    SELECT conv_id, string_agg(channel_name, ' > ' ORDER BY position) AS path
    FROM journeys WHERE position > journey_length - 4 GROUP BY conv_id
),
counts AS (SELECT path, count(*) AS journeys FROM paths GROUP BY path)
SELECT CAST(row_number() OVER (ORDER BY journeys DESC, path) AS INTEGER) AS rank, path, journeys,
       journeys / sum(journeys) OVER () AS share
FROM counts ORDER BY journeys DESC, path LIMIT 20"""

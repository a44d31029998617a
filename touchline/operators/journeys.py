"""Customer journeys and phase credit without per-user or per-conversion hot spots.

A journey is every session of the buyer strictly before the conversion.  Per
user, ordered by (time, kind, id) with a conversion sorting before a session
of the same instant, the journey of a conversion is therefore a *prefix* of
that user's session list.  Everything a conversion needs for its credit —
journey length, number of holder touches, the closer candidate — is a
running aggregate over that ordered list, and a session's position is its
rank in it.

Two choices keep this distributable when one user owns a third of all rows:

* The running aggregates are a *segmented scan*: per (user, hour) bucket the
  local aggregates come from a grouped aggregate, their prefix over buckets
  from a window over the (small) bucket table, and the row-level running
  values from a window partitioned by (user, bucket).  No task ever sorts a
  whole user.
* The session-conversion pairs come from a *grid band join*: sessions are cut
  into chunks of ``grid_chunk`` positions, conversions into chunks of
  ``grid_chunk`` conversion ranks, and each side is replicated only to the
  chunks of the other side it can pair with.  A join key then holds at most
  ``grid_chunk`` sessions and ``grid_chunk`` conversions, so a heavy user's
  output is spread over many tasks instead of one.

Credit is computed on the pair rows from the conversion's prefix state, so
no window over ``conv_id`` and no shuffle by conversion is needed.

With a lookback, a journey is the difference of two prefixes: the one before
the conversion and the one before its horizon.  Each conversion adds an event
at its horizon to the scan, which reads off what to subtract.  The last closer
of the prefix is also that of the journey, unless it lies before the horizon;
then the journey has none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.operators.conform import CONVERSIONS_CONFORMED_CTE, SESSIONS_CONFORMED_CTE
from touchline.sources import store

DEFAULT_SEGMENT = "hour"
DEFAULT_GRID_CHUNK = 2048

JOURNEY_COLUMNS = [
    "conv_id", "session_id", "user_id", "session_ts", "channel_name",
    "holder_engagement", "closer_engagement", "impression_interaction",
    "position", "journey_length"]

CREDIT_COLUMNS = ["conv_id", "session_id", "initializer", "holder", "closer", "ihc"]

#: What the credit of a session takes from its row.
CREDITED_SESSION_COLUMNS = [
    "session_id", "user_id", "session_ts", "event_date", "channel_name",
    "holder_engagement", "closer_engagement", "impression_interaction"]

_SESSION_CARRY = ["channel_name", "event_date", "campaign_id", "campaign_name",
                  "market", "device", "holder_engagement", "closer_engagement",
                  "impression_interaction", "holder_weight"]

#: Weight of a channel that the given weights don't name: what a rate of
#: (converted + 1) / (exposed + 2) gives without any journey.
UNSEEN_WEIGHT = 0.5


def _touch_key(ts: str, sid: str) -> F.Column:
    return F.struct(F.col(ts).alias("ts"), F.col(sid).alias("sid"))


def user_scan(sessions: DataFrame, conversions: DataFrame,
              segment: str = DEFAULT_SEGMENT, lookbacks: tuple[int, ...] = ()) -> DataFrame:
    """Sessions and conversions of every user with their prefix state.

    Session rows (kind 1) get ``s_upto`` (1-based rank among the user's
    sessions), ``c_upto`` (conversions at or before it), ``user_conversions``
    and ``engagement_phase`` (return when the user bought strictly earlier).  Conversion rows (kind 0) get ``journey_length``,
    ``conv_rank``, ``holders`` and the (ts, id) keys of the last closer
    candidate, last non-impression touch and last touch before them.  If
    sessions carry a ``holder_weight``, its running sums over all touches
    (``w_upto``) and over holder touches (``hw_upto``) are added.  For every
    conversion and number of days in ``lookbacks`` there is a horizon row
    (kind -1) with the state before that many times 24 hours.
    """
    s_cols = sessions.columns
    weight = F.col("holder_weight")
    weights = {"w": weight, "hw": F.col("h") * weight} if "holder_weight" in s_cols else {}
    sess = sessions.where(F.col("user_id").isNotNull()).select(
        "user_id", F.col("session_ts").alias("ts"), F.lit(1).alias("kind"),
        F.col("session_id").alias("eid"),
        F.col("holder_engagement").alias("h"),
        ((F.col("impression_interaction") == 0)
         & (F.col("closer_engagement") == 1)).cast("int").alias("cl"),
        (F.col("impression_interaction") == 0).cast("int").alias("ni"),
        *[F.col(c) for c in _SESSION_CARRY if c in s_cols],
        F.lit(None).cast("date").alias("conv_date"),
        F.lit(None).cast("double").alias("revenue"))
    conv = conversions.where(F.col("user_id").isNotNull()).select(
        "user_id", F.col("conv_ts").alias("ts"), F.lit(0).alias("kind"),
        F.col("conv_id").alias("eid"),
        F.lit(0).alias("h"), F.lit(0).alias("cl"), F.lit(0).alias("ni"),
        "conv_date", "revenue")
    ev = sess.unionByName(conv, allowMissingColumns=True)
    if lookbacks:
        days = F.explode(F.array(*(F.lit(n) for n in lookbacks))).alias("lookback")
        horizons = conv.select("*", days).withColumns({
            "kind": F.lit(-1), "ts": F.col("ts") - F.make_dt_interval(hours=F.col("lookback") * 24)})
        ev = ev.unionByName(horizons, allowMissingColumns=True)
    ev = ev.withColumn("seg", F.date_trunc(segment, "ts"))

    key = _touch_key("ts", "eid")
    is_s, is_c = F.col("kind") == 1, F.col("kind") == 0
    one_s, one_c = is_s.cast("int"), is_c.cast("int")
    buckets = ev.groupBy("user_id", "seg").agg(
        F.sum(one_s).alias("b_s"),
        F.sum(one_c).alias("b_c"),
        F.sum("h").alias("b_h"),
        F.max(F.when(F.col("cl") == 1, key)).alias("b_cl"),
        F.max(F.when(F.col("ni") == 1, key)).alias("b_ni"),
        F.max(F.when(is_s, key)).alias("b_any"),
        F.min(F.when(is_c, F.col("ts"))).alias("b_first_conv"),
        *[F.sum(x).alias(f"b_{k}") for k, x in weights.items()])
    before = (Window.partitionBy("user_id").orderBy("seg")
              .rowsBetween(Window.unboundedPreceding, -1))
    whole = Window.partitionBy("user_id")
    offsets = buckets.select(
        "user_id", "seg",
        F.coalesce(F.sum("b_s").over(before), F.lit(0)).alias("o_s"),
        F.coalesce(F.sum("b_c").over(before), F.lit(0)).alias("o_c"),
        F.coalesce(F.sum("b_h").over(before), F.lit(0)).alias("o_h"),
        F.max("b_cl").over(before).alias("o_cl"),
        F.max("b_ni").over(before).alias("o_ni"),
        F.max("b_any").over(before).alias("o_any"),
        F.sum("b_c").over(whole).alias("user_conversions"),
        F.min("b_first_conv").over(whole).alias("first_conv_ts"),
        *[F.coalesce(F.sum(f"b_{k}").over(before), F.lit(0.0)).alias(f"o_{k}") for k in weights])

    run = (Window.partitionBy("user_id", "seg").orderBy("ts", "kind", "eid")
           .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    scanned = ev.join(offsets, ["user_id", "seg"]).select(
        "*",
        (F.col("o_s") + F.sum(one_s).over(run)).alias("s_upto"),
        (F.col("o_c") + F.sum(one_c).over(run)).alias("c_upto"),
        (F.col("o_h") + F.sum("h").over(run)).alias("h_upto"),
        F.greatest(F.col("o_cl"), F.max(F.when(F.col("cl") == 1, key)).over(run)).alias("k_cl"),
        F.greatest(F.col("o_ni"), F.max(F.when(F.col("ni") == 1, key)).over(run)).alias("k_ni"),
        F.greatest(F.col("o_any"), F.max(F.when(is_s, key)).over(run)).alias("k_any"),
        F.when(F.col("first_conv_ts") < F.col("ts"), F.lit("return"))
         .otherwise(F.lit("new")).alias("engagement_phase"),
        *[(F.col(f"o_{k}") + F.coalesce(F.sum(x).over(run), F.lit(0.0))).alias(f"{k}_upto")
          for k, x in weights.items()])
    return scanned


def _journey_states(scanned: DataFrame, lookback: int | None) -> DataFrame:
    """Conversions with a journey: its first and last session rank, and its totals for credit."""
    sums = [c for c in ("s_upto", "h_upto", "w_upto", "hw_upto") if c in scanned.columns]
    convs = scanned.where(F.col("kind") == 0)
    if lookback is None:
        convs = convs.withColumns({f"{c}_before": F.lit(0) for c in sums})
        inside = lambda k: F.col(k)
    else:
        horizons = scanned.where((F.col("kind") == -1) & (F.col("lookback") == lookback)).select(
            "eid", *[F.col(c).alias(f"{c}_before") for c in sums])
        convs = convs.join(horizons, "eid")
        horizon = F.col("ts") - F.make_dt_interval(hours=F.lit(lookback * 24))
        inside = lambda k: F.when(F.col(f"{k}.ts") >= horizon, F.col(k))
    return convs.where(F.col("s_upto") > F.col("s_upto_before")).select(
        "user_id",
        F.col("eid").alias("conv_id"),
        F.col("ts").alias("conv_ts"),
        "conv_date", "revenue",
        F.col("s_upto").alias("s_last"),
        F.col("s_upto_before").alias("s_before"),
        F.col("c_upto").alias("conv_rank"),
        (F.col("h_upto") - F.col("h_upto_before")).alias("holders"),
        F.coalesce(inside("k_cl"), inside("k_ni"), F.col("k_any")).alias("closer_key"),
        *[(F.col(c) - F.col(f"{c}_before")).alias(c) for c in sums if c in ("w_upto", "hw_upto")])


def _pairs(scanned: DataFrame, grid_chunk: int, lookback: int | None) -> DataFrame:
    g = F.lit(grid_chunk)
    sessions = scanned.where(
        (F.col("kind") == 1) & (F.col("user_conversions") > F.col("c_upto"))
    ).select(
        "user_id",
        F.col("eid").alias("session_id"),
        F.col("ts").alias("session_ts"),
        *[c for c in _SESSION_CARRY if c in scanned.columns],
        "engagement_phase",
        F.col("s_upto").alias("s_rank"),
        F.col("c_upto").alias("conv_before"),
        F.floor((F.col("s_upto") - 1) / g).alias("s_chunk"),
        F.explode(F.sequence(F.floor(F.col("c_upto") / g),
                             F.floor((F.col("user_conversions") - 1) / g))).alias("c_chunk"))
    convs = _journey_states(scanned, lookback).select(
        "*",
        (F.col("s_last") - F.col("s_before")).cast("int").alias("journey_length"),
        F.floor((F.col("conv_rank") - 1) / g).alias("c_chunk"),
        F.explode(F.sequence(F.floor(F.col("s_before") / g),
                             F.floor((F.col("s_last") - 1) / g))).alias("s_chunk"))
    joined = sessions.join(convs, ["user_id", "s_chunk", "c_chunk"]).where(
        (F.col("conv_rank") > F.col("conv_before")) & (F.col("s_rank") > F.col("s_before")))
    return (joined.withColumn("position", (F.col("s_rank") - F.col("s_before")).cast("int"))
            .drop("s_chunk", "c_chunk", "conv_before", "conv_rank", "s_rank", "s_before", "s_last"))


def scan_buyers(sessions: DataFrame, conversions: DataFrame, segment: str = DEFAULT_SEGMENT,
                weights: DataFrame | None = None, lookbacks: tuple[int, ...] = ()) -> DataFrame:
    """The user scan of everybody who buys, written once: sessions and conversions both read it."""
    # visitors who never buy have no journey; they needn't pass through the scan
    sessions = sessions.join(conversions.select("user_id"), "user_id", "left_semi")
    if weights is not None:
        weights = weights.select("channel_name", F.col("weight").alias("holder_weight"))
        sessions = sessions.join(weights, "channel_name", "left").withColumn(
            "holder_weight", F.coalesce("holder_weight", F.lit(UNSEEN_WEIGHT)))
    carried = [c for c in _SESSION_CARRY if c in sessions.columns]
    scanned = user_scan(sessions, conversions, segment, lookbacks).select(
        "user_id", "kind", "eid", "ts", "conv_date", "revenue", "engagement_phase", "user_conversions",
        "s_upto", "c_upto", "h_upto", "k_cl", "k_ni", "k_any", *carried,
        *(["w_upto", "hw_upto"] if weights is not None else []), *(["lookback"] if lookbacks else []))
    return store.stage(sessions.sparkSession, scanned, "user-scan")


def credited_pairs(scanned: DataFrame, grid_chunk: int = DEFAULT_GRID_CHUNK,
                   lookback: int | None = None) -> DataFrame:
    """Journey rows with their credit, from a scan that has the horizons of the lookback."""
    pairs = _pairs(scanned, grid_chunk, lookback)
    initializer = (F.col("position") == 1).cast("double")
    if "holder_weight" not in scanned.columns:
        among_holders = F.col("holder_engagement") / F.col("holders")
        among_all = 1.0 / F.col("journey_length")
    else:
        among_holders = F.col("holder_engagement") * F.col("holder_weight") / F.col("hw_upto")
        among_all = F.col("holder_weight") / F.col("w_upto")
    holder = F.when(F.col("holders") > 0, among_holders).otherwise(among_all)
    closer = ((F.col("session_ts") == F.col("closer_key.ts"))
              & (F.col("session_id") == F.col("closer_key.sid"))).cast("double")
    return (pairs
            .withColumn("initializer", initializer)
            .withColumn("holder", holder.cast("double"))
            .withColumn("closer", closer)
            .withColumn("ihc", (F.col("initializer") + F.col("holder") + F.col("closer")) / 3.0)
            .drop("closer_key", "holders", "holder_weight", "w_upto", "hw_upto"))


def journey_pairs(sessions: DataFrame, conversions: DataFrame,
                  segment: str = DEFAULT_SEGMENT,
                  grid_chunk: int = DEFAULT_GRID_CHUNK,
                  weights: DataFrame | None = None, lookback: int | None = None) -> DataFrame:
    """Every (conversion, earlier session of the same user) pair with its credit.

    Besides the journey columns it carries the session's date, campaign,
    market and device, the conversion's time, date and revenue, and the phase
    credit, so reports aggregate straight from it.

    ``weights`` (channel_name, weight > 0; one row per channel) shares holder
    credit in proportion to the weights of the touched channels instead of
    equally.

    ``lookback`` limits journeys to sessions of that many times 24 hours before
    the conversion; a session exactly at the limit counts.  By default journeys
    reach back without limit.
    """
    lookbacks = () if lookback is None else (lookback,)
    return credited_pairs(scan_buyers(sessions, conversions, segment, weights, lookbacks), grid_chunk, lookback)


def customer_journeys(sessions: DataFrame, conversions: DataFrame, **kw) -> DataFrame:
    """One row per (conv_id, session_id) with position and journey length."""
    return journey_pairs(sessions, conversions, **kw).select(*JOURNEY_COLUMNS)


def phase_credits(sessions: DataFrame, conversions: DataFrame, **kw) -> DataFrame:
    """Initializer, holder and closer credit per journey row, blended into ihc.

    Each phase hands out one unit per conversion: the first touch initialises;
    holder credit is shared by touches with holder engagement, or by all
    touches when none has it, equally or by ``weights``; the closer is the last non-impression touch with
    closer engagement, else the last non-impression touch, else the last touch.
    ihc is the mean of the three.
    """
    return journey_pairs(sessions, conversions, **kw).select(*CREDIT_COLUMNS)


def unattributed_conversions(sessions: DataFrame, conversions: DataFrame) -> DataFrame:
    """Conversions with no session of their user strictly before them.

    Only the time of each buyer's first session is needed.
    """
    first = (sessions.join(conversions.select("user_id"), "user_id", "left_semi")
             .groupBy("user_id").agg(F.min("session_ts").alias("first_ts")))
    return (conversions.join(first, "user_id", "left")
            .where(F.col("first_ts").isNull() | (F.col("first_ts") >= F.col("conv_ts")))
            .select("conv_id", "user_id", "conv_ts", "revenue"))


# Reference SQL (DuckDB): the journeys and their phase credit written the
# direct way, with windows over each conversion.
JOURNEY_CREDIT_CTE = r"""
journeys AS (
    SELECT c.conv_id, s.session_id, s.user_id, s.session_ts, s.channel_name,
        s.event_date, s.campaign_id, s.campaign_name, s.device, s.market,
        s.holder_engagement, s.closer_engagement, s.impression_interaction,
        c.conv_ts, c.conv_date, c.revenue,
        CAST(row_number() OVER (PARTITION BY c.conv_id ORDER BY s.session_ts, s.session_id) AS INTEGER) AS position,
        CAST(count(*) OVER (PARTITION BY c.conv_id) AS INTEGER) AS journey_length
    FROM conversions_c c JOIN sessions_c s
      ON s.user_id = c.user_id AND s.session_ts < c.conv_ts
),
journey_state AS (
    SELECT *,
        sum(holder_engagement) OVER (PARTITION BY conv_id) AS n_holders,
        max(CASE WHEN impression_interaction = 0 AND closer_engagement = 1 THEN position END)
            OVER (PARTITION BY conv_id) AS p_closer,
        max(CASE WHEN impression_interaction = 0 THEN position END)
            OVER (PARTITION BY conv_id) AS p_nonimp
    FROM journeys
),
credit AS (
    SELECT *,
        CASE WHEN position = 1 THEN 1.0 ELSE 0.0 END AS initializer,
        CASE WHEN n_holders > 0 THEN holder_engagement / n_holders
             ELSE 1.0 / journey_length END AS holder,
        CASE WHEN position = coalesce(p_closer, p_nonimp, journey_length) THEN 1.0 ELSE 0.0 END AS closer
    FROM journey_state
),
credit_ihc AS (
    SELECT *, (initializer + holder + closer) / 3.0 AS ihc FROM credit
)"""

_BASE = f"WITH {SESSIONS_CONFORMED_CTE},\n{CONVERSIONS_CONFORMED_CTE},\n{JOURNEY_CREDIT_CTE}\n"

CUSTOMER_JOURNEYS_SQL = _BASE + """SELECT conv_id, session_id, user_id, session_ts, channel_name,
    holder_engagement, closer_engagement, impression_interaction, position, journey_length
FROM journeys"""

PHASE_CREDIT_SQL = _BASE + """SELECT conv_id, session_id, initializer, holder, closer, ihc
FROM credit_ihc"""

SESSION_DATE_CREDIT_SQL = _BASE + """SELECT conv_id, session_id, event_date, ihc FROM credit_ihc"""

UNATTRIBUTED_CONVERSIONS_SQL = (
    f"WITH {SESSIONS_CONFORMED_CTE},\n{CONVERSIONS_CONFORMED_CTE}\n"
    """SELECT c.conv_id, c.user_id, c.conv_ts, c.revenue FROM conversions_c c
WHERE NOT EXISTS (SELECT 1 FROM sessions_c s
                  WHERE s.user_id = c.user_id AND s.session_ts < c.conv_ts)""")

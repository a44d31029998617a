"""How many conversions would go missing without a channel, from an absorbing Markov chain.

A journey is a walk from a start state over its touches' channels to conversion
or loss.  Spark counts the steps between states; what is left per conversion
type is a small table whose size depends on the number of channels, not of
journeys, so one task solves each type's chain.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.parsing import clean_label
from touchline.session import ship_code

#: States besides channels; channel names are prefixed, so none can be mistaken for these.
START, CONVERSION, LOSS = "start", "conversion", "loss"
SMALLEST_EFFECT = 1e-12

_EFFECT = ("conversion_type string, channel_name string, conversion_rate double, "
           "removal_effect double, share double, attributed double")


def journey_steps(journeys: DataFrame) -> DataFrame:
    """Steps between states per conversion type: (conversion_type, origin, target, n).

    Touches follow (time, channel).  Those without channel or time are left out,
    and so are journeys without any other.
    """
    known = F.filter("sessions", lambda s: s["channel_name"].isNotNull() & s["session_ts"].isNotNull())
    path = F.array_sort(F.transform(known, lambda s: F.struct(
        s["session_ts"].alias("at"), F.concat(F.lit("="), clean_label(s["channel_name"])).alias("state"))))
    end = F.when(F.col("converted") == 1, CONVERSION).otherwise(LOSS)
    walks = journeys.select("conversion_type", end.alias("end"), path.alias("path")).where(F.size("path") > 0)
    states = F.concat(F.array(F.lit(START)), F.col("path.state"), F.array("end"))
    steps = F.zip_with(F.slice(states, 1, F.size(states) - 1), F.slice(states, 2, F.size(states) - 1),
                       lambda a, b: F.struct(a.alias("origin"), b.alias("target")))
    return (walks.select("conversion_type", F.explode(steps).alias("s"))
            .groupBy("conversion_type", "s.origin", "s.target").agg(F.count("*").alias("n")))


def removal_effects(steps: pd.DataFrame) -> pd.DataFrame:
    """Removal effect of every channel of one conversion type.

    Without a channel, those walks are lost that reach it and would have gone on
    to convert: the chance of ever reaching it times that of converting from it.
    """
    states = [START, *sorted(set(steps["origin"]) - {START})]
    at = {s: i for i, s in enumerate(states)}
    size = len(states)
    counts, converting = np.zeros((size, size)), np.zeros(size)
    for origin, target, n in zip(steps["origin"], steps["target"], steps["n"]):
        if target in at:
            counts[at[origin], at[target]] = n
        elif target == CONVERSION:
            converting[at[origin]] = n
    leaving = steps.groupby("origin")["n"].sum().reindex(states).to_numpy(float)
    visits = np.linalg.inv(np.eye(size) - counts / leaving[:, None])  # expected visits, from each state to each
    rates = visits @ (converting / leaving)
    channels = np.arange(1, size)
    out = pd.DataFrame({"conversion_type": steps["conversion_type"].iloc[0],
                        "channel_name": [s[1:] for s in states[1:]], "conversion_rate": rates[0]})
    if not converting.any():
        return out.assign(conversion_rate=0.0, removal_effect=None, share=None, attributed=None)
    effect = visits[0, channels] / visits[channels, channels] * rates[channels] / rates[0]
    effect[effect < SMALLEST_EFFECT] = 0.0
    share = effect / effect.sum()
    return out.assign(removal_effect=effect, share=share, attributed=share * converting.sum())


def channel_removal_effect(journeys: DataFrame) -> DataFrame:
    """Per conversion type and channel: the share of conversions lost without it, and its part of them.

    ``conversion_rate`` is that of the type's journeys.  ``attributed`` deals the
    type's conversions to channels in proportion to their effects.  A type
    without conversions has null effects.
    """
    ship_code(journeys.sparkSession)
    return journey_steps(journeys).groupBy("conversion_type").applyInPandas(removal_effects, _EFFECT)

"""Working with delivered (vendor) attribution credit.

The vendor table holds one credit row per (conversion, session).  These
helpers put it on the same footing as computed credit: rows with a
conversion and session that are known, and credit that is a number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def vendor_credit(attribution: DataFrame) -> DataFrame:
    """Vendor credit rows as delivered: conv_id, session_id, ihc."""
    return attribution.select("conv_id", "session_id", "ihc")


def channel_credit_shares(attribution: DataFrame, sessions: DataFrame) -> DataFrame:
    """Fraction of each conversion per channel of the credited sessions.

    The channel is the conformed channel of the session, null when the
    session is unknown.  Null and NaN credit is ignored; a group with only
    such credit gets 0.  Shares are summed as delivered, even when a
    conversion's credit does not sum to one.
    """
    s = sessions.select("session_id", "channel_name")
    good = F.when(F.col("ihc").isNotNull() & ~F.isnan("ihc"), F.col("ihc"))
    return (attribution.join(s, "session_id", "left")
            .groupBy("conv_id", "channel_name")
            .agg(F.coalesce(F.sum(good), F.lit(0.0)).alias("ihc_conv")))

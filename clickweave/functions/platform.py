"""Platform of a browser user agent, by the tracker's substring rule."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def classify_user_agent(agent: Column) -> Column:
    """First substring match on the lower-cased agent.

    ``ios`` gives ios, ``android`` android, ``windows`` or ``linux`` pc, anything
    else other; null for a null agent.
    """
    a = F.lower(agent)
    return (
        F.when(agent.isNull(), F.lit(None).cast("string"))
        .when(a.contains("ios"), "ios")
        .when(a.contains("android"), "android")
        .when(a.contains("windows") | a.contains("linux"), "pc")
        .otherwise("other")
    )

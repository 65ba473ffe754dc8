"""Date and location dimensions with stable surrogate ids, and the traffic
fact keyed by them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickweave.functions.time import sunday_week_of_year

DATE_COLUMNS = ("id", "calendar", "year", "season", "month", "week", "day", "type")
LOCATION_KEY = ("country", "province", "city")
FACT_MEASURES = ("nu", "uv", "pv", "sn", "on")


def date_dimension(days: DataFrame, day_col: str = "day") -> DataFrame:
    """Calendar attributes of each distinct day; weeks start on Sunday and
    week 1 holds 1 January."""
    d = F.col("calendar")
    return days.select(F.col(day_col).alias("calendar")).distinct().select(
        "calendar",
        F.year(d).alias("year"),
        F.quarter(d).alias("season"),
        F.month(d).alias("month"),
        sunday_week_of_year(d).alias("week"),
        F.dayofmonth(d).alias("day"),
        F.lit("day").alias("type"),
    )


def _new_ids(existing: DataFrame, new_members: DataFrame, order_by: list[str]) -> DataFrame:
    """Ids above every existing id for members not yet in the dimension.

    Only the new members are numbered; a dimension gains few members per
    run, so numbering them in one ordered window is cheap.
    """
    top = existing.agg(F.coalesce(F.max("id"), F.lit(0)).cast("long")).first()[0]
    w = Window.orderBy(*order_by)
    return new_members.withColumn("id", F.lit(top) + F.row_number().over(w))


def missing_dates(dim: DataFrame, days: DataFrame) -> DataFrame:
    return days.join(dim.select("calendar"), "calendar", "left_anti")


def numbered_dates(dim: DataFrame, missing: DataFrame) -> DataFrame:
    return _new_ids(dim, missing, ["calendar"]).select(*DATE_COLUMNS)


def upsert_date_dimension(dim: DataFrame, days: DataFrame) -> DataFrame:
    """Existing members unchanged, ids included; missing days added with new
    ids.  Applying it again to its own result changes nothing."""
    return dim.select(*DATE_COLUMNS).unionByName(numbered_dates(dim, missing_dates(dim, days)))


def location_members(flow: DataFrame) -> DataFrame:
    return flow.select(*LOCATION_KEY).distinct()


def missing_locations(dim: DataFrame, members: DataFrame) -> DataFrame:
    """(country, province, city) members missing from the dimension, compared exactly."""
    cond = [members[c].eqNullSafe(dim[c]) for c in LOCATION_KEY]
    return members.join(dim.select(*LOCATION_KEY), cond, "left_anti")


def numbered_locations(dim: DataFrame, missing: DataFrame) -> DataFrame:
    return _new_ids(dim, missing, list(LOCATION_KEY)).select("id", *LOCATION_KEY)


def upsert_location_dimension(dim: DataFrame, members: DataFrame) -> DataFrame:
    """Existing members unchanged, ids included; new members added with new ids."""
    return dim.select("id", *LOCATION_KEY).unionByName(numbered_locations(dim, missing_locations(dim, members)))


def flow_fact(flow: DataFrame, dim_date: DataFrame, dim_location: DataFrame, how: str = "inner") -> DataFrame:
    """Daily location traffic with the ids of its day and location.  A ``left``
    join keeps rows whose day or location has no id yet.

    Dimensions are small; adaptive execution broadcasts them once their
    measured size is known, without a hint that would ignore their size.
    """
    dd = dim_date.select(F.col("calendar"), F.col("id").alias("date_dimension_id"))
    dl = dim_location.select(*[F.col(c).alias(f"_{c}") for c in LOCATION_KEY],
                             F.col("id").alias("location_dimension_id"))
    f = flow.withColumnRenamed("day", "calendar")
    f = f.join(dd, "calendar", how)
    f = f.join(dl, [f[c].eqNullSafe(dl[f"_{c}"]) for c in LOCATION_KEY], how)
    return f.select(
        "calendar", *LOCATION_KEY, "date_dimension_id", "location_dimension_id",
        *FACT_MEASURES, F.col("calendar").alias("created"),
    )


def upsert_fact(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Insert new (date id, location id) keys and overwrite the measures and
    ``created`` of existing ones; other rows keep their values."""
    key = ["date_dimension_id", "location_dimension_id"]
    cols = [*key, *FACT_MEASURES, "created"]
    kept = current.select(*cols).join(updates.select(*key), key, "left_anti")
    return kept.unionByName(updates.select(*cols))


def fact_with_names(fact: DataFrame, dim_date: DataFrame, dim_location: DataFrame) -> DataFrame:
    """The fact shown with natural keys from the dimensions."""
    dd = dim_date.select(F.col("id").alias("date_dimension_id"), "calendar")
    dl = dim_location.select(F.col("id").alias("location_dimension_id"), *LOCATION_KEY)
    return fact.join(dd, "date_dimension_id").join(dl, "location_dimension_id").select(
        "calendar", *LOCATION_KEY, *FACT_MEASURES, "created"
    )

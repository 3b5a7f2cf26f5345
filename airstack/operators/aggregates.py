"""Aggregates over clean rows and facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airstack.functions.dates import day_of

AGG_COLUMNS = ("date_id", "location_name", "parameter_code", "value_avg", "value_min", "value_max", "samples")
DAY_MICROS = 24 * 3600 * 1_000_000


def date_bounds(clean: DataFrame) -> DataFrame:
    """One row: the first and last UTC day measured (NULLs for no rows)."""
    return clean.agg(day_of(F.min("measured_at_utc")).alias("min_date"),
                     day_of(F.max("measured_at_utc")).alias("max_date"))


def touched_months(clean: DataFrame) -> DataFrame:
    """Distinct yyyyMM months of the rows."""
    return clean.select("month_id").distinct()


def daily_agg(facts: DataFrame, dim_location: DataFrame, dim_parameter: DataFrame) -> DataFrame:
    """Per day, station name and parameter code: mean, min and max of non-null values and a sample count.

    Facts are first reduced per (day, location member, parameter member),
    which is a partial aggregate on the map side; only those partial rows are
    joined to the dimensions and merged by name, so a station holding a large
    share of all rows is never a hot join key.  ``samples`` counts NULL values;
    a NaN makes the mean and maximum NaN.
    """
    per_member = (facts.groupBy("date_id", "location_sk", "parameter_sk", "month_id")
                  .agg(F.sum("value_num").alias("_sum"), F.count("value_num").alias("_n"),
                       F.min("value_num").alias("_min"), F.max("value_num").alias("_max"),
                       F.count(F.lit(1)).alias("_samples")))
    loc = dim_location.select("location_sk", "location_name")
    par = dim_parameter.select("parameter_sk", "parameter_code")
    named = per_member.join(loc, "location_sk").join(par, "parameter_sk")
    merged = (named.groupBy("date_id", "location_name", "parameter_code", "month_id")
              .agg(F.sum("_sum").alias("_sum"), F.sum("_n").alias("_n"), F.min("_min").alias("value_min"),
                   F.max("_max").alias("value_max"), F.sum("_samples").alias("samples")))
    avg = F.when(F.col("_n") > 0, F.col("_sum") / F.col("_n"))
    return merged.select("date_id", "location_name", "parameter_code", avg.alias("value_avg"), "value_min",
                         "value_max", F.col("samples").cast("long"), "month_id")


def rolling_day_mean(facts: DataFrame, dim_location: DataFrame, dim_parameter: DataFrame) -> DataFrame:
    """Per station name, parameter code and time measured: mean and number of the readings of the 24 hours up to it.

    A reading exactly 24 hours old is out; those at the same time are in.  The
    mean ignores NULL values, the number counts them, and a NaN spoils the windows that hold it only.

    Every series is cut into days, so a busy station is spread over tasks.  A
    reading counts in its own day from its time on, and in the next day until 24 hours
    have passed.  Both are running sums, one forwards and one backwards, which cost the same however many
    readings a window holds.
    """
    names = dim_location.select("location_sk", "location_name")
    named = facts.join(names, "location_sk").join(dim_parameter.select("parameter_sk", "parameter_code"), "parameter_sk")
    series = ["location_name", "parameter_code"]
    at_once = named.groupBy(*series, F.unix_micros("measured_at_utc").alias("at")).agg(
        F.sum("value_num").alias("total"), F.count("value_num").alias("valued"), F.count(F.lit(1)).alias("readings"))
    day = F.floor(F.col("at") / F.lit(DAY_MICROS)).cast("long")
    # The same readings, as they are seen from the next day: until when they count there.
    placed = at_once.withColumn("day", F.explode(F.array(day, day + 1))).withColumn("own", F.col("day") == day)
    placed = placed.withColumn("until", F.when(F.col("own"), F.col("at")).otherwise(F.col("at") + F.lit(DAY_MICROS)))
    in_day = Window.partitionBy(*series, "day")
    so_far = in_day.orderBy("until").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    still = in_day.orderBy(F.desc("until")).rangeBetween(Window.unboundedPreceding, -1)
    part = lambda column: (F.coalesce(F.sum(F.when(F.col("own"), F.col(column))).over(so_far), F.lit(0))
                           + F.coalesce(F.sum(F.when(~F.col("own"), F.col(column))).over(still), F.lit(0)))
    found = placed.select(*series, "at", "own", *(part(c).alias(c) for c in ("total", "valued", "readings"))).where("own")
    return found.select(*series, F.timestamp_micros("at").alias("measured_at_utc"),
                        F.when(F.col("valued") > 0, F.col("total") / F.col("valued")).alias("value_avg"),
                        F.col("readings").cast("long").alias("samples"))

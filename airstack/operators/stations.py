"""Reports on stations that may be one place under several names, or whose sensors may be stuck."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EARTH_METRES = 6_371_000.0
MEMBER = ("src", "location_name", "latitude", "longitude")


def nearby_locations(dim_location: DataFrame, metres: float) -> DataFrame:
    """Each pair of location members at most ``metres`` apart on the Earth's surface, and their distance.

    Members without valid coordinates are left out.  The member that sorts
    first is the first of its pair.

    Places are points in space, so the poles and the 180th meridian need no
    special case.  Space is cut into cubes over twice the distance wide, and a member meets only
    those in the up to eight cubes that its surroundings touch.
    """
    lat, lon = F.radians("latitude"), F.radians("longitude")
    valid = dim_location.where("latitude between -90 and 90 and longitude between -180 and 180")
    placed = valid.select("location_sk", F.struct(*MEMBER).alias("member"),
                          F.array(F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)).alias("point"))
    reach = metres + 1  # a metre more than needed, so rounding can't part a pair
    cube = lambda at: F.floor(at / F.lit(2.0 * reach))
    axes = ("x", "y", "z")
    place = {axis: F.col("point")[i] * EARTH_METRES for i, axis in enumerate(axes)}
    first = placed
    for axis in axes:
        first = first.withColumn(axis, F.explode(F.sequence(cube(place[axis] - reach), cube(place[axis] + reach))))
    second = placed.select(F.col("member").alias("other"), F.col("point").alias("other_point"), *(cube(place[axis]).alias(axis) for axis in axes))
    pairs = first.join(second, list(axes)).where("member < other").withColumn("distance_m", distance(F.col("point"), F.col("other_point")))
    return pairs.where(F.col("distance_m") <= metres).select(
        *(F.col(f"member.{c}").alias(f"{c}_a") for c in MEMBER), *(F.col(f"other.{c}").alias(f"{c}_b") for c in MEMBER), "distance_m")


def distance(a: Column, b: Column) -> Column:
    """Metres along the surface between two points of the unit sphere, exact for near and for opposite points alike."""
    cross = [a[i] * b[j] - a[j] * b[i] for i, j in ((1, 2), (2, 0), (0, 1))]
    sine = F.sqrt(sum((c * c for c in cross), F.lit(0.0)))
    return F.atan2(sine, a[0] * b[0] + a[1] * b[1] + a[2] * b[2]) * EARTH_METRES


def stuck_sensors(facts: DataFrame, dim_location: DataFrame, dim_parameter: DataFrame, least_times: int) -> DataFrame:
    """Stretches of at least ``least_times`` successive times at which a station reports one unchanged value of a pollutant.

    NULL and NaN values are ignored.  Two different values at one time end a
    stretch; gaps in time don't.

    Stretches are found day by day, so a busy station is spread over tasks.
    Only the first and the last of a day can go on in another day, and these few are joined up per series.
    """
    series = ["src", "location_name", "parameter_code"]
    named = (facts.where("value_num is not null and not isnan(value_num)").join(dim_location.select("location_sk", "src", "location_name"), "location_sk")
             .join(dim_parameter.select("parameter_sk", "parameter_code"), "parameter_sk"))
    # Adding 0 turns -0 into 0.
    times = named.groupBy(*series, "date_id", "measured_at_utc").agg(F.min("value_num").alias("low"), F.max("value_num").alias("high"))
    times = times.select(*series, "date_id", "measured_at_utc", F.when(F.col("low") == F.col("high"), F.col("low") + F.lit(0.0)).alias("value_num"))
    day = Window.partitionBy(*series, "date_id")
    in_day = day.orderBy("measured_at_utc")
    goes_on = F.coalesce(F.col("value_num") == F.lag("value_num").over(in_day), F.lit(False))
    numbered = times.withColumn("begins", (~goes_on).cast("int")).withColumn("number", F.sum("begins").over(in_day))
    stretch = lambda start, end, times: [F.min(start).alias("started_at"), F.max(end).alias("ended_at"),
                                         F.first("value_num").alias("value_num"), F.sum(times).alias("times")]
    daily = numbered.groupBy(*series, "date_id", "number").agg(*stretch("measured_at_utc", "measured_at_utc", F.lit(1)))
    daily = daily.withColumn("at_edge", (F.col("number") == 1) | (F.col("number") == F.max("number").over(day)))
    columns = [*series, "started_at", "ended_at", "value_num", "times"]

    over_days = Window.partitionBy(*series).orderBy("started_at")
    # The first and last stretch of one day have others between them, or differ.
    same = (F.col("value_num") == F.lag("value_num").over(over_days)) & (F.col("date_id") != F.lag("date_id").over(over_days))
    edges = daily.where("at_edge").withColumn("begins", (~F.coalesce(same, F.lit(False))).cast("int"))
    joined = edges.withColumn("number", F.sum("begins").over(over_days)).groupBy(*series, "number").agg(
        *stretch("started_at", "ended_at", "times"))
    found = daily.where("not at_edge").select(columns).unionByName(joined.select(columns))
    return found.where(F.col("value_num").isNotNull() & (F.col("times") >= least_times))

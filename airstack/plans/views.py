"""Read paths: raw scans by load, fact time slices, the BI view and dashboard reads.

Every read that is limited in time also names the month partitions it needs,
because a filter on a timestamp alone cannot prune ``month_id`` folders.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airstack.functions.dates import months_between_ids
from airstack.plans.warehouse import Warehouse

VIEW_COLUMNS = ("measured_at_utc", "value_num", "date_id", "year", "month", "day", "location_sk", "location_name",
                "latitude", "longitude", "parameter_code", "unit_default", "load_id")


def scan_load(raw: DataFrame, load_id: str | None = None) -> DataFrame:
    """Raw rows of one load (a partition filter on a table partitioned by load), or all rows."""
    if load_id is None:
        return raw
    return raw.where(F.col("load_id") == F.lit(load_id))


def _utc(ts: dt.datetime) -> dt.datetime:
    return ts if ts.tzinfo else ts.replace(tzinfo=dt.timezone.utc)


def months_of_range(start: dt.datetime, end: dt.datetime) -> list[int]:
    """yyyyMM ids overlapping [start, end); empty for an empty or reversed range."""
    start, end = _utc(start).astimezone(dt.timezone.utc), _utc(end).astimezone(dt.timezone.utc)
    if end <= start:
        return []
    last = (end - dt.timedelta(microseconds=1)).date()
    return months_between_ids(start.date(), last)


def scan_time_range(wh: Warehouse, start: dt.datetime, end: dt.datetime,
                    location: tuple | None = None, parameter_code: str | None = None) -> DataFrame:
    """Facts with ``start <= measured_at_utc < end``, of one location member and/or parameter code.

    ``location`` is (src, location_name, latitude, longitude), NULLs
    matching NULLs.  Only the overlapping month partitions are read.
    """
    facts = wh.read("fact_measurement", months_of_range(start, end))
    facts = facts.where((F.col("measured_at_utc") >= F.lit(_utc(start))) & (F.col("measured_at_utc") < F.lit(_utc(end))))
    if location is not None:
        src, name, lat, lon = location
        dim = wh.read("dim_location")
        member = dim.where((F.col("src") == F.lit(src)) & (F.col("location_name") == F.lit(name))
                           & F.col("latitude").eqNullSafe(F.lit(lat).cast("double"))
                           & F.col("longitude").eqNullSafe(F.lit(lon).cast("double"))).select("location_sk")
        # One natural key names at most one member: a one-row side.
        facts = facts.join(F.broadcast(member), "location_sk", "left_semi")
    if parameter_code is not None:
        codes = wh.read("dim_parameter").where(F.col("parameter_code") == F.lit(parameter_code)).select("parameter_sk")
        # Codes are unique in the dimension: a one-row side.
        facts = facts.join(F.broadcast(codes), "parameter_sk", "left_semi")
    return facts.select("fact_dedup_key", "date_id", "measured_at_utc", "value_num", "load_id", "location_sk",
                        "parameter_sk")


def star_view_of(facts: DataFrame, dim_date: DataFrame, dim_location: DataFrame,
                 dim_parameter: DataFrame) -> DataFrame:
    """Each fact with its calendar, location and parameter attributes (inner joins)."""
    dates = dim_date.select("date_id", "year", "month", "day")
    locs = dim_location.select("location_sk", "location_name", "latitude", "longitude")
    pars = dim_parameter.select("parameter_sk", "parameter_code", "unit_default")
    joined = facts.join(dates, "date_id").join(locs, "location_sk").join(pars, "parameter_sk")
    return joined.select(*VIEW_COLUMNS)


def star_view(wh: Warehouse, months: list[int] | None = None) -> DataFrame:
    """The flat BI view of a warehouse (optionally of some months)."""
    return star_view_of(wh.read("fact_measurement", months), wh.read("dim_date"), wh.read("dim_location"),
                        wh.read("dim_parameter"))


def register_views(wh: Warehouse) -> None:
    """Register the BI view and the stored aggregate as temporary views for SQL users."""
    star_view(wh).createOrReplaceTempView("vw_fact_measurement")
    wh.read("mv_daily_agg").createOrReplaceTempView("mv_daily_agg")


def station_series(wh: Warehouse, station: str, parameter_code: str, start: dt.datetime,
                   end: dt.datetime) -> DataFrame:
    """Readings of every location member named ``station`` for one parameter code in [start, end)."""
    months = months_of_range(start, end)
    locs = wh.read("dim_location").where(F.col("location_name") == F.lit(station))
    pars = wh.read("dim_parameter").where(F.col("parameter_code") == F.lit(parameter_code))
    facts = wh.read("fact_measurement", months).where(
        (F.col("measured_at_utc") >= F.lit(_utc(start))) & (F.col("measured_at_utc") < F.lit(_utc(end))))
    joined = (facts.join(locs.select("location_sk", "src", "latitude", "longitude"), "location_sk")
              .join(pars.select("parameter_sk", "unit_default"), "parameter_sk"))
    return joined.select("fact_dedup_key", "measured_at_utc", "value_num", "src", "latitude", "longitude",
                         "unit_default", "load_id")


def daily_agg_range(wh: Warehouse, first: dt.date, last: dt.date, parameter_code: str | None = None) -> DataFrame:
    """Stored aggregate rows with ``first <= date_id <= last`` (and one code); reads only those months."""
    months = months_between_ids(first, last) if first <= last else []
    agg = wh.read("mv_daily_agg", months).where((F.col("date_id") >= F.lit(first)) & (F.col("date_id") <= F.lit(last)))
    if parameter_code is not None:
        agg = agg.where(F.col("parameter_code") == F.lit(parameter_code))
    return agg

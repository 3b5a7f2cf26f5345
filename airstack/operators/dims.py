"""Insert-only dimensions: parameters, locations and the calendar.

Members are never updated.  New members are found with an anti join against
the stored dimension and numbered after the largest stored key, so keys of
existing members never change.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airstack.operators.keys import assign_ids
from airstack.session import shared_dir

LOCATION_KEY = ("src", "location_name", "latitude", "longitude")


def null_safe_match(left: DataFrame, right: DataFrame, cols) -> Column:
    """Equality on every column with NULL equal to NULL."""
    cond = None
    for c in cols:
        term = left[c].eqNullSafe(right[c])
        cond = term if cond is None else cond & term
    return cond


def insert_if_absent(batch: DataFrame, target: DataFrame, keys, null_safe: bool = False) -> DataFrame:
    """Rows of ``batch`` whose key is not in ``target`` (a left anti join); target is never updated."""
    keys = list(keys)
    if not null_safe:
        return batch.join(target.select(*keys), keys, "left_anti")
    right = target.select(*keys)
    return batch.join(right, null_safe_match(batch, right, keys), "left_anti")


#: Keys of a batch that are sent to all tasks, as 8-byte hashes, to leave out stored rows (some 40 MB).
FILTER_KEYS = 1_000_000


def likely_matches(target: DataFrame, batch: DataFrame, key: str, batch_rows: int) -> DataFrame:
    """The rows of ``target`` whose key is in ``batch``, and hardly any others, so that an anti join after it shuffles few rows.

    A batch of over FILTER_KEYS rows leaves ``target`` as it is: then both sides are worth a shuffle.
    """
    if batch_rows > FILTER_KEYS:
        return target
    keys = F.broadcast(batch.select(F.xxhash64(key).alias("_key")))
    return target.join(keys, F.xxhash64(target[key]) == F.col("_key"), "left_semi")


def short_key(key: str) -> Column:
    """The 16 bytes that an MD5 text stands for, a third of what the text costs in a shuffle; other texts as their bytes."""
    return F.when(F.col(key).rlike("^[0-9a-f]{32}$"), F.unhex(key)).otherwise(F.encode(key, "UTF-8"))


def absent_rows(batch: DataFrame, stored: DataFrame, key: str, batch_rows: int, part: str | None = None) -> tuple[DataFrame, bool]:
    """The rows of ``batch`` whose text key may not be in ``stored``, and whether that is sure for all of them.

    For a large batch this is found by shuffling short keys only.  It is sure where nearly all of the batch is stored, as in a
    repeated run, or nothing is.  In between, and for a batch of up to FILTER_KEYS rows, the rows themselves have to be
    joined.  ``part`` may name a column that divides a large batch, such as its load: parts that are
    stored as a whole drop out before that join.  Absent keys are kept in the shared checkpoint folder.
    """
    if batch_rows <= FILTER_KEYS:
        return batch, False
    if stored.isEmpty():
        return batch, True
    shared_dir(batch.sparkSession)
    # A null key is never stored, so it has to stay.
    batch_key = F.coalesce(short_key(key), F.lit(b""))
    keys = batch.select(batch_key.alias("_key"), *([F.xxhash64(part).alias("_part")] if part else []))
    absent = insert_if_absent(keys, stored.select(short_key(key).alias("_key")), ["_key"]).checkpoint()
    rows = absent.count()
    if rows == batch_rows:
        return batch, True
    if rows <= FILTER_KEYS:
        return batch.join(F.broadcast(absent.select("_key")), batch_key == F.col("_key"), "left_semi"), True
    if part is None:
        return batch, False
    return batch.join(F.broadcast(absent.select("_part").distinct()), F.xxhash64(part) == F.col("_part"), "left_semi"), False


def leave_out_stored(batch: DataFrame, stored: DataFrame, key: str, batch_rows: int, part: str | None = None) -> DataFrame:
    """Rows of ``batch`` whose text key is not in ``stored``, moving whole rows only where part of a large batch is stored."""
    fresh, sure = absent_rows(batch, stored, key, batch_rows, part)
    return fresh if sure else insert_if_absent(fresh, likely_matches(stored, batch, key, batch_rows), [key])


def max_key(dim: DataFrame, sk: str) -> int:
    """Largest stored surrogate key, 0 for an empty dimension."""
    value = dim.agg(F.max(sk)).first()[0]
    return int(value or 0)


def parameter_members(clean: DataFrame) -> DataFrame:
    """One row per parameter code with the unit of its earliest landed row.

    A partial ``min_by`` per code runs before the shuffle, so a code held by
    most rows still sends one row per task.
    """
    first_unit = F.min_by(F.col("unit"), F.struct("loaded_at", "raw_id"))
    return clean.groupBy("parameter_code").agg(first_unit.alias("unit_default"))


def new_parameters(clean: DataFrame, existing: DataFrame) -> DataFrame:
    """New parameter members with keys after the stored ones (codes compared exactly)."""
    fresh = insert_if_absent(parameter_members(clean), existing, ["parameter_code"])
    keyed = assign_ids(fresh, "parameter_sk", ["parameter_code"], max_key(existing, "parameter_sk"), "int",
                       parallel=False)
    return keyed.select("parameter_sk", "parameter_code", "unit_default")


def location_members(clean: DataFrame) -> DataFrame:
    """Distinct (src, name, latitude, longitude) of rows with a station name; NULLs group together."""
    return (clean.where(F.col("location_name").isNotNull())
            .groupBy(*LOCATION_KEY).agg(F.count(F.lit(1)).alias("_rows")).drop("_rows"))


def new_locations(clean: DataFrame, existing: DataFrame) -> DataFrame:
    """New location members; a member with NULL coordinates matches a stored one with NULLs."""
    fresh = insert_if_absent(location_members(clean), existing, LOCATION_KEY, null_safe=True)
    keyed = assign_ids(fresh, "location_sk", list(LOCATION_KEY), max_key(existing, "location_sk"))
    return keyed.select("location_sk", *LOCATION_KEY)


def calendar(spark, first: dt.date | None, last: dt.date | None) -> DataFrame:
    """One row per day from ``first`` to ``last`` inclusive; empty when either is NULL or reversed.

    ``dow`` is the ISO day of week (Monday 1) and ``iso_week`` the ISO week;
    ``year`` stays the calendar year even when the ISO week belongs to the
    neighbouring year.
    """
    if first is None or last is None or first > last:
        days = spark.range(0).select(F.lit(None).cast("date").alias("date_id"))
    else:
        days = spark.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias("date_id"))
    return days.select(
        "date_id",
        F.year("date_id").alias("year"), F.quarter("date_id").alias("quarter"),
        F.month("date_id").alias("month"), F.dayofmonth("date_id").alias("day"),
        (F.weekday("date_id") + 1).alias("dow"), F.weekofyear("date_id").alias("iso_week"))


def new_dates(spark, first, last, existing: DataFrame) -> DataFrame:
    """Calendar rows between the bounds that the stored calendar lacks."""
    return insert_if_absent(calendar(spark, first, last), existing, ["date_id"])

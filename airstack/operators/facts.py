"""Measurement facts: clean rows with surrogate keys instead of natural keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airstack.functions.dates import day_of, month_id_of
from airstack.operators.dims import LOCATION_KEY, insert_if_absent, null_safe_match

FACT_KEY = ("date_id", "location_sk", "parameter_sk", "measured_at_utc", "fact_dedup_key")
FACT_COLUMNS = ("fact_dedup_key", "date_id", "location_sk", "parameter_sk", "measured_at_utc", "value_num",
                "load_id", "month_id")


def lookup_location(clean: DataFrame, dim_location: DataFrame) -> DataFrame:
    """Clean rows with a station name, joined to their location member.

    Source and name match exactly, coordinates null-safely.
    """
    dim = dim_location.select("location_sk", *[F.col(c).alias(f"_d_{c}") for c in LOCATION_KEY])
    located = clean.where(F.col("location_name").isNotNull())
    cond = None
    for c in LOCATION_KEY:
        term = located[c].eqNullSafe(dim[f"_d_{c}"])
        cond = term if cond is None else cond & term
    return located.join(dim, cond, "inner").drop(*[f"_d_{c}" for c in LOCATION_KEY])


def lookup_parameter(clean: DataFrame, dim_parameter: DataFrame) -> DataFrame:
    """Clean rows joined to their parameter member by code alone; the row's unit is ignored."""
    dim = dim_parameter.select("parameter_sk", "parameter_code", "unit_default")
    return clean.join(dim, "parameter_code", "inner")


def fact_rows(clean: DataFrame, dim_location: DataFrame, dim_parameter: DataFrame) -> DataFrame:
    """Fact rows of located clean rows: keys swapped, day and month derived."""
    keyed = lookup_parameter(lookup_location(clean, dim_location), dim_parameter)
    day = day_of(F.col("measured_at_utc"))
    return keyed.select(F.col("dedup_key").alias("fact_dedup_key"), day.alias("date_id"), "location_sk",
                        "parameter_sk", "measured_at_utc", "value_num", "load_id",
                        month_id_of(day).alias("month_id"))


def new_facts(clean: DataFrame, dim_location: DataFrame, dim_parameter: DataFrame,
              existing_facts: DataFrame) -> DataFrame:
    """Fact rows of clean rows that have no stored fact yet.

    A dedup key stands for one clean row, so stored readings drop out by month
    and key before any member is looked up.  ``existing_facts`` should already
    be limited to the months of the batch.
    """
    stored = existing_facts.select("month_id", F.col("fact_dedup_key").alias("dedup_key"))
    return fact_rows(insert_if_absent(clean, stored, ["month_id", "dedup_key"]), dim_location, dim_parameter)


__all__ = ["FACT_KEY", "FACT_COLUMNS", "lookup_location", "lookup_parameter", "fact_rows", "new_facts",
           "null_safe_match"]

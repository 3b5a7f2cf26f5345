"""From raw payloads to typed, validated, deduplicated clean rows.

Steps, in order: parse the nine payload keys (one JSON parse per row), drop
rows without ``date_utc`` or ``parameter`` silently, cast the texts, give each
invalid row one reason, hash the reading's text into its dedup key, and keep
one row per key: the earliest landed copy, ties broken by raw id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airstack.functions.casts import to_double, to_instant
from airstack.functions.dates import day_of, month_id_of
from airstack.functions.payload import extract_fields, with_dedup_key

# Rejection reasons, in the order the checks apply.
REJECT_REASONS = ("bad_date_utc", "bad_lat", "bad_lon", "bad_value", "missing_unit")

CLEAN_COLUMNS = ("dedup_key", "src", "external_id", "measured_at_utc", "location_name", "latitude", "longitude",
                 "parameter_code", "unit", "value_num", "load_id", "raw_id", "loaded_at", "month_id")

# Order of copies of one reading: earliest landed wins, then smallest raw id.
COPY_ORDER = ("loaded_at", "raw_id")


def filter_required(fields: DataFrame) -> DataFrame:
    """Keep rows with a non-null ``date_utc`` and ``parameter`` text; empty strings pass."""
    return fields.where(F.col("date_utc").isNotNull() & F.col("parameter").isNotNull())


def cast_measurements(fields: DataFrame) -> DataFrame:
    """Add ``measured_at_utc``, ``latitude``, ``longitude`` and ``value_num`` (NULL when unparseable)."""
    return (fields.withColumn("measured_at_utc", to_instant(F.col("date_utc")))
            .withColumn("latitude", to_double(F.col("lat")))
            .withColumn("longitude", to_double(F.col("lon")))
            .withColumn("value_num", to_double(F.col("value"))))


def _bad_number(text: str, value: str) -> Column:
    return F.col(text).isNotNull() & (F.col(text) != "") & F.col(value).isNull()


def reject_reason() -> Column:
    """The first failing check of a cast row, or NULL for a valid row."""
    return (F.when(F.col("measured_at_utc").isNull(), F.lit("bad_date_utc"))
            .when(_bad_number("lat", "latitude"), F.lit("bad_lat"))
            .when(_bad_number("lon", "longitude"), F.lit("bad_lon"))
            .when(_bad_number("value", "value_num"), F.lit("bad_value"))
            .when(F.col("unit").isNull(), F.lit("missing_unit")))


def typed_rows(raw: DataFrame, drop_incomplete: bool = True) -> DataFrame:
    """Raw rows with their texts, casts, dedup key, month and rejection reason.

    Rows missing ``date_utc`` or ``parameter`` (non-object payloads included)
    are dropped here; with ``drop_incomplete=False`` they are kept with
    ``kept`` false instead, so a caller that caches the parsed rows can filter
    after the cache and each payload is parsed exactly once.
    """
    fields = extract_fields(raw.select("raw_id", "load_id", "src", "payload", "loaded_at"))
    kept = F.col("date_utc").isNotNull() & F.col("parameter").isNotNull()
    if drop_incomplete:
        fields = filter_required(fields)
    typed = with_dedup_key(cast_measurements(fields)).withColumn("kept", kept)
    return (typed.withColumn("reason", F.when(F.col("kept"), reject_reason()))
            .withColumn("month_id", month_id_of(day_of(F.col("measured_at_utc")))))


def dedup_first(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per key: the first by ``order``.

    ``row_number() == 1`` lets Spark insert a partial per-key limit before the
    shuffle, so repeated copies are dropped map-side.
    """
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).asc_nulls_last() for c in order])
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def to_clean_columns(valid: DataFrame) -> DataFrame:
    """Project valid typed rows to the clean table's columns."""
    return valid.select("dedup_key", "src", "external_id", "measured_at_utc",
                        F.col("location").alias("location_name"), "latitude", "longitude",
                        F.col("parameter").alias("parameter_code"), "unit", "value_num", "load_id", "raw_id",
                        "loaded_at", "month_id")


def clean_batch(typed: DataFrame, order: tuple[str, ...] = COPY_ORDER) -> DataFrame:
    """Valid rows of a batch, one per dedup key, in the clean table's columns."""
    valid = typed.where(F.col("kept") & F.col("reason").isNull())
    return to_clean_columns(dedup_first(valid, ["dedup_key"], list(order)))


def rejected_rows(typed: DataFrame) -> DataFrame:
    """Invalid rows, each with its reason (every copy, before deduplication)."""
    return typed.where(F.col("reason").isNotNull()).select("raw_id", "load_id", "reason")

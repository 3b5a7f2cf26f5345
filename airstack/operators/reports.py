"""Operational reports over landed rows, clean rows, dimensions and facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airstack.functions.payload import extract_fields, with_dedup_key
from airstack.operators.normalize import typed_rows
from airstack.operators.registry import current_status, gate_ok_loads

# A landed payload is a JSON object when its first non-blank character is a brace.
_OBJECT = r"^\s*\{"
# JSON types by Spark's names for them; all others are numbers.
JSON_TYPES = {"OBJECT": "object", "ARRAY": "array", "STRING": "string", "BOOLEAN": "boolean", "VOID": "null"}


def keyed_raw(raw: DataFrame) -> DataFrame:
    """Every raw row with its payload texts and dedup key (no row filtered)."""
    return with_dedup_key(extract_fields(raw.select("raw_id", "load_id", "src", "payload", "loaded_at")))


def dedup_within_batch(raw: DataFrame) -> DataFrame:
    """One row per dedup key: the earliest landed copy and the number of copies.

    A partial ``min_by`` per key runs before the shuffle.
    """
    first = F.min_by(F.struct("raw_id", "load_id"), F.struct("loaded_at", "raw_id"))
    return (keyed_raw(raw).groupBy("dedup_key")
            .agg(first.alias("f"), F.count(F.lit(1)).alias("copies"))
            .select("dedup_key", "f.raw_id", "f.load_id", "copies"))


def duplicate_payloads(raw: DataFrame) -> DataFrame:
    """Readings delivered more than once among object payloads.

    Rows are first reduced per (dedup key, load, spelling), a partial
    aggregate, so the distinct counts of loads and spellings run on those few
    groups rather than on every row.  A spelling is the payload's MD5, a
    16-byte stand-in for comparing whole texts byte for byte.
    """
    objects = keyed_raw(raw.where(F.col("payload").rlike(_OBJECT)))
    groups = (objects.groupBy("dedup_key", "load_id", F.md5("payload").alias("spelling"))
              .agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("loaded_at", "raw_id")).alias("first")))
    return (groups.groupBy("dedup_key")
            .agg(F.sum("n").alias("copies"), F.countDistinct("load_id").alias("loads"),
                 F.countDistinct("spelling").alias("spellings"), F.min("first").alias("first"))
            .where(F.col("copies") >= 2)
            .select("dedup_key", F.col("copies").cast("long"), F.col("loads").cast("long"),
                    F.col("spellings").cast("long"), F.col("first.raw_id").alias("first_raw_id")))


def load_quality(raw: DataFrame, registry: DataFrame) -> DataFrame:
    """Per landed load: raw, dropped, rejected, clean and duplicate rows.

    ``rejected`` applies the validation rules to every load, whatever its
    status; ``clean_rows`` counts the survivors of normalizing all ok loads,
    so it is 0 for other loads and ``duplicates`` is NULL for them.

    Each payload is parsed once: rows are first reduced per (dedup key,
    load) to counts and the load's earliest valid copy, a window over each
    key's few groups marks the surviving copy, and the groups are summed per
    load (a partial aggregate, so a load holding a large share of rows adds
    one row per task).
    """
    status = current_status(registry)
    ok = status.where(F.col("status") == "ok").select("load_id", F.lit(True).alias("_ok"))
    parsed = typed_rows(raw, drop_incomplete=False).join(ok, "load_id", "left")
    valid_ok = F.col("kept") & F.col("reason").isNull() & F.col("_ok").isNotNull()
    per_key = parsed.groupBy("dedup_key", "load_id").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count(F.when(~F.col("kept"), 1)).alias("dropped"),
        F.count(F.when(F.col("reason").isNotNull(), 1)).alias("rejected"),
        F.min(F.when(valid_ok, F.struct("loaded_at", "raw_id"))).alias("first_valid"))
    best = F.min("first_valid").over(Window.partitionBy("dedup_key"))
    survivor = F.col("first_valid").isNotNull() & (F.col("first_valid") == best)
    per_load = (per_key.withColumn("_survivor", survivor).groupBy("load_id")
                .agg(F.sum("raw_rows").alias("raw_rows"), F.sum("dropped").alias("dropped"),
                     F.sum("rejected").alias("rejected"), F.count(F.when(F.col("_survivor"), 1)).alias("clean_rows")))
    out = per_load.join(status, "load_id", "left")
    dups = F.when(F.col("status") == "ok",
                  F.col("raw_rows") - F.col("dropped") - F.col("rejected") - F.col("clean_rows"))
    return out.select("load_id", "status", F.col("raw_rows").cast("long"), F.col("dropped").cast("long"),
                      F.col("rejected").cast("long"), F.col("clean_rows").cast("long"),
                      dups.cast("long").alias("duplicates"))


def moved_stations(dim_location: DataFrame) -> DataFrame:
    """(src, name) pairs with two or more location members (distinct coordinates)."""
    return (dim_location.groupBy("src", "location_name").agg(F.count(F.lit(1)).alias("positions"))
            .where(F.col("positions") >= 2).select("src", "location_name", F.col("positions").cast("long")))


def parameter_unit_conflicts(clean: DataFrame, dim_parameter: DataFrame) -> DataFrame:
    """Codes whose clean rows carry two or more unit texts, with rows off the default unit.

    The per-code unit set is bounded by the distinct unit spellings of a code.
    """
    dim = dim_parameter.select("parameter_code", "unit_default")
    joined = clean.select("parameter_code", "unit").join(dim, "parameter_code", "left")
    off = ~F.col("unit").eqNullSafe(F.col("unit_default"))
    return (joined.groupBy("parameter_code")
            .agg(F.array_sort(F.collect_set("unit")).alias("units"), F.first("unit_default").alias("unit_default"),
                 F.count(F.when(off, 1)).alias("other_rows"))
            .where(F.size("units") >= 2)
            .select("parameter_code", "units", "unit_default", F.col("other_rows").cast("long")))


def unplaced_readings(clean: DataFrame) -> DataFrame:
    """Clean rows without a station name per source and code (an empty name is a name)."""
    return (clean.where(F.col("location_name").isNull()).groupBy("src", "parameter_code")
            .agg(F.count(F.lit(1)).cast("long").alias("rows")))


def facts_per_load(facts: DataFrame) -> DataFrame:
    """Per load: facts contributed, first and last reading time, distinct months."""
    return facts.groupBy("load_id").agg(
        F.count(F.lit(1)).cast("long").alias("facts"), F.min("measured_at_utc").alias("first_measured"),
        F.max("measured_at_utc").alias("last_measured"), F.countDistinct("month_id").cast("long").alias("months"))


def late_measurements(clean: DataFrame, days: int) -> DataFrame:
    """Per load: readings measured more than ``days`` days before they were landed."""
    delay = F.unix_micros("loaded_at") - F.unix_micros("measured_at_utc")
    return (clean.where(delay > F.lit(int(days) * 86_400_000_000))
            .groupBy("load_id").agg(F.count(F.lit(1)).cast("long").alias("late_rows"),
                                    F.min("measured_at_utc").alias("oldest")))


def months_per_load(clean: DataFrame) -> DataFrame:
    """Clean rows per load and month."""
    return clean.groupBy("load_id", "month_id").agg(F.count(F.lit(1)).cast("long").alias("rows"))


def station_month_coverage(facts: DataFrame, dim_location: DataFrame, dim_parameter: DataFrame) -> DataFrame:
    """Per station name, parameter code and month: days with at least one reading out of the month's days.

    Facts are first reduced to distinct (day, location member, parameter
    member) before the names are joined, so the join sees one row per series
    and day however many readings a busy station sends.
    """
    days = facts.select("month_id", "date_id", "location_sk", "parameter_sk").distinct()
    loc = dim_location.select("location_sk", "location_name")
    par = dim_parameter.select("parameter_sk", "parameter_code")
    named = days.join(loc, "location_sk").join(par, "parameter_sk")
    per_month = (named.groupBy("location_name", "parameter_code", "month_id")
                 .agg(F.countDistinct("date_id").cast("long").alias("days_with_data")))
    month_days = F.dayofmonth(F.last_day(F.to_date(F.concat(F.col("month_id").cast("string"), F.lit("01")),
                                                   "yyyyMMdd")))
    return per_month.select("location_name", "parameter_code", "month_id", "days_with_data",
                            month_days.cast("long").alias("days_in_month"),
                            (F.col("days_with_data") / month_days).alias("coverage"))


def suspect_values(clean: DataFrame) -> DataFrame:
    """Per source and parameter code: clean readings whose value is NaN, infinite or negative.

    Such values (for example a -999 placeholder for a missing reading) are
    kept as they are and enter the daily aggregate unfiltered, so they are
    reported for the feed's owners.  Groups without any such reading are left out.
    """
    v = F.col("value_num")
    is_nan = F.isnan(v)
    is_inf = ~is_nan & (F.abs(v) == F.lit(float("inf")))
    negative = ~is_nan & ~is_inf & (v < 0)
    return (clean.groupBy("src", "parameter_code")
            .agg(F.count(F.lit(1)).alias("rows"), F.count(F.when(is_nan, 1)).alias("nan_rows"),
                 F.count(F.when(is_inf, 1)).alias("infinite_rows"),
                 F.count(F.when(negative, 1)).alias("negative_rows"), F.min(F.when(negative, v)).alias("lowest"))
            .where((F.col("nan_rows") + F.col("infinite_rows") + F.col("negative_rows")) > 0)
            .select("src", "parameter_code", F.col("rows").cast("long"), F.col("nan_rows").cast("long"),
                    F.col("infinite_rows").cast("long"), F.col("negative_rows").cast("long"), "lowest"))


__all__ = ["keyed_raw", "dedup_within_batch", "duplicate_payloads", "load_quality", "moved_stations",
           "parameter_unit_conflicts", "unplaced_readings", "facts_per_load", "late_measurements",
           "months_per_load", "station_month_coverage", "suspect_values"]


def latest_readings(raw: DataFrame, registry: DataFrame) -> DataFrame:
    """Each reading of the ok loads once, with value, unit and origin of the copy landed last.

    Everything in the dedup key but the value names a reading, and its time
    counts as an instant.  ``versions`` counts its dedup keys: with more than one, the warehouse holds as many facts.
    """
    valid = typed_rows(gate_ok_loads(raw, registry)).where("reason is null and location is not null")
    last = F.max_by(F.struct("value_num", "unit", "raw_id", "load_id"), F.struct("loaded_at", "raw_id"))
    found = valid.groupBy("src", "external_id", "measured_at_utc", F.col("location").alias("location_name"), F.col("parameter").alias("parameter_code"))
    found = found.agg(last.alias("last"), F.count_distinct("dedup_key").alias("versions"))
    return found.select("src", "external_id", "measured_at_utc", "location_name", "parameter_code", "last.*", "versions")


def stale_aggregate_rows(stored: DataFrame, current: DataFrame) -> DataFrame:
    """Groups of the daily aggregate whose stored number of samples isn't that of the facts now.

    ``stored`` is the stored aggregate and ``current`` the one computed from the facts.
    """
    group = ["date_id", "location_name", "parameter_code"]
    count = lambda df, name: df.select(*group, F.col("samples").alias(name))
    both = count(stored, "stored_samples").join(count(current, "fact_samples"), group, "full").na.fill(0, ["stored_samples", "fact_samples"])
    return both.where("stored_samples != fact_samples")


def payload_key_profile(raw: DataFrame) -> DataFrame:
    """Per feed: each top-level key of the payloads with the JSON types of its values, how many rows have it, and when they landed.

    The last of equal keys in a payload counts.  A payload that isn't an object counts
    with a null field and its own type.  Keys are compared as decoded texts.
    """
    # Otherwise a payload with a repeated key can't be parsed.
    raw.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    parsed = raw.select("src", "loaded_at", F.try_parse_json("payload").alias("parsed"))
    keys = raw.sparkSession.sql("SELECT src, loaded_at, key AS field, schema_of_variant(value) AS type FROM {parsed}, LATERAL variant_explode(parsed)", parsed=parsed)
    others = parsed.select("src", "loaded_at", F.lit(None).cast("string").alias("field"), F.schema_of_variant("parsed").alias("type"))
    both = keys.unionByName(others.where("type NOT LIKE 'OBJECT%'")).withColumn("type", F.regexp_extract("type", "^[A-Z]+", 0))
    names = F.create_map(*(F.lit(text) for pair in JSON_TYPES.items() for text in pair))
    return both.groupBy("src", "field", F.coalesce(names[F.col("type")], F.lit("number")).alias("json_type")).agg(
        F.count(F.lit(1)).alias("rows"), F.min("loaded_at").alias("first_loaded_at"), F.max("loaded_at").alias("last_loaded_at"))


def facts_by_place(archive: DataFrame, facts: DataFrame, agg: DataFrame) -> DataFrame:
    """Per month with facts: how many are archived and how many aren't, and the samples that the stored aggregate counts."""
    parts = [df.groupBy("month_id").agg(*(F.sum(n if name == column else F.lit(0)).alias(name) for name in ("archived_rows", "live_rows", "samples")))
             for df, column, n in ((archive, "archived_rows", F.lit(1)), (facts, "live_rows", F.lit(1)), (agg, "samples", F.col("samples")))]
    total = parts[0].unionByName(parts[1]).unionByName(parts[2]).groupBy("month_id").agg(
        F.sum("archived_rows").alias("archived_rows"), F.sum("live_rows").alias("live_rows"), F.sum("samples").alias("samples"))
    return total.where("archived_rows + live_rows > 0")

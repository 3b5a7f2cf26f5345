"""Taking over a star schema in which stations without coordinates were stored anew by every run."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airstack.operators.dims import LOCATION_KEY, insert_if_absent
from airstack.plans.pipeline import logged_step, refresh_daily_agg, utc_now
from airstack.plans.warehouse import Warehouse
from airstack.session import shared_dir

STEP = "take_over"


@dataclass
class OldTables:
    """The tables of the old warehouse, with the columns that this one's tables have."""

    measurements_clean: DataFrame
    dim_parameter: DataFrame
    dim_location: DataFrame
    dim_date: DataFrame
    fact_measurement: DataFrame


def merged_members(locations: DataFrame) -> DataFrame:
    """One row for each natural key (nulls match nulls): its smallest location_sk, and how many ``members`` had it."""
    return locations.groupBy(*LOCATION_KEY).agg(F.min("location_sk").alias("location_sk"), F.count(F.lit(1)).alias("members"))


def take_over(wh: Warehouse, old: OldTables, pipeline: str = STEP, after_write: Callable[[str], None] | None = None) -> dict[str, int]:
    """Fill an empty warehouse from an old one; returns how many location members and fact copies were merged away.

    Of location members with the same source, name and coordinates the smallest key stays, and
    their facts point to it, one for each reading.  All other keys stay as they were.  The
    stored aggregate is computed anew, since the old one counts the copies.

    Every step adds only what isn't stored yet, so a takeover that was stopped is completed by the next
    call, and one more call adds nothing.  A warehouse whose keys mean other members is refused with a ValueError.
    """
    notify = after_write or (lambda name: None)
    with logged_step(wh, pipeline, STEP) as found:
        shared_dir(wh.spark)
        members = merged_members(old.dim_location).checkpoint()
        _check_keys(wh, members, "dim_location", "location_sk", LOCATION_KEY)
        _check_keys(wh, old.dim_parameter, "dim_parameter", "parameter_sk", ("parameter_code",))
        # Keys come first: a run after a stop then finds the old ones and gives no new ones.
        for name, rows, key in (("dim_parameter", old.dim_parameter, "parameter_sk"), ("dim_location", members, "location_sk"),
                                ("dim_date", old.dim_date, "date_id")):
            wh.append(insert_if_absent(rows, wh.read(name), [key]), name)
            notify(name)
        clean = old.measurements_clean.withColumn("inserted_at", F.coalesce("inserted_at", F.lit(utc_now()).cast("timestamp")))
        wh.append(insert_if_absent(clean, wh.read("measurements_clean"), ["month_id", "dedup_key"]), "measurements_clean")
        notify("measurements_clean")

        # Only members that were stored several times have copies, so only their facts are grouped.
        kept = members.where("members > 1").withColumnRenamed("location_sk", "kept_sk")
        same = [old.dim_location[c].eqNullSafe(kept[c]) for c in LOCATION_KEY]
        moved = old.dim_location.join(kept, same).select("location_sk", "kept_sk").checkpoint()
        facts = old.fact_measurement
        columns = [c for c in facts.columns if c not in ("location_sk", "month_id", "fact_dedup_key")]
        merged = (facts.join(moved, "location_sk").groupBy("month_id", "fact_dedup_key")
                  .agg(F.min(F.struct(F.col("kept_sk").alias("location_sk"), *columns)).alias("fact"), F.count(F.lit(1)).alias("copies"))
                  .select("month_id", "fact_dedup_key", "fact.*", "copies").checkpoint())
        single = facts.join(moved, "location_sk", "left_anti")
        wh.append(insert_if_absent(single.unionByName(merged.drop("copies")), wh.read("fact_measurement"), ["month_id", "fact_dedup_key"]), "fact_measurement")
        notify("fact_measurement")
        refresh_daily_agg(wh)
        notify("mv_daily_agg")
        gone = {"dim_location": moved.count() - kept.count(),
                "fact_measurement": int(merged.agg(F.sum(F.col("copies") - 1)).first()[0] or 0)}
        found["msg"] = f"{gone['dim_location']} location members and {gone['fact_measurement']} fact copies merged"
    return gone


def _check_keys(wh: Warehouse, members: DataFrame, table: str, key: str, natural: tuple[str, ...]) -> None:
    """Refuse a dimension in which one of these keys stands for another member, or one of these members has another key."""
    stored = wh.read(table).select(F.col(key).alias("stored_key"), *(F.col(c).alias(f"stored_{c}") for c in natural))
    same = F.lit(True)
    for c in natural:
        same = same & F.col(c).eqNullSafe(F.col(f"stored_{c}"))
    other_member = members.join(stored, (F.col(key) == F.col("stored_key")) & ~same, "left_semi")
    other_key = members.join(stored, same & (F.col(key) != F.col("stored_key")), "left_semi")
    if not other_member.isEmpty() or not other_key.isEmpty():
        raise ValueError(f"{table} of {wh.root} already has other keys")

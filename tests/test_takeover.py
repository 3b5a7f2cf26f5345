"""Taking over an older warehouse: which keys stay, what is merged, and what a stop leaves; made-up stations and readings."""

import datetime as dt

import pytest

from airstack import schemas
from airstack.plans.takeover import OldTables, take_over
from tests.test_recovery import stop_at, stored_equals_facts, wh

__all__ = ["wh"]

AT = dt.datetime(2024, 1, 5, 10, tzinfo=dt.timezone.utc)
#: Stations by key: "Quay" without coordinates was stored three times, "Mill" once with and once without a longitude.
STATIONS = [(4, "feed", "Quay", None, None), (9, "feed", "Quay", None, None), (7, "feed", "Quay", None, None),
            (5, "feed", "Mill", 1.0, 2.0), (6, "feed", "Mill", 1.0, None)]
KEPT = {4, 5, 6}


@pytest.fixture
def old(spark):
    """Each reading of a station stands under all its keys."""
    facts = [(name, AT.date(), sk, 3, AT, 1.5, "load", 202401) for name, keys in {"q1": (4, 7, 9), "q2": (9, 4, 7), "m1": (5,), "m2": (6,)}.items() for sk in keys]
    clean = [(key, "feed", key, AT, "any", None, None, "no2", "ppm", 1.5, "load", n, AT, AT, 202401) for n, key in enumerate(["q1", "q2", "m1", "m2"])]
    table = spark.createDataFrame
    return OldTables(table(clean, schemas.MEASUREMENTS_CLEAN), table([(3, "no2", "ppm")], schemas.DIM_PARAMETER), table(STATIONS, schemas.DIM_LOCATION),
                     table([(AT.date(), 2024, 1, 1, 5, 5, 1)], schemas.DIM_DATE), table(facts, schemas.FACT_MEASUREMENT))


def check(wh):
    assert {r["location_sk"] for r in wh.read("dim_location").collect()} == KEPT and wh.read("dim_location").count() == 3
    facts = sorted((r["fact_dedup_key"], r["location_sk"], r["parameter_sk"]) for r in wh.read("fact_measurement").collect())
    assert facts == [("m1", 5, 3), ("m2", 6, 3), ("q1", 4, 3), ("q2", 4, 3)]
    assert wh.read("measurements_clean").count() == 4 and wh.read("dim_date").count() == wh.read("dim_parameter").count() == 1
    assert stored_equals_facts(wh)


def test_merged_once(wh, old):
    for _ in range(2):
        assert take_over(wh, old) == {"dim_location": 2, "fact_measurement": 4}
        check(wh)


@pytest.mark.parametrize("stage", ["dim_location", "measurements_clean", "fact_measurement"])
def test_stopped_and_repeated(wh, old, stage):
    with pytest.raises(RuntimeError):
        take_over(wh, old, after_write=stop_at(stage))
    take_over(wh, old)
    check(wh)


def test_other_keys_are_refused(wh, old, spark):
    wh.append(spark.createDataFrame([(4, "feed", "Elsewhere", None, None)], schemas.DIM_LOCATION), "dim_location")
    with pytest.raises(ValueError):
        take_over(wh, old)
    assert wh.read("fact_measurement").isEmpty()

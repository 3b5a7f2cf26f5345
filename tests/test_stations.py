"""Close stations and stuck sensors against plain-Python versions of the same rules, on made-up rows."""

import datetime as dt
import math
import random
from itertools import combinations

import pytest

from airstack.operators.stations import EARTH_METRES, nearby_locations, stuck_sensors


def haversine(a, b):
    (lat_a, lon_a), (lat_b, lon_b) = (map(math.radians, p) for p in (a, b))
    part = math.sin((lat_b - lat_a) / 2) ** 2 + math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    return 2 * EARTH_METRES * math.asin(min(1.0, math.sqrt(part)))


@pytest.mark.parametrize("metres", [0, 2000, 300_000, 30_000_000])
def test_pairs_equal_all_pairs_compared(spark, metres):
    """Clusters at the poles, on both sides of the 180th meridian and elsewhere, and coordinates that don't count."""
    rng, centres = random.Random(5), [(90, 0), (-90, 40), (0, 180), (0, -180), (52.5, 13.4), (-33, 151), (0, 0)]
    places = [(max(-90.0, min(90.0, lat + rng.uniform(-0.03, 0.03))), max(-180.0, min(180.0, lon + rng.uniform(-0.03, 0.03))))
              for lat, lon in centres for _ in range(12)]
    places += [(52.5, 13.4)] * 3 + [(90.0, 10.0), (90.0, -120.0)]
    rows = [(i, "feed", f"place {i:03}", *place) for i, place in enumerate(places)]
    odd = [(900 + i, "feed", f"odd {i}", *place) for i, place in enumerate([(None, 1.0), (1.0, None), (math.nan, 0.0), (91.0, 0.0), (0.0, 181.0), (math.inf, 0.0)])]
    table = spark.createDataFrame(rows + odd, "location_sk long, src string, location_name string, latitude double, longitude double")
    found = {(r["location_name_a"], r["location_name_b"]): r["distance_m"] for r in nearby_locations(table, metres).collect()}
    expected = {(a[2], b[2]): haversine(a[3:], b[3:]) for a, b in combinations(rows, 2)}
    # At distance 0 the two poles' own longitudes may differ by a rounding.
    assert {pair for pair, d in expected.items() if d <= metres - 0.001 or pair == ("place 084", "place 085")} <= found.keys()
    assert all(expected[pair] <= metres + 0.001 and abs(expected[pair] - d) < 0.2 for pair, d in found.items())
    assert found["place 084", "place 085"] == 0


def stretches(times, least):
    """Successive times with one equal value, from a list of (time, set of values)."""
    out, current = [], []
    for at, values in [*sorted(times.items()), (None, set())]:
        value = next(iter(values)) if len(values) == 1 else None
        if current and value is not None and value == current[-1][1]:
            current.append((at, value))
            continue
        if len(current) >= least:
            out.append((current[0][0], current[-1][0], current[0][1], len(current)))
        current = [] if value is None else [(at, value)]
    return out


def test_stretches_equal_a_walk_over_each_series(spark):
    """Few values over several days, so that stretches end and go on at midnight, last for days, or return after others."""
    rng, rows, expected = random.Random(3), [], []
    for place in range(12):
        times, value = {}, 1.0
        for hour in sorted(rng.sample(range(24 * 8), rng.choice([5, 40, 150]))):
            value = value if rng.random() < 0.85 else rng.choice([0.0, -0.0, 1.0, 2.0])
            at = dt.datetime(2024, 2, 26) + dt.timedelta(hours=hour)
            values = [value, value] if rng.random() < 0.9 else [value, 7.0]
            times[at] = set(values)
            rows += [(at, at.date(), v, 2 * place + i, 1) for i, v in enumerate(values)]
            rows += [(at + dt.timedelta(minutes=30), at.date(), rng.choice([None, math.nan]), 2 * place, 1)]
        expected += [(f"place {place}", *found) for found in stretches(times, 3)]
    facts = spark.createDataFrame(rows, "measured_at_utc timestamp_ntz, date_id date, value_num double, location_sk long, parameter_sk int")
    # Each station has two members, with different coordinates.
    members = spark.createDataFrame([(i, "feed", f"place {i // 2}") for i in range(24)], "location_sk long, src string, location_name string")
    codes = spark.createDataFrame([(1, "no2")], "parameter_sk int, parameter_code string")
    columns = ["location_name", "started_at", "ended_at", "value_num", "times"]
    found = stuck_sensors(facts, members, codes, 3).select(columns).collect()
    assert sorted(map(tuple, found)) == sorted(expected) and len(expected) > 20
    assert stuck_sensors(facts.limit(0), members, codes, 3).isEmpty()

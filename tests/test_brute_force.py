"""Payload texts, dedup keys and casts checked against a plain-Python version of the same rules."""

import datetime as dt
import hashlib
import json
import math
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from airstack import schemas
from airstack.operators.normalize import cast_measurements
from airstack.operators.reports import keyed_raw

KEYS = ("id", "uuid", "date_utc", "location", "lat", "lon", "parameter", "unit", "value")


def _text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"))


def python_fields(payload: str) -> dict | None:
    """The nine texts by Python's json module: numbers kept as written, last repeated key wins."""
    obj = json.loads(payload, parse_float=str, parse_int=str, object_pairs_hook=dict)
    if not isinstance(obj, dict):
        return {k: None for k in KEYS}
    if any(isinstance(obj.get(k), (dict, list)) for k in KEYS):
        return None
    return {k: _text(obj.get(k)) for k in KEYS}


def python_key(src, f) -> str:
    ext = f["id"] if f["id"] is not None else f["uuid"]
    parts = [src, ext, f["date_utc"], f["location"], f["parameter"], f["value"]]
    return hashlib.md5("|".join("" if p is None else p for p in parts).encode("utf-8")).hexdigest()


_TIME = re.compile(r"(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d{1,6}))?)?(Z|[+-]\d{2}:\d{2})?")


def python_instant(text):
    m = _TIME.fullmatch(text) if text is not None else None
    if not m:
        return None
    y, mo, d, h, mi, s, frac, zone = m.groups()
    if int(h) > 23 or int(mi) > 59 or (s is not None and int(s) > 59):
        return None
    try:
        local = dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(s or 0), int((frac or "0").ljust(6, "0")))
    except ValueError:
        return None
    if zone and zone != "Z":
        sign = 1 if zone[0] == "+" else -1
        hours, minutes = int(zone[1:3]), int(zone[4:6])
        if hours > 18 or minutes > 59:
            return None
        local -= sign * dt.timedelta(hours=hours, minutes=minutes)
    return local


_NUMBER = re.compile(r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?")


def python_double(text):
    if text is None or text == "":
        return None
    core = text.strip(" \t\n\r\f\v")
    word = core.lstrip("+-").lower()
    if word in ("nan", "infinity") and len(core) - len(word) <= 1:
        if word == "nan":
            return float("nan")
        return float("-inf") if core.startswith("-") else float("inf")
    if not _NUMBER.fullmatch(core):
        return None
    value = float(core)
    return None if math.isinf(value) else value


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or a == b
    return a == b


def _check(spark, rows):
    raw = spark.createDataFrame(rows, schemas.MEASUREMENTS_RAW)
    got = {r.raw_id: r for r in cast_measurements(keyed_raw(raw)).collect()}
    checked = 0
    for raw_id, _, src, payload, _ in rows:
        expected = python_fields(payload)
        if expected is None:
            continue
        r = got[raw_id]
        ext = expected["id"] if expected["id"] is not None else expected["uuid"]
        assert r.external_id == ext, payload
        for k in KEYS[2:]:
            assert getattr(r, k) == expected[k], (k, payload)
        assert r.dedup_key == python_key(src, expected), payload
        want_ts = python_instant(expected["date_utc"])
        got_ts = r.measured_at_utc.replace(tzinfo=None) if r.measured_at_utc else None
        assert got_ts == want_ts, (expected["date_utc"], got_ts, want_ts)
        for text_key, col in (("lat", "latitude"), ("lon", "longitude"), ("value", "value_num")):
            assert _same(getattr(r, col), python_double(expected[text_key])), (expected[text_key], getattr(r, col))
        checked += 1
    return checked


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_every_raw_row_matches_python(spark, data_dir, scale):
    table = pq.read_table(f"{data_dir}/{scale}/measurements_raw.parquet").to_pylist()
    rows = [(r["raw_id"], r["load_id"], r["src"], r["payload"], r["loaded_at"]) for r in table]
    assert _check(spark, rows) > 0.9 * len(rows)


_T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
numbers = st.one_of(
    st.integers(-10**12, 10**12).map(str),
    st.decimals(allow_nan=False, allow_infinity=False, places=3).map(lambda d: format(d, "f")),
    st.sampled_from(["12.50", "-0", "1e5", "1.5E-3", "1e400", "0.000", "-999"]),
)
texts = st.one_of(
    st.text(max_size=12),
    st.sampled_from(["", " ", "NaN", "-infinity", "+Infinity", "1,5", "1d", " 7 ", "abc", "2024-02-30T00:00:00Z",
                     "2024-01-31T22:00:00Z", "2024-02-01T01:30:00+02:00", "2024-01-31 22:00", "2024-01-31T22:00Z",
                     "2024-01-31T23:59:59.123456-05:30", "2024-01-31T24:00:00Z", "2024", "22:00:00",
                     "2024-02-29T12:00:00.1234567Z"]),
)
scalar = st.one_of(st.none(), st.booleans(), numbers.map(lambda n: ("num", n)), texts)


def _render(value) -> str:
    if isinstance(value, tuple):
        return value[1]
    return json.dumps(value, ensure_ascii=False)


@st.composite
def payloads(draw):
    keys = draw(st.lists(st.sampled_from(KEYS + ("note",)), max_size=12))
    space = draw(st.sampled_from(["", " "]))
    pairs = [f'"{k}"{space}:{space}{_render(draw(scalar))}' for k in keys]
    return "{" + ",".join(pairs) + "}"


@settings(max_examples=8, deadline=None)
@given(st.lists(payloads(), min_size=1, max_size=40))
def test_generated_payloads_match_python(spark, batch):
    # Made-up payloads covering number spellings, repeated keys, odd times and odd numbers.
    rows = [(i + 1, "load", "src", p, _T0) for i, p in enumerate(batch)]
    _check(spark, rows)

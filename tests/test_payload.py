"""Payload parsing, dedup keys, casts and validation on hand-written rows."""

import datetime as dt
import json
import math

import pytest
from pyspark.sql import functions as F

from airstack.functions.json_check import is_json_value
from airstack.operators.dims import calendar
from airstack.operators.normalize import typed_rows
from airstack.operators.reports import keyed_raw
from golden import EXPECTED_KEYS, PAYLOADS, raw_frame


def test_golden_dedup_keys(spark):
    keys = {r.raw_id: r.dedup_key for r in keyed_raw(raw_frame(spark)).collect()}
    for raw_id, expected in EXPECTED_KEYS.items():
        assert keys[raw_id] == expected
    assert keys[3] == keys[1] and keys[4] == keys[1] and keys[12] == keys[2]


def test_numbers_keep_their_text(spark):
    # Made-up payloads: number spellings, a repeated key, non-object values and escaped names.
    rows = [(1, 1, '{"id":1,"value":12.50,"lat":-999,"lon":1e2,"date_utc":"x","parameter":"p","unit":"u"}'),
            (2, 1, '{ "value" : 12.5 , "id" : "1" }'),
            (3, 1, '{"value":"a","value":"b","flag":true}'),
            (4, 1, '7'), (5, 1, '[1]'), (6, 1, 'null'), (7, 1, '"text"'),
            (8, 1, '{"location":"\\u0141\\u0119g","value":true}')]
    out = {r.raw_id: r for r in keyed_raw(raw_frame(spark, rows)).collect()}
    assert (out[1].value, out[1].lat, out[1].lon, out[1].external_id) == ("12.50", "-999", "1e2", "1")
    assert (out[2].value, out[2].external_id) == ("12.5", "1")
    assert out[3].value == "b"
    for i in (4, 5, 6, 7):
        assert out[i].value is None and out[i].date_utc is None
    assert out[8].location == "Łęg" and out[8].value == "true"


def _typed(spark, payloads):
    rows = [(i + 1, 1, p) for i, p in enumerate(payloads)]
    return {r.raw_id: r for r in typed_rows(raw_frame(spark, rows)).collect()}


# A made-up reading; each rejection case changes one of its fields.
BASE = {"id": "m1", "date_utc": "2024-01-31T22:00:00Z", "location": "North", "lat": "50.45", "lon": "30.52",
        "parameter": "pm25", "unit": "u", "value": "10"}


def _payload(**changes):
    import json
    body = dict(BASE)
    for k, v in changes.items():
        if v is ...:
            body.pop(k)
        else:
            body[k] = v
    return json.dumps(body)


@pytest.mark.parametrize("change,reason", [
    ({"unit": ...}, "missing_unit"), ({"date_utc": ""}, "bad_date_utc"), ({"date_utc": "2024-02-30T00:00:00Z"}, "bad_date_utc"),
    ({"date_utc": "2024"}, "bad_date_utc"), ({"date_utc": "22:00:00"}, "bad_date_utc"),
    ({"date_utc": "2024-01-31T24:00:00Z"}, "bad_date_utc"), ({"value": "abc"}, "bad_value"), ({"value": " "}, "bad_value"),
    ({"value": "1d"}, "bad_value"), ({"value": "1e400"}, "bad_value"), ({"lat": "1,5"}, "bad_lat"),
    ({"lon": "x"}, "bad_lon"),
])
def test_rejections(spark, change, reason):
    row = _typed(spark, [_payload(**change)])[1]
    assert row.reason == reason


def test_missing_parameter_is_dropped_not_rejected(spark):
    assert _typed(spark, [_payload(unit=..., parameter=...), "7"]) == {}


def test_accepted_casts(spark):
    rows = _typed(spark, [_payload(date_utc="2024-02-01T01:30:00+02:00", value=" NaN "),
                          _payload(date_utc="2024-01-31 22:00", value="-Infinity", lat=""),
                          _payload(date_utc="2024-01-31T22:00:00.123456Z", value="-nan", lon="+1.5e1")])
    assert rows[1].measured_at_utc.replace(tzinfo=None) == dt.datetime(2024, 1, 31, 23, 30)
    assert math.isnan(rows[1].value_num) and rows[1].reason is None
    assert rows[2].measured_at_utc.replace(tzinfo=None) == dt.datetime(2024, 1, 31, 22, 0)
    assert rows[2].value_num == float("-inf") and rows[2].latitude is None and rows[2].reason is None
    assert rows[3].measured_at_utc.microsecond == 123456 and math.isnan(rows[3].value_num)
    assert rows[3].longitude == 15.0


def test_calendar_edges(spark):
    days = {r.date_id: r for r in calendar(spark, dt.date(2020, 12, 30), dt.date(2025, 1, 2)).collect()}
    d = days[dt.date(2021, 1, 3)]
    assert (d.year, d.quarter, d.dow, d.iso_week) == (2021, 1, 7, 53)
    d = days[dt.date(2024, 2, 29)]
    assert (d.year, d.quarter, d.dow, d.iso_week) == (2024, 1, 4, 9)
    d = days[dt.date(2024, 12, 30)]
    assert (d.year, d.quarter, d.dow, d.iso_week) == (2024, 4, 1, 1)
    assert calendar(spark, dt.date(2024, 2, 2), dt.date(2024, 2, 1)).count() == 0


def is_json_to_python(text):
    def refuse(name):
        raise ValueError(name)

    try:
        json.loads(text, parse_constant=refuse)
    except ValueError:
        return False
    return True


def test_json_check_agrees_with_a_strict_parser(spark):
    """Made-up and deliberately broken texts, each also with something after or before it."""
    values = ["7", "-0", "01", "1.", "1e400", "9" * 4000, "null", "true", "True", "NaN", "-Infinity", '"s"', "'s'", '"\\u00b5"', '"\\x"', '"a\tb"', '"open',
              "[]", "[1,]", "{}", '{"a":1}', '{"a":1,"a":2}', "{a:1}", '{"a":', '{"a":{"b":[1,{"c":null}]}}', "[" * 200 + "]" * 200,
              "", " ", "\ufeff7", "<html></html>", "// 7", '{"a":NaN}', "µ", '"µ"']
    odd = ["", " ", ",", "]", "}", "],[2", '},{"v":2', ',"w":2', " junk", "]}", "}]", "\n7", "#", "\0"]
    texts = sorted({v + o for v in values for o in odd} | {o + v for v in values for o in odd})
    rows = spark.createDataFrame([(t,) for t in [*texts, None]], "t string").select("t", is_json_value(F.col("t")).alias("ok")).collect()
    assert [r["t"] for r in rows if r["ok"] != (r["t"] is not None and is_json_to_python(r["t"]))] == []


def test_golden_payload_count():
    assert len(PAYLOADS) == 16

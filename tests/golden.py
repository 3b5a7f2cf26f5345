"""The golden scenario: sixteen hand-written payloads in four loads (made up for the tests)."""

import datetime as dt

from airstack import schemas

LOADED_AT = dt.datetime(2024, 2, 5, 12, 0, tzinfo=dt.timezone.utc)


def load_id(n: int) -> str:
    return f"00000000-0000-0000-0000-{n:012d}"


U = "µg/m³"
PAYLOADS = [
    (1, 1, '{"id":"m1","date_utc":"2024-01-31T22:00:00Z","location":"North","lat":50.45,"lon":30.52,"parameter":"pm25","unit":"%s","value":10}' % U),
    (2, 1, '{"id":"m2","date_utc":"2024-01-31T23:00:00Z","location":"North","lat":50.45,"lon":30.52,"parameter":"pm25","unit":"%s","value":20}' % U),
    (3, 1, '{"id":"m1","date_utc":"2024-01-31T22:00:00Z","location":"North","lat":50.45,"lon":30.52,"parameter":"pm25","unit":"%s","value":10}' % U),
    (4, 1, '{"id":"m1","date_utc":"2024-01-31T22:00:00Z","location":"North","lat":1,"lon":1,"parameter":"pm25","unit":"ppm","value":"10"}'),
    (5, 1, '{"uuid":"u5","date_utc":"2024-02-01T01:30:00+02:00","location":"North","lat":50.45,"lon":30.52,"parameter":"pm25","unit":"%s","value":"30"}' % U),
    (6, 1, '{"id":"m6","date_utc":"2024-01-31T21:00:00Z","location":"North","lat":50.45,"lon":30.52,"parameter":"pm25","unit":"%s","value":""}' % U),
    (7, 1, '{"id":"m7","location":"North","lat":50.45,"lon":30.52,"parameter":"pm25","unit":"%s","value":1}' % U),
    (8, 1, '{"id":"m8","date_utc":"2024-01-31T20:00:00Z","location":"North","lat":50.45,"lon":30.52,"parameter":null,"unit":"%s","value":1}' % U),
    (9, 1, '{"id":"m9","date_utc":"2024-01-30T12:00:00Z","parameter":"o3","unit":"ppm","value":0.03}'),
    (10, 1, '{"id":"m10","date_utc":"2024-02-02T10:00:00Z","location":"South","lat":"","parameter":"no2","unit":"%s","value":12.5}' % U),
    (11, 1, '{"id":"m10","date_utc":"2024-02-02T10:00:00Z","location":"South","lat":"","parameter":"no2","unit":"%s","value":12.50}' % U),
    (12, 2, '{"id":"m2","date_utc":"2024-01-31T23:00:00Z","location":"North","lat":50.45,"lon":30.52,"parameter":"pm25","unit":"%s","value":20}' % U),
    (13, 2, '{"id":"m13","date_utc":"2024-01-31T20:00:00Z","location":"North","lat":50.46,"lon":30.52,"parameter":"pm25","unit":"%s","value":60}' % U),
    (14, 2, '{"id":"m14","date_utc":"2024-02-02T11:00:00Z","location":"South","lat":"","parameter":"no2","unit":"ppm","value":0.5}'),
    (15, 3, '{"id":"m15","date_utc":"2024-02-03T00:00:00Z","location":"North","lat":50.45,"lon":30.52,"parameter":"pm25","unit":"%s","value":5}' % U),
    (16, 4, '{"id":"m16","date_utc":"2024-02-03T01:00:00Z","location":"North","lat":50.45,"lon":30.52,"parameter":"pm25","unit":"%s","value":7}' % U),
]

EXPECTED_KEYS = {
    1: "9446fdd37245540bd21007a63fbddde6", 2: "188e39630dafd7256a49a0eb906c7e5a",
    5: "26d08d06a9f24dc7ecdca388e5e09295", 6: "7e937f6ce4458e962dc4b4d3940bbe9e",
    9: "8bb36b643ce449955157a0436b6bb0ac", 10: "753326352e69b5fceee25e33d9f071f4",
    11: "8b14aee9d8dab63c72e965bcc4c33ac9", 13: "1fc27fd37b3b0f5c62fa29b9be65db1a",
    14: "36ec836e5432e22603384e589882d3cf",
}


def raw_frame(spark, rows=PAYLOADS):
    return spark.createDataFrame([(rid, load_id(n), "api", p, LOADED_AT) for rid, n, p in rows],
                                 schemas.MEASUREMENTS_RAW)


def registry_frame(spark):
    t0 = LOADED_AT - dt.timedelta(hours=1)
    rows = []
    for n, status in ((1, "ok"), (2, "ok"), (3, "running")):
        rows.append((load_id(n), "api", None, "running", t0, None, 0, None, t0))
        if status == "ok":
            rows.append((load_id(n), "api", None, "ok", t0, LOADED_AT, 0, None, t0 + dt.timedelta(minutes=n)))
    return spark.createDataFrame(rows, schemas.LOAD_REGISTRY)

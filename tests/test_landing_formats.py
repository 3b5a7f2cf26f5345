"""Landing folders, API pages and CSV archives. All files are made up for these tests."""

import datetime as dt

import pytest

from airstack.functions.payload import extract_fields
from airstack.plans.warehouse import Warehouse
from airstack.sources.csv_archives import land_csv_folder
from airstack.sources.landing import land_stored_rows, saved_files
from airstack.sources.pages import land_pages, results_of
from tests.test_recovery import land, stop_at, wh

__all__ = ["wh"]


def test_paths_and_line_numbers_of_a_large_file(spark, tmp_path):
    folder = tmp_path / "a b+c%20é"
    folder.mkdir()
    lines = [f'{{"id":{i}}}\r' if i % 7 else "" for i in range(30_000)]
    (folder / "x y.json").write_bytes("\n".join(lines).encode())
    (folder / "one.json").write_bytes(b"1")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50000")
    try:
        rows = saved_files(spark, str(tmp_path), "made_up_feed")
        assert rows.rdd.getNumPartitions() > 1
        found = {(r["file_path"].split(str(tmp_path))[1], r["line_no"]): r["line"] for r in rows.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert found == {("/a b+c%20é/one.json", 1): "1"} | {("/a b+c%20é/x y.json", i): line for i, line in enumerate(lines, 1)}


PAGES = {
    "a.json": ' {"meta": {"results": [9]}, "results": [ {"id":1,"value":12.50} ,\n{"id": "x,]}\\"", "value": "012"},7 , null, [1, 2],"s", {}, {"value": 1e400}] } ',
    "empty.json": '{"results":[]}', "limit.json": '{"message": "Too many requests"}', "text.json": "<html>", "object.json": '{"results": {"id": 1}}',
    "list.json": "[1]", "twice.json": '{"results": 1, "results": [{"id":5}]}', "cut.json": '{"results": [1', "blank.json": ""}


def test_pages(spark, wh):
    at = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    pages = spark.createDataFrame([(path, "made_up_feed", at, page) for path, page in PAGES.items()], "file_path string, src string, received_at timestamp, page string")
    rows = extract_fields(land_pages(wh, pages)).orderBy("file_path", "line_no").collect()
    assert [r["payload"] for r in rows] == ['{"id":1,"value":12.50}', '{"id": "x,]}\\"", "value": "012"}', "7", "null", "[1, 2]", '"s"', "{}", '{"value": 1e400}', '{"id":5}']
    assert [r["line_no"] for r in rows] == [*range(1, 9), 1] and [r["value"] for r in rows][:2] == ["12.50", "012"]
    assert {r["file_path"] for r in wh.read("refused_lines").collect()} == {"limit.json", "text.json", "object.json", "list.json", "cut.json", "blank.json"}
    assert {r["src_ref"]: r["rows_ingested"] for r in wh.registry().where("status = 'ok'").collect()} == {path: {"a.json": 8, "twice.json": 1}.get(path, 0) for path in PAGES}
    assert land_pages(wh, pages).count() == 0 and wh.raw().count() == 9 and wh.read("refused_lines").count() == 6
    assert results_of(None) is None


def test_csv_records_keep_their_texts(spark, wh, tmp_path):
    (tmp_path / "a.csv").write_bytes('id,value,note\n1,"12.50",""\n2,,"a ""b"", \\ c\r\nd\ne\rf"\n3," 007 ",x\n3," 007 ",x\n'.encode())
    (tmp_path / "b.csv").write_text("id,value,note\r\n")
    for count in (4, 0):
        rows = land_csv_folder(wh, str(tmp_path), "made_up_feed").orderBy("line_no").collect()
        assert len(rows) == count and wh.raw().count() == 4
        if count:
            assert [r["payload"] for r in rows] == ['{"id":"1","value":"12.50","note":""}', '{"id":"2","value":null,"note":"a \\"b\\", \\\\ c\\r\\nd\\ne\\rf"}',
                                                    *['{"id":"3","value":" 007 ","note":"x"}'] * 2]


@pytest.mark.parametrize("stage", ["measurements_raw", "refused_lines"])
def test_repeated_payloads_land_once(wh, monkeypatch, stage):
    append = Warehouse.append

    def stopping(self, df, table, metrics=None):
        out = append(self, df, table, metrics)
        stop_at(stage)(table)
        return out

    monkeypatch.setattr(Warehouse, "append", stopping)
    with pytest.raises(RuntimeError):
        land(wh, "a", "1", "1", "{broken")
    monkeypatch.setattr(Warehouse, "append", append)
    land(wh, "a", "1", "1", "{broken")
    land(wh, "b", "2")
    assert sorted((r["raw_id"], r["payload"]) for r in wh.raw().collect()) == [(1, "1"), (2, "1"), (3, "2")]
    assert wh.read("refused_lines").count() == 1


def test_rows_divided_by_load(spark, wh):
    at = dt.datetime(2024, 1, 1)
    rows = [(i, load, "made_up_feed", "{}", at) for i, load in enumerate(["", "007", "7", "a", "a", "é/ b=%"], 5)]
    raw = spark.createDataFrame(rows, wh.schema("measurements_raw"))
    assert [land_stored_rows(wh, raw) for _ in range(2)] == [6, 0]
    assert sorted((r["raw_id"], r["load_id"]) for r in wh.raw().collect()) == [(row[0], row[1]) for row in rows]
    land(wh, "new", "1")
    assert wh.raw().where("load_id = 'new'").first()["raw_id"] == 11

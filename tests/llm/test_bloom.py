from airstack.llm.bloom import bloom_filter, possible_hits


def test_both_forms_pass_every_listed_key_and_few_others(spark):
    rows = spark.range(20_000).selectExpr("id as k").unionByName(spark.createDataFrame([(None,)], "k long"))
    listed = rows.where("k % 100 = 7")
    joined = {r["k"] for r in possible_hits(rows, listed, "k").collect()}
    tested = {r["k"] for r in rows.where(bloom_filter(listed, "k")(rows["k"])).collect()}
    assert joined == tested
    assert {k for k in range(20_000) if k % 100 == 7} <= joined and len(joined) < 300


def test_an_empty_list_passes_nothing_and_repeated_rows_stay(spark):
    rows = spark.createDataFrame([(1,), (1,), (2,)], "k long")
    assert possible_hits(rows, rows.limit(0), "k").isEmpty()
    assert possible_hits(rows, rows.where("k = 1"), "k").where("k = 1").count() == 2


def test_a_list_of_millions_still_holds_back_most_others(spark):
    listed = spark.range(0, 6_000_000, 2).withColumnRenamed("id", "k")
    rows = spark.range(20_000).withColumnRenamed("id", "k")
    passed = possible_hits(rows, listed, "k")
    assert passed.where("k % 2 = 0").count() == 10_000 and passed.where("k % 2 = 1").count() < 600

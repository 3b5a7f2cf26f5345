"""Landing measurement archives that come as CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airstack.sources.landing import file_path_of, land_rows, load_id_for, new_files, numbered_in_file

#: Stands for a quoted empty text while a file is read, which Spark would take for null. Unicode reserves it as no character.
_EMPTY = "﷐"


def csv_records(spark, folder: str, src: str) -> DataFrame:
    """The records of the CSV files below a folder, each as one JSON object (payload) with the header's names as keys.

    The files share their header.  Texts stay as they are; an empty field is
    null without quotes and an empty text with them.  Quoted texts may hold commas, doubled quotes and
    line breaks; where records end with CR LF, such a break inside a text is read as LF.
    """
    read = spark.read.options(header=True, multiLine=True, quote='"', escape='"', nullValue="", emptyValue=_EMPTY, recursiveFileLookup=True,
                              inferSchema=False, maxCharsPerColumn=-1)
    files = read.csv(folder)
    fields = F.struct(*(F.when(files[f"`{c}`"] == _EMPTY, "").otherwise(files[f"`{c}`"]).alias(c) for c in files.columns))
    return numbered_in_file(files.select(
        file_path_of(F.col("_metadata.file_path")).alias("file_path"), F.lit(0).alias("block"), F.lit(src).alias("src"),
        F.col("_metadata.file_modification_time").alias("loaded_at"), F.to_json(fields, {"ignoreNullFields": "false"}).alias("payload")))


def land_csv_folder(wh, folder: str, src: str, clock=None) -> DataFrame:
    """Land the CSV files below a folder, one load per file and one raw row per record.

    Files whose load is ``ok`` are skipped, and a stopped landing is completed by the
    next one.  Returns the rows that this call landed (file_path, line_no, src, payload, load_id, raw_id, loaded_at).
    """
    records = csv_records(wh.spark, folder, src)
    with wh.writer_lock():
        loads = new_files(wh, records.groupBy("file_path").agg(F.min("src").alias("src"), F.min("loaded_at").alias("started_at")))
        rows = records.join(loads.select(F.col("src_ref").alias("file_path")), "file_path", "left_semi").withColumn("load_id", load_id_for(F.col("file_path")))
        nothing = rows.limit(0).select("file_path", "line_no", "src", F.col("payload").alias("line"), F.lit("").alias("reason"))
        landed = land_rows(wh, loads, rows, nothing, clock)
    return landed.select("file_path", "line_no", "src", "payload", "load_id", "raw_id", "loaded_at")

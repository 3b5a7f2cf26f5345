"""Reading the nine payload keys of a measurement and hashing a reading.

The dedup key hashes the *text* of a reading, so a number must keep the
spelling it had in the payload (``12.50`` is not ``12.5``).  Spark's JSON
reader re-renders bare numbers, so bare numbers are quoted after any key (a key
may be spelled with escapes) with one ``regexp_replace`` before a single ``from_json`` with an all-string
schema.  Quoting happens only after a key and a colon, which cannot occur
inside a JSON string (its quotes would be escaped).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# The payload keys the warehouse reads, in payload order.
PAYLOAD_KEYS = ("id", "uuid", "date_utc", "location", "lat", "lon", "parameter", "unit", "value")

# Begins with a plain character and never goes back, as it is tried at every place of every payload.
_BARE_NUMBER = r'"(?<!\\")(\s*+:\s*+)(-?[0-9][0-9.eE+-]*+)'
_PAYLOAD_SCHEMA = StructType([StructField(k, StringType(), True) for k in PAYLOAD_KEYS])
_JSON_OPTIONS = {"allowSingleQuotes": "false", "mode": "PERMISSIVE"}

# Text fields produced by extract_fields, in output order.
FIELD_COLUMNS = ("external_id", "date_utc", "location", "lat", "lon", "parameter", "unit", "value")


def payload_struct(payload: Column) -> Column:
    """Parse a payload into a struct of the nine keys as text.

    Strings give their decoded text, numbers their text as written, true and
    false their names; JSON null, an absent key or a non-object payload give
    NULL.  A repeated key keeps its last value.
    """
    quoted = F.regexp_replace(payload, _BARE_NUMBER, '"$1"$2"')
    return F.from_json(quoted, _PAYLOAD_SCHEMA, _JSON_OPTIONS)


def extract_fields(df: DataFrame, payload: str = "payload") -> DataFrame:
    """Add the payload texts as columns; ``external_id`` is id, else uuid.

    The payload is parsed once (one ``from_json``) and its fields are inlined,
    so the parse is repeated neither per field nor by a later filter on fields, which
    Spark would otherwise move below the parse with a parse of its own.
    """
    parsed = df.select("*", F.inline_outer(F.array(payload_struct(F.col(payload)))).alias(*(f"_p_{k}" for k in PAYLOAD_KEYS)))
    return parsed.select(
        *[c for c in df.columns],
        F.coalesce("_p_id", "_p_uuid").alias("external_id"),
        *[F.col(f"_p_{k}").alias(k) for k in PAYLOAD_KEYS[2:]],
    )


def dedup_key(src: Column, external_id: Column, date_utc: Column, location: Column,
              parameter: Column, value: Column) -> Column:
    """MD5 hex of ``src|external_id|date_utc|location|parameter|value``.

    Each part is the uncast text with NULL as the empty string; the bar is not
    escaped.  Unit, coordinates and load are deliberately not part of a reading's
    identity.
    """
    parts = [F.coalesce(c, F.lit("")) for c in (src, external_id, date_utc, location, parameter, value)]
    return F.md5(F.concat_ws("|", *parts))


def with_dedup_key(df: DataFrame, name: str = "dedup_key") -> DataFrame:
    """Add the dedup key computed from the columns made by ``extract_fields``."""
    return df.withColumn(name, dedup_key(F.col("src"), F.col("external_id"), F.col("date_utc"),
                                         F.col("location"), F.col("parameter"), F.col("value")))

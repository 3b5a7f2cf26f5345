"""Strict casts of payload texts.

Spark's own casts accept more than a reading may contain (``2024`` as a
timestamp, ``1d`` or ``1e400`` as a double), so each cast is guarded by a
pattern of what is accepted and anything else becomes NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy-MM-dd, 'T' or a space, HH:mm (hour 00-23), optional :ss with up to 6 fraction digits,
# optional 'Z' or +HH:MM / -HH:MM.
_INSTANT = (r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]((?:[01][0-9]|2[0-3]):[0-5][0-9])"
            r"(?::([0-5][0-9])(\.[0-9]{1,6})?)?(Z|[+-][0-9]{2}:[0-9]{2})?$")
# Optional sign, digits with optional fraction (or a bare fraction), optional exponent,
# surrounding white space allowed.
_DECIMAL = r"^\s*[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\s*$"
_NAN = r"^\s*[+-]?(?i:nan)\s*$"
_INFINITY = r"^\s*[+-]?(?i:infinity)\s*$"


# Parse pattern for texts that passed the guard: optional seconds and fraction, optional zone (UTC when absent).
_INSTANT_FORMAT = "yyyy-MM-dd[' ']['T']HH:mm[:ss][.SSSSSS][XXX]"


def to_instant(text: Column) -> Column:
    """An ISO-8601 text with a full calendar date as a UTC instant, else NULL.

    One pattern check guards the shape (hour 00-23, at most 6 fraction
    digits, Z or an HH:MM offset); the parse then rejects impossible dates
    (2024-02-30).  Missing seconds are :00 and a missing zone means UTC (the
    session zone); an offset is applied.
    """
    return F.when(text.rlike(_INSTANT), F.try_to_timestamp(text, F.lit(_INSTANT_FORMAT)))


def to_double(text: Column) -> Column:
    """A decimal or exponent number, NaN or Infinity (any case, optional sign) as a double.

    NULL for NULL or empty text, for anything else, and for a magnitude beyond
    the double range.
    """
    value = text.try_cast("double")
    return (F.when(text.isNull() | (text == ""), F.lit(None).cast("double"))
            .when(text.rlike(_DECIMAL), F.when(~F.isnan(value) & (F.abs(value) != F.lit(float("inf"))), value))
            .when(text.rlike(_NAN), F.lit(float("nan")))
            .when(text.rlike(_INFINITY),
                  F.when(text.rlike(r"^\s*-"), F.lit(float("-inf"))).otherwise(F.lit(float("inf"))))
            .otherwise(F.lit(None).cast("double")))

"""Column expressions shared by the operators; all built-in Spark functions except the JSON check."""

from airstack.functions.payload import PAYLOAD_KEYS, dedup_key, extract_fields, payload_struct
from airstack.functions.casts import to_double, to_instant
from airstack.functions.dates import day_of, month_id_of
from airstack.functions.messages import fold_messages

__all__ = ["PAYLOAD_KEYS", "dedup_key", "extract_fields", "payload_struct", "to_double", "to_instant",
           "day_of", "month_id_of", "fold_messages"]

"""Folding run messages into one text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separator between appended run messages.
MESSAGE_SEPARATOR = " | "


def fold_messages(ordered_messages: Column) -> Column:
    """Fold an ordered array of messages the way a run log appends them.

    Starting from NULL: a NULL message changes nothing; when the current text
    is NULL or empty it is replaced by the message; otherwise the separator and
    the message are appended.
    """
    return F.aggregate(
        ordered_messages,
        F.lit(None).cast("string"),
        lambda acc, m: F.when(m.isNull(), acc)
        .when(acc.isNull() | (acc == ""), m)
        .otherwise(F.concat(acc, F.lit(MESSAGE_SEPARATOR), m)),
    )

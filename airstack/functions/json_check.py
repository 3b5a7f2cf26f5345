"""Is a text exactly one complete JSON value?

Spark's JSON functions ignore text after a complete value.  So the text is
parsed twice, as the only item of an array and as the only member of an
object: what ends one of the two early breaks the other.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: NaN, Infinity and single quotes aren't JSON; numbers may have any length.
OPTIONS = {"allowNonNumericNumbers": "false", "allowSingleQuotes": "false", "maxNumLen": str(2**31 - 1)}


def is_json_value(text: Column) -> Column:
    """True when the text is one complete JSON value of any kind (object, array, number, null...); false for a null text."""
    items = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>", OPTIONS)
    member = F.from_json(F.concat(F.lit('{"v":'), text, F.lit("}")), "v string, _corrupt_record string", OPTIONS)
    return F.coalesce((F.size(items) == 1) & member["_corrupt_record"].isNull(), F.lit(False))

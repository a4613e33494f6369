"""Read numeric metrics out of JSON text columns.

Model cards keep their metrics as JSON text.  A key yields a double only when
the document parses as a JSON object and the key's value is a JSON number; a
missing key, a string or boolean value, or malformed text yields NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMBER_TYPES = r"^(BIGINT|DECIMAL.*|DOUBLE|FLOAT)$"


def json_number(doc: Column, key: str) -> Column:
    """The top-level numeric value of ``key`` in ``doc``, else NULL.

    The value's own type tells the number 0.8 from the string "0.8".  Parsing
    stops at the end of the first value, so text after it is looked for by reading
    the document as the only member of an array."""
    parsed = F.try_parse_json(doc)
    whole = F.json_array_length(F.concat(F.lit("["), doc, F.lit("]"))) == 1
    value = F.try_variant_get(parsed, f"$.{key}", "variant")
    is_number = F.schema_of_variant(value).rlike(_NUMBER_TYPES)
    return F.when(whole & is_number, F.try_variant_get(parsed, f"$.{key}", "double"))

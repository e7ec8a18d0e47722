"""Reading fields of JSON text through Spark's semi-structured VARIANT type.

``try_parse_json`` gives NULL for truncated text and NULL, but ignores what follows a complete
value; :func:`parse_whole` doesn't. Keys are matched with their exact case.
Numeric reads accept JSON numbers and strings only: a boolean, object or array
gives NULL rather than being coerced.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Variant type names of JSON integers.
INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
_NUMBER_OR_STRING = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(\d+,\d+\)|STRING)$"
# Integers beyond 64 bits are decimals of 19 digits or more; 1.0 is a shorter one.
_WHOLE_NUMBER = r"^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL\((19|[23]\d),0\))$"


def parse_details(text: Column) -> Column:
    """Details text parsed into a VARIANT; NULL when it doesn't begin with a complete JSON value."""
    return F.try_parse_json(text)


def parse_whole(text: Column) -> Column:
    """Text parsed into a VARIANT; NULL when it is not one complete JSON value and nothing else."""
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))  # text after the value breaks the list, or makes it longer
    return F.when(F.try_variant_get(listed, "$[1]", "variant").isNull(), F.try_variant_get(listed, "$[0]", "variant"))


def _path(key: str) -> str:
    return "$." + key


def json_field(v: Column, key: str) -> Column:
    """The value under ``key`` as a VARIANT (NULL when missing)."""
    return F.try_variant_get(v, _path(key), "variant")


def json_type(v: Column, key: str) -> Column:
    """Type name of the value under ``key``: 'STRING', 'BIGINT', 'DECIMAL(3,1)', 'OBJECT<...>', ..."""
    return F.schema_of_variant(json_field(v, key))


def json_string(v: Column, key: str) -> Column:
    """A JSON string value as written; NULL for any other JSON type."""
    return F.when(json_type(v, key) == "STRING", F.try_variant_get(v, _path(key), "string"))


def json_string_or_integer(v: Column, key: str) -> Column:
    """A JSON string as written, or a JSON integer's digits; NULL otherwise."""
    t = json_type(v, key)
    return F.when((t == "STRING") | t.rlike(_WHOLE_NUMBER), F.try_variant_get(v, _path(key), "string"))


def json_bigint(v: Column, key: str) -> Column:
    """An integer from a JSON integer, a number truncated toward zero, or a string of an integer."""
    return F.when(json_type(v, key).rlike(_NUMBER_OR_STRING), F.try_variant_get(v, _path(key), "bigint"))


def json_number_bigint(v: Column, key: str) -> Column:
    """An integer from any JSON number or decimal string, fraction truncated toward zero."""
    as_decimal = F.try_variant_get(v, _path(key), "decimal(38,10)")
    return F.when(json_type(v, key).rlike(_NUMBER_OR_STRING), as_decimal.try_cast("bigint"))


def json_decimal(v: Column, key: str, type_name: str = "decimal(18,2)") -> Column:
    """A decimal from a JSON number or numeric string, rounded half up to the type's scale."""
    return F.when(json_type(v, key).rlike(_NUMBER_OR_STRING), F.try_variant_get(v, _path(key), type_name))

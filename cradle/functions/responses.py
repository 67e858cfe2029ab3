"""Column functions that read the predicted weight out of logged endpoint responses.

Responses come in many shapes. The value is chosen by the first rule that applies:
a JSON number; the value of a one-key object; the first present key among
``value, prediction, result, weight, output``; the first value in document order that
is a number or a string of digits with at most one "."; the first element of a
non-empty array. The chosen value counts when it is a number or a string that reads
as a decimal number. Parsing uses Spark's variant type, and objects are read as a
``map<string, variant>`` because variant objects do not keep document order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PREFERRED_KEYS = ("value", "prediction", "result", "weight", "output")

_NUMERIC_SCHEMA = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"
_DECIMAL_STRING = r"^[ \t\n\r]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\n\r]*\z"
_DIGIT_STRING = r"^([0-9]+\.?[0-9]*|\.[0-9]+)\z"
_JSON_SPACE = r"^[ \t\n\r]+|[ \t\n\r]+$"


def _is_number(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).rlike(_NUMERIC_SCHEMA), F.lit(False))


def _as_string(v: Column) -> Column:
    return F.when(F.schema_of_variant(v) == "STRING",
                  F.try_variant_get(v, "$", "string"))


def read_number(v: Column) -> Column:
    """A variant that is a number, or a string reading as a decimal number, as double."""
    text = _as_string(v)
    from_text = F.when(text.rlike(_DECIMAL_STRING),
                       F.regexp_replace(text, _JSON_SPACE, "").try_cast("double"))
    return F.when(_is_number(v), F.try_variant_get(v, "$", "double")).otherwise(from_text)


def chosen_value(response: Column | str) -> Column:
    """The variant the decoding rules pick from a response text, or null."""
    r = F.col(response) if isinstance(response, str) else response
    first = F.regexp_extract(r, r"^[ \t\n\r]*(.)", 1)
    parsed = F.try_parse_json(r)
    obj = F.from_json(r, "map<string,variant>")
    values = F.map_values(obj)

    preferred = None
    for key in PREFERRED_KEYS:
        hit = F.map_contains_key(obj, F.lit(key))
        got = F.try_element_at(obj, F.lit(key))
        preferred = F.when(hit, got) if preferred is None else preferred.when(hit, got)

    def digit_like(x: Column) -> Column:
        return _is_number(x) | F.coalesce(_as_string(x).rlike(_DIGIT_STRING), F.lit(False))

    in_order = F.try_element_at(F.filter(values, digit_like), F.lit(1))
    # A preferred key that is present wins even when its value is unreadable.
    from_object = F.when(F.size(obj) == 1, F.try_element_at(values, F.lit(1))).otherwise(
        preferred.otherwise(in_order))

    first_element = F.try_variant_get(parsed, "$[0]", "variant")
    return (F.when(parsed.isNull(), F.lit(None))
            .when(first == "{", from_object)
            .when(first == "[", first_element)
            .when(first.rlike(r"^[-0-9]$"), parsed))


def decode_prediction(response: Column | str) -> Column:
    """Predicted weight of a response text as a double; null when unreadable."""
    return read_number(chosen_value(response))

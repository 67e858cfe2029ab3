"""Decoding of logged responses of every shape the app accepts."""

from __future__ import annotations

import pytest

from cradle.functions.responses import decode_prediction

CASES = [
    ("7.2", 7.2), ('{"x":"7.2"}', 7.2), ('{"weight":1,"value":7.2}', 7.2),
    ('{"z":"-1","b":"7.2","a":3}', 7.2), ("[7.2,1]", 7.2), ('["8.1"]', 8.1),
    ("[]", None), ("{}", None), ('"7.2"', None), ("null", None), ("oops", None), (None, None),
    ('{"value":"abc","x":7}', None), ('{"only":" -7.5e0 "}', -7.5),
    ('  {"a": "x", "b": 5}', 5.0), ('{"value": null, "b": 2}', None), ("-3", -3.0),
    ("true", None), ('{"a":"+7","b":"7."}', 7.0), ('{"error": "model unavailable"}', None),
    ('{"prediction": 6.5, "lower": 5.0, "upper": 8.0}', 6.5), ("[[1]]", None),
]


@pytest.mark.parametrize("text,expected", CASES)
def test_decoding_rules(spark, text, expected):
    df = spark.createDataFrame([(text,)], "r string")
    got = df.select(decode_prediction("r").alias("p")).first()["p"]
    if expected is None:
        assert got is None
    else:
        assert got == pytest.approx(expected)


def test_document_order_among_many_fields(spark):
    pad = ", ".join(f'"f{i}": "n/a"' for i in range(60))
    text = "{" + pad + ', "z": "x", "q": "6.25", "a": 1}'
    df = spark.createDataFrame([(text,)], "r string")
    assert df.select(decode_prediction("r")).first()[0] == 6.25

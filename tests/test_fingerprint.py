"""FarmHash Fingerprint64 against published vectors and the Guava implementation."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from cradle.functions.fingerprint import fingerprint64, fingerprint64_bytes

VECTORS = {
    "": -7286425919675154353,
    "3true": -4880158226897771312,
    "200513CANY": -8906181186644004378,
    "200435WAOR": 1629717809549739742,
    "2applefalse": 2794438866806483259,
    "2004121TXUnknown": -951391219175311118,
    "200570UnknownUnknown": -4716668993650880081,
}


def test_known_vectors():
    got = fingerprint64_bytes([k.encode() for k in VECTORS])
    assert [int(g) for g in got] == list(VECTORS.values())


def test_matches_guava_for_every_length(spark):
    jvm = spark._jvm
    farm = jvm.com.google.common.hash.Hashing.farmHashFingerprint64()
    rnd = random.Random(3)
    alphabet = "aZ09 _-ñü€漢"
    keys = ["".join(rnd.choice(alphabet) for _ in range(n)) for n in range(0, 200)]
    keys += ["".join(rnd.choice(alphabet) for _ in range(rnd.randint(200, 2000)))
             for _ in range(20)]
    ours = fingerprint64_bytes([k.encode() for k in keys])
    theirs = [farm.hashBytes(bytearray(k.encode())).asLong() for k in keys]
    assert [int(x) for x in ours] == theirs


def test_column_function_keeps_nulls_and_rows(spark):
    rows = [("200513CANY",), (None,), ("",), ("200513CANY",)]
    df = spark.createDataFrame(rows, "k string").repartition(3)
    out = {r["k"]: r["h"] for r in df.select("k", fingerprint64("k").alias("h")).collect()}
    assert out["200513CANY"] == VECTORS["200513CANY"]
    assert out[""] == VECTORS[""]
    assert out[None] is None
    assert df.select(fingerprint64(F.col("k"))).count() == 4

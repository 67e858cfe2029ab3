"""Each query with reference SQL equals that SQL run by DuckDB over the same tables,
on the shared sf0.01 tables and on the small copy with nulls and repeated rows."""

from __future__ import annotations

import os

import pytest

from compare import differences, duck
from conftest import data_dir
from cradle import oracles
from cradle.plans import evaluation, explanations, model_selection, monitoring, outcomes
from cradle.plans import preparation, requests, responses, rollout, streams

MODULES = (preparation, evaluation, requests, responses, rollout, explanations, monitoring,
           model_selection, streams, outcomes)


def job(name: str):
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


FOLDERS = [f for f in ("sf0.01", "odd") if os.path.isdir(data_dir(f))]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(oracles.all_sql()))
def test_matches_reference_sql(spark, name, folder):
    src = data_dir(folder)
    got = job(name)(spark, src).toPandas()
    want = duck(src, oracles.sql(name))
    only_spark, only_duck = differences(got, want)
    assert len(got) == len(want)
    assert not only_spark and not only_duck, (list(only_spark)[:3], list(only_duck)[:3])

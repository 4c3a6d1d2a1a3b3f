"""Every job with expected-result SQL equals it, on the small scale and on the odd-rows tables."""

import os

import pytest

from tidemark.plans import blocks, careers, changes, corrections, growth, histories, loads, ratings, seasons

from oracle import assert_same, duck

MODULES = [blocks, careers, changes, corrections, growth, histories, loads, ratings, seasons]
CASES = [(m, const[: -len("_SQL")].lower(), const)
         for m in MODULES for const in dir(m)
         if const.endswith("_SQL") and not const.startswith("_")
         and hasattr(m, const[: -len("_SQL")].lower())]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("module,name,const", CASES, ids=[c[1] for c in CASES])
def test_job_matches_expected_result_sql(spark, data_dir, folder, module, name, const):
    base = os.path.join(data_dir, folder)
    got = getattr(module, name)(spark, base).toPandas()
    expected = duck(base).execute(getattr(module, const)).df()
    assert_same(got, expected)

"""Each job with a DuckDB reference query returns exactly the reference rows."""

from __future__ import annotations

import os

import pytest

from climetric.operators.sql import available, reference_sql
from climetric.plans import jobs
from tests.compare import assert_same, duck

NAMES = ["clean_observations"] + available()


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference(spark, data_dir, name, scale):
    folder = f"{data_dir}/{scale}"
    if not os.path.isdir(folder):
        pytest.skip(f"no {scale} tables")
    got = getattr(jobs, name)(spark, folder)
    expected = duck(folder).execute(reference_sql(name))
    cols = [d[0] for d in expected.description]
    assert got.columns == cols
    assert_same(got.collect(), expected.fetchall())

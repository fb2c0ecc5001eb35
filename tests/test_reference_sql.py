"""Every job with reference SQL returns the same rows as DuckDB."""

from __future__ import annotations

import os

import pytest

from jobs import job
from oracle import compare, duck, rows_of_duck, rows_of_spark
from quarry.plans.sql import reference_sql

SQL = reference_sql()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, data_root, folder, name):
    path = os.path.join(data_root, folder)
    got = rows_of_spark(job(name)(spark, path))
    want = rows_of_duck(duck(path), SQL[name])
    assert compare(got, want) == []

"""Every query that ships DuckDB check SQL, compared with DuckDB over the same tables."""

from __future__ import annotations

from pathlib import Path

import pytest

import skytally
from skytally import jobs
from tests.compare import assert_same, duck

SQL_FILES = sorted(Path(skytally.__file__).parent.rglob("*.sql"))
JOB_NAMES = {"load_datasets": "load_datasets_summary"}


@pytest.mark.parametrize("sql_path", SQL_FILES, ids=[p.stem for p in SQL_FILES])
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_query_matches_check_sql(spark, request, folder, sql_path):
    path = request.getfixturevalue(folder)
    job = getattr(jobs, JOB_NAMES.get(sql_path.stem, sql_path.stem))
    assert_same(job(spark, path), duck(path), sql_path.read_text())

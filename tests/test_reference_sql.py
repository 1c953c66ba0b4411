"""Every job with reference SQL returns exactly the rows the SQL states."""

import pytest

from ruletag import jobs
from tests.rows import SQL_DIR, diff, duckdb_rows, reference_sql, spark_rows

NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_job_matches_reference_sql(spark, request, name, tables):
    folder = request.getfixturevalue(tables)
    job = getattr(jobs, name)
    actual = job(spark, folder)
    expected = duckdb_rows(folder, reference_sql(name))
    got = spark_rows(actual)
    assert got == expected, diff(expected, got)

"""Every job with a DuckDB statement of its result agrees with it.

The statements are written independently in SQL; agreement on the sized
tables and on the odd copy (NULLs, repeats, conflicting versions) checks the
Spark plans and the statements against each other.
"""

from __future__ import annotations

import pytest

from starmart import jobs
from starmart.operators.duckdb_sql import BY_QUERY
from tests.conftest import data_dir, duck, odd_dir
from tests.helpers import as_bag, normalize

NAMES = sorted(n for n in BY_QUERY if hasattr(jobs, n))
ORDERED = {"monthly_revenue", "revenue_by_location", "most_reviewed_products", "star_detail", "table_preview", "star_row_counts", "revenue_growth"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql(spark, name, folder):
    path = odd_dir() if folder == "odd" else data_dir(folder)
    cursor = duck(path).execute(BY_QUERY[name])
    expected = cursor.fetchall()
    df = getattr(jobs, name)(spark, path)
    assert df.columns == [d[0] for d in cursor.description]
    got = df.collect()
    assert as_bag(got) == as_bag(expected)
    if name in ORDERED:
        assert [tuple(normalize(v) for v in r) for r in got] == [tuple(normalize(v) for v in r) for r in expected]

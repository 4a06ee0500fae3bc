"""Every query that SQL can state exactly, compared with its DuckDB statement over the same tables."""

import os

import pytest

from fieldreport.plans import expected_sql, jobs
from oracle_compare import diff, duck, rows_of_spark, rows_of_sql

NAMES = sorted(n[:-4].lower() for n in dir(expected_sql) if n.endswith("_SQL"))


def _roots():
    base = os.environ.get("TEST_DATA_DIR")
    if not base:
        return []
    roots = [os.path.join(base, "sf0.01")]
    odd = os.path.join(base, "odd")
    if os.path.isdir(odd):
        roots.append(odd)
    return roots


@pytest.fixture(scope="module", params=_roots() or [None], ids=lambda r: os.path.basename(r or "none"))
def root(request, data_dir):
    return request.param


@pytest.fixture(scope="module")
def con(root):
    return duck(root)


@pytest.mark.parametrize("name", NAMES)
def test_query_matches_sql(spark, root, con, name):
    cols, got = rows_of_spark(getattr(jobs, name)(spark, root))
    want = rows_of_sql(con, getattr(expected_sql, f"{name.upper()}_SQL"), cols)
    assert got == want, diff(got, want)

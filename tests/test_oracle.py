"""Every query equals its DuckDB statement on the small and the odd table sets."""

import os

import pytest

from staffline import jobs
from staffline.oracle import oracle_queries
from tests.compare import diff, duckdb_rows, normalize

STATEMENTS = oracle_queries()


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_query_matches_statement(spark, data_root, dataset, name):
    source = os.path.join(data_root, dataset)
    df = getattr(jobs, name)(spark, source)
    actual = df.collect()
    columns, expected = duckdb_rows(source, STATEMENTS[name])
    assert df.columns == columns
    assert normalize(actual) == normalize(expected), diff(expected, actual)


def test_every_job_has_a_statement_or_another_test():
    names = {n for n, job in vars(jobs).items() if getattr(job, "__module__", "") == jobs.__name__ and n[0] != "_"}
    # the preview's rows are not fixed; test_equity.py, test_exits.py and test_store.py cover the others
    assert names - set(STATEMENTS) == {"table_preview", "pay_equity_review", "exit_risk", "stored_analytics_views"}

"""Data-quality checks equal their plain-SQL statements in DuckDB."""

import pytest

from tradelens.plans import quality as Q
from tradelens.plans import quality_sql as S

from .oracle import assert_same_rows

CASES = {
    "check_unique_tickets": (Q.check_unique_tickets, S.CHECK_UNIQUE_TICKETS_SQL),
    "check_not_null_close_time": (Q.check_not_null_close_time, S.CHECK_NOT_NULL_CLOSE_TIME_SQL),
    "numeric_coercion_failures": (Q.numeric_coercion_failures, S.NUMERIC_COERCION_FAILURES_SQL),
    "delivery_quality_by_account": (Q.delivery_quality_by_account, S.DELIVERY_QUALITY_BY_ACCOUNT_SQL),
    "orphan_account_rows": (Q.orphan_account_rows, S.ORPHAN_ACCOUNT_ROWS_SQL),
    "restatement_history": (Q.restatement_history, S.RESTATEMENT_HISTORY_SQL),
    "symbol_normalization_map": (Q.symbol_normalization_map, S.SYMBOL_NORMALIZATION_MAP_SQL),
}


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_check_matches_sql(spark, sample_dirs, name, dataset):
    job, sql = CASES[name]
    folder = sample_dirs[dataset]
    assert_same_rows(job(spark, folder), sql, folder)

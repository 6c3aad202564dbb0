"""Every query that has reference SQL returns exactly the DuckDB rows and columns."""

from __future__ import annotations

import pytest

from salesledger.plans import customer_reports as cr
from salesledger.plans import jobs, order_reports, sales_reports
from salesledger.plans.sql import reference_sql
from tests.comparison import duckdb_over, multiset_difference, rows_of

QUERIES = {
    name: getattr(module, name)
    for module in (cr, sales_reports, order_reports, jobs)
    for name in reference_sql()
    if hasattr(module, name)
}


@pytest.mark.parametrize("name", sorted(QUERIES))
@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_matches_reference_sql(spark, name, folder, request):
    tables_dir = request.getfixturevalue(folder)
    result = duckdb_over(tables_dir).execute(reference_sql()[name])
    expected_columns = [c[0] for c in result.description]
    expected = rows_of(result.fetchall())
    df = QUERIES[name](spark, tables_dir)
    assert df.columns == expected_columns
    assert multiset_difference(rows_of(df.collect()), expected) == ""

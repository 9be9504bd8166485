"""Check each query against its reference SQL, where available, on sample, edge-case and empty datasets."""

import pytest

from tests.support import assert_same_rows, run_sql
from vulncast.queries.catalog import QUERIES, get_reference_sql

WITH_SQL = [name for name in QUERIES if get_reference_sql(name)]


@pytest.mark.parametrize("data", ["sample_dir", "odd_dir", "empty_dir"])
@pytest.mark.parametrize("name", WITH_SQL)
def test_query_matches_reference_sql(spark, request, name, data):
    data_dir = request.getfixturevalue(data)
    expected = run_sql(get_reference_sql(name), data_dir)
    assert expected.num_rows > 0 or data == "empty_dir"
    assert_same_rows(QUERIES[name](spark, data_dir), expected)

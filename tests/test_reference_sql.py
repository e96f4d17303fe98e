"""Each Spark query equals its reference SQL, run in DuckDB, as a multiset of rows.

Runs over the small and medium extract folders and over the folder of odd
rows (NULLs, repeated rows and repeated keys).
"""

from __future__ import annotations

from collections import Counter

import pytest

from extract_folders import data_dir, duck_for
from starloom.plans import queries as Q
from starloom.plans.reference_sql import BY_QUERY

FOLDERS = ["sf0.001", "odd", "sf0.01"]


def query_function(name: str):
    return getattr(Q, f"{name}_query", None) or getattr(Q, name)


def _norm(value):
    if isinstance(value, float) and value != value:
        return None
    return value


def rows_of(records) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in records)


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(BY_QUERY))
def test_query_matches_reference_sql(spark, name, folder):
    path = data_dir(folder)
    df = query_function(name)(spark, path)
    expected = duck_for(path).sql(BY_QUERY[name])
    assert df.columns == expected.columns
    got = rows_of(df.collect())
    want = rows_of(expected.fetchall())
    missing, extra = want - got, got - want
    assert not missing and not extra, (
        f"{name}: {sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"e.g. missing {list(missing)[:3]} extra {list(extra)[:3]}")

"""Every job with reference SQL returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest
from compare import diff, duckdb_rows, rows

from lectern.plans import books, forum, messages, reference_sql, reports

MODULES = (books, forum, messages, reports)


def job(name):
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


@pytest.mark.parametrize("name", reference_sql.names())
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, folder, name):
    data_dir = f"{data_root}/{folder}"
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder} tables")
    df = job(name)(spark, data_dir)
    got = rows(df.collect())
    columns, expected_records = duckdb_rows(data_dir, reference_sql.reference_sql(name))
    assert columns == df.columns
    expected = rows(expected_records)
    assert got, f"{name} returned no rows"
    assert got == expected, diff(got, expected)


def test_upsert_is_idempotent_and_merges_later_deliveries(spark, sf001, scratch):
    from pyspark.sql import functions as F

    from lectern.operators.comments import current_versions
    from lectern.sources.tables import read_table

    root = f"{scratch}/current"
    first = forum.comments_current(spark, sf001, out_root=root)
    again = forum.comments_current(spark, sf001, out_root=root)
    assert rows(first.collect()) == rows(again.collect())
    expected = current_versions(read_table(spark, sf001, "comments"))
    assert rows(again.collect()) == rows(expected.collect())
    assert again.agg(F.count_distinct("comment_id")).first()[0] == again.count()

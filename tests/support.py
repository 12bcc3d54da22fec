"""Helpers for building and comparing small tables."""

import math

import duckdb

from phrasemill.operators.wordlists import Stopwords
from phrasemill.sources.tables import SCHEMAS


def collect_rows(df):
    return df.toArrow().to_pylist()


def make_stopwords(spark, *entries):
    return Stopwords(
        spark.createDataFrame([(entry,) for entry in entries], "entry string")
    )


def optimized_plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def run_sql(data_dir, sql):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).arrow().read_all()


def assert_same_rows(actual, expected):
    """Assert that two lists of dicts are equal, ignoring row order and comparing floats with a tolerance of 1e-9."""

    def sort_key(row):
        return repr(
            [
                f"{value:.5g}" if isinstance(value, float) else str(value)
                for value in sorted_values(row)
            ]
        )

    def sorted_values(row):
        return sorted(
            (row[name] for name in sorted(row)),
            key=lambda value: isinstance(value, float),
        )

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert actual_row.keys() == expected_row.keys()
        for name, value in expected_row.items():
            if isinstance(value, float) and actual_row[name] is not None:
                assert math.isclose(
                    actual_row[name], value, rel_tol=1e-9, abs_tol=1e-9
                ), (actual_row, expected_row)
            else:
                assert actual_row[name] == value, (actual_row, expected_row)
    assert len(actual) == len(expected)


def assert_matches_sql(df, data_dir, sql):
    """Assert that ``df`` has the same column names, column order, types and rows as the DuckDB query result."""
    actual = df.toArrow()
    expected = run_sql(data_dir, sql)
    assert df.dtypes == df.sparkSession.createDataFrame(expected.slice(0, 0)).dtypes
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


def count_shuffled_rows(df):
    """Execute ``df`` and return the total number of shuffle records written."""

    def sum_shuffle_records(plan):
        if plan.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(plan.plan())
        metric = plan.metrics().get("shuffleRecordsWritten")
        children = plan.children()
        n_written = metric.get().value() if metric.isDefined() else 0
        return n_written + sum(
            sum_shuffle_records(children.apply(i)) for i in range(children.size())
        )

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan().executedPlan())

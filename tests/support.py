"""Shared test helpers."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from screentally.definitions import load_definition


def run_sql(data_dir: str, sql: str) -> duckdb.DuckDBPyConnection:
    """Run SQL in DuckDB with each Parquet table in ``data_dir`` registered as a view."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
    return connection.execute(sql)


def run_sql_definition(data_dir: str, name: str):
    """Run the named SQL definition and return the result as a pandas DataFrame."""
    return run_sql(data_dir, load_definition(name)).df()


def collect_sorted(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples in a deterministic order."""
    return sorted(map(tuple, df.collect()), key=_sort_key)


def assert_same_rows(
    actual: list[tuple], expected: list[tuple], ordered: bool = False
) -> None:
    """Assert that the rows are equal, comparing floats with a small tolerance."""
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for index, (got, wanted) in enumerate(zip(actual, expected)):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"row {index}: {got} != {wanted}"
    assert len(actual) == len(expected)


def assert_matches_sql(
    df: DataFrame, data_dir: str, sql: str, ordered: bool = False
) -> None:
    expected = run_sql(data_dir, sql)
    assert df.columns == [column[0] for column in expected.description]
    assert_same_rows([tuple(row) for row in df.collect()], expected.fetchall(), ordered)


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def executed_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan, omitting initial plans replaced by adaptive query execution."""
    df.collect()
    plan_lines, skipped_depth = [], None
    for line in physical_plan(df).splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        if skipped_depth is None or depth < skipped_depth:
            skipped_depth = depth if "== Initial Plan ==" in line else None
            plan_lines.append(line)
    return "\n".join(plan_lines)


def capture_shuffle_rows(spark: SparkSession) -> AbstractContextManager[list[int]]:
    """Capture the shuffle write row count of each stage run in the ``with`` block. The list is populated on exit."""
    return _capture_stage_metric(spark, lambda stage: stage.shuffleWriteRecords())


def capture_rows_per_task(spark: SparkSession) -> AbstractContextManager[list[int]]:
    """Like :func:`capture_shuffle_rows`, but capture each stage's average shuffle read row count per task."""
    return _capture_stage_metric(
        spark, lambda stage: stage.shuffleReadRecords() // max(stage.numTasks(), 1)
    )


def capture_input_rows(spark: SparkSession) -> AbstractContextManager[list[int]]:
    """Like :func:`capture_shuffle_rows`, but capture the number of rows each stage read from files."""
    return _capture_stage_metric(spark, lambda stage: stage.inputRecords())


@contextmanager
def _capture_stage_metric(spark: SparkSession, figure: Callable) -> Iterator[list[int]]:
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty(60_000)
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    metrics.extend(
        figure(store.lastStageAttempt(stage_id))
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    )


def _sort_key(row: tuple) -> list:
    non_float_values = [
        (value is not None, value)
        for value in row
        if not isinstance(value, float) and value is not None
    ]
    return [
        [value is None for value in row],
        non_float_values,
        [value for value in row if isinstance(value, float)],
    ]


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-11, abs_tol=1e-13) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return type(got) is type(wanted) and got == wanted

"""Helpers for building small test inputs and comparing results."""

import json
import uuid
from collections.abc import Callable, Iterable, Sequence
from datetime import datetime
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridcast import schemas
from gridcast.model.boosting import BoostingParams

N_SERIES = len(schemas.WEATHER_COLUMNS)

# QUICK runs enough boosting rounds to learn a fleet's output; TINY only produces a minimal model.
QUICK_FIT_PARAMS = BoostingParams(rounds=10, learning_rate=0.4)
TINY_FIT_PARAMS = BoostingParams(rounds=2, learning_rate=0.4, max_depth=3)


def at(text: str) -> datetime:
    return datetime.fromisoformat(text)


def create_arrow_table(rows: Iterable[Sequence], schema: StructType) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def write_tables(
    folder: Path, streamed: Sequence[str] = (), **rows: Iterable[Sequence]
) -> str:
    """Write all input tables as Parquet. Tables in ``streamed`` get an empty directory instead."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in schemas.INPUTS.items():
        if name in streamed:
            (folder / f"{name}.parquet").mkdir()
        else:
            pq.write_table(
                create_arrow_table(rows.get(name, []), schema),
                folder / f"{name}.parquet",
            )
    return str(folder)


def pad_weather_values(*values: object) -> list:
    """Right-pad the values with 1.0 to the number of weather series."""
    return [*values, *[1.0] * (N_SERIES - len(values))]


def make_weather_row(
    unit: str, hour: str, loaded_at: str, *values: float | None
) -> tuple:
    return (unit, at(hour), at(loaded_at), *pad_weather_values(*values))


def make_response_body(*rows: Sequence) -> str:
    """Build a JSON response body from (time, *values) rows, padding the remaining series."""
    return json.dumps(
        {"data": [[time, *pad_weather_values(*values)] for time, *values in rows]}
    )


def collect_sorted_tuples(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    collected = (
        tuple(row) for row in (rows.select(*columns) if columns else rows).collect()
    )
    return sorted(
        collected, key=lambda row: [(value is not None, value) for value in row]
    )


def run_sql(folder: str, sql: str, **extra_tables: pa.Table) -> pa.Table:
    """Evaluate SQL in DuckDB over a folder of input tables."""
    with duckdb.connect() as conn:
        for name in schemas.INPUTS:
            conn.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
        for name, table in extra_tables.items():
            conn.register(name, table)
        return conn.sql(sql).to_arrow_table()


def get_physical_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


def measure_shuffle_bytes(spark: SparkSession, func: Callable, *args: object) -> int:
    """Return the shuffle bytes written by a local session while running ``func``."""
    jvm_context = spark.sparkContext._jsc.sc()

    def get_total_shuffle_bytes() -> int:
        jvm_context.listenerBus().waitUntilEmpty()
        return jvm_context.statusStore().executorSummary("driver").totalShuffleWrite()

    bytes_before = get_total_shuffle_bytes()
    func(*args)
    return get_total_shuffle_bytes() - bytes_before


def measure_spill_bytes(spark: SparkSession, func: Callable, *args: object) -> int:
    """Return the bytes spilled to disk by the jobs that ``func`` triggers."""
    context = spark.sparkContext
    tag = uuid.uuid4().hex
    context.addJobTag(tag)
    try:
        func(*args)
    finally:
        context.removeJobTag(tag)
    jvm_context = context._jsc.sc()
    tracker = context.statusTracker()
    jvm_context.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, jvm_context.statusTracker().getJobIdsForTag(tag))
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    return sum(
        jvm_context.statusStore().lastStageAttempt(stage_id).diskBytesSpilled()
        for stage_id in stage_ids
    )


def _is_inexact(data_type: pa.DataType) -> bool:
    return pa.types.is_floating(data_type) or pa.types.is_list(data_type)


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns and rows match, ignoring row order and floating-point rounding."""
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    sortable_fields = [
        field for field in actual.schema if not pa.types.is_list(field.type)
    ]
    sortable_fields.sort(key=lambda field: _is_inexact(field.type))
    sort_keys = [(field.name, "ascending") for field in sortable_fields]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        actual_col, expected_col = (
            actual[name].combine_chunks(),
            expected[name].combine_chunks(),
        )
        if pa.types.is_list(actual_col.type):
            assert actual_col.value_lengths().equals(expected_col.value_lengths()), name
            actual_col, expected_col = actual_col.flatten(), expected_col.flatten()
        assert (
            actual_col.type == expected_col.type
        ), f"{name} is {actual_col.type}, not {expected_col.type}"
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls of {name}"
            arrays = (
                column.to_numpy(zero_copy_only=False)
                for column in (actual_col, expected_col)
            )
            np.testing.assert_allclose(*arrays, rtol=1e-9, atol=1e-10, err_msg=name)
        else:
            assert actual_col.equals(
                expected_col
            ), f"{name}: {actual_col.diff(expected_col)[:500]}"

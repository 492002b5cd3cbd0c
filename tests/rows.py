"""Test helpers for building small DataFrames and collecting results."""

from datetime import datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallycast.sources.tables import SCHEMAS

START = datetime(2024, 3, 5, 23)
START_SECONDS = 1709679600


def at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def table(spark: SparkSession, schema: str, rows) -> DataFrame:
    """Create a DataFrame from rows, using Arrow to avoid starting Python workers in every test."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted by those columns."""
    selected_df = df.select(*columns) if columns else df
    return [
        tuple(row)
        for row in selected_df.coalesce(1).sort(*selected_df.columns).collect()
    ]


def apply_column_function(
    spark: SparkSession, function, data_type: str, values
) -> list:
    """Apply a column function to each value and return the results."""
    df = table(spark, f"value {data_type}", [(value,) for value in values])
    return [row[0] for row in df.coalesce(1).select(function(df.value)).collect()]


def numbers(first: int, last: int) -> str:
    return ";".join(map(str, range(first, last + 1)))


def make_flow_records(spark: SparkSession, rows) -> DataFrame:
    """Build records for the flows topic from (partition, offset, second, sensor, text) tuples."""
    records = [
        (
            "flows",
            partition,
            offset,
            at(second),
            sensor,
            None if text is None else text.encode(),
        )
        for partition, offset, second, sensor, text in rows
    ]
    return table(spark, SCHEMAS["flow_records"], records)


def deliveries(spark: SparkSession, rows) -> DataFrame:
    """Build decoded messages for the posts topic from (message_id, attempt, second, text) tuples."""
    schema = SCHEMAS["queue_messages"].replace("body binary", "message string")
    records = [
        (n, "posts", "counter", attempt, START, at(s), text)
        for n, attempt, s, text in rows
    ]
    return table(spark, schema, records)


def make_sensor_reports(spark: SparkSession, rows) -> DataFrame:
    """Build sensor reports from (sensor, slot number, reading_id, flow) tuples.

    Higher reading IDs get later report timestamps.
    """
    records = [
        (sensor, at(300 * slot), n, flow, at(n)) for sensor, slot, n, flow in rows
    ]
    return table(spark, SCHEMAS["sensor_readings"], records)


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )

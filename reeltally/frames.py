"""Small helpers for building and reusing DataFrames."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def empty_frame(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    columns = [
        lit(None).cast(field.dataType).alias(field.name)
        for field in _parse_schema(schema)
    ]
    return spark.range(1).select(columns).limit(0)


def literal_frame(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows, such as model parameters."""
    schema = _parse_schema(schema)
    if not rows:
        return empty_frame(spark, schema)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def conform_to_schema(frame: DataFrame, schema: StructType) -> DataFrame:
    """Select, order and cast columns to match the schema, filling missing columns with null."""
    existing_columns = set(frame.columns)
    return frame.select(
        [
            (col(field.name) if field.name in existing_columns else lit(None))
            .cast(field.dataType)
            .alias(field.name)
            for field in schema
        ]
    )


def compute_once(frame: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated once per row.

    Predicate pushdown inlines a projected expression into every filter that uses it, which would
    parse a line several times. Wrapping the columns in a generator acts as an optimizer barrier.
    """
    values = struct(*[column.alias(name) for name, column in columns.items()])
    return frame.select("*", inline(array(values)))


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame while several outputs are written from it. Lost blocks are recomputed."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def _parse_schema(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema

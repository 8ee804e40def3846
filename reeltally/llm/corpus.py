"""Helpers for reading corpus tables, and conventions shared by all document operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    crc32,
    isnotnull,
    lit,
    make_valid_utf8,
    max_by,
    regexp_count,
    to_json,
)

from reeltally.sources.tables import table_path

WORD = r"[^\x20\x09-\x0D]+"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``embeddings`` table without enforcing a schema."""
    return spark.read.parquet(table_path(data_dir, name))


def word_count(text: Column | str) -> Column:
    """Count words delimited by ASCII whitespace. Return 0 for null."""
    return coalesce(regexp_count(text, lit(WORD)), lit(0)).cast("long")


def sanitized_text() -> Column:
    """Return the ``text`` column with invalid UTF-8 bytes replaced by U+FFFD."""
    return make_valid_utf8("text").alias("text")


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether ``doc_id`` hashes (CRC32) to the given fold. Return false for a null id."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def quoted_columns(df: DataFrame) -> list[str]:
    """Return quoted column names that are safe to select even if they contain dots or backticks."""
    return ["`{}`".format(name.replace("`", "``")) for name in df.columns]


def row_struct(df: DataFrame) -> Column:
    """Pack all columns into a struct named ``row`` to avoid column name collisions."""
    return F.struct(quoted_columns(df)).alias("row")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that doesn't collide with an existing column."""
    existing_columns = {column.lower() for column in df.columns}
    while name in existing_columns:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing existing columns with the same names."""
    temp_col = unique_column_name(df, "fields")
    struct_df = df.withColumn(temp_col, struct)
    fields = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns(
        {field: col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def deduplicate_by_id(df: DataFrame, key: str = "doc_id") -> DataFrame:
    """Deduplicate by ``key``, keeping the row whose JSON sorts last and all rows with a null key.

    The duplicate check reads only the key column, so a table with unique keys is returned
    unchanged, without shuffling its other columns.
    """
    keyed_df = df.filter(col(key).isNotNull())
    if (
        keyed_df.groupBy(key).agg(count("*").alias("rows")).filter("rows > 1").count()
        == 0
    ):
        return df
    row = F.struct(quoted_columns(df))
    deduplicated_df = keyed_df.groupBy(key).agg(
        max_by(row, to_json(row)).alias("chosen")
    )
    return deduplicated_df.select("chosen.*").union(df.filter(col(key).isNull()))


def select_texts_with_id(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and sanitized ``text`` from documents with a non-null id."""
    return docs.filter(isnotnull("doc_id")).select(
        col("doc_id").cast("long"), sanitized_text()
    )

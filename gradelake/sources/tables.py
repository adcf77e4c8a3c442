"""Readers for Parquet tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradelake.workspace import table_path


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from a folder of tables."""
    return spark.read.parquet(table_path(tables_dir, name))


def scan_parquet(
    spark: SparkSession,
    paths: str | Sequence[str],
    glob: str | None = None,
    recursive: bool = False,
    merge_schema: bool = False,
) -> DataFrame:
    """Read many Parquet files as one table.

    ``glob`` filters file names; ``recursive`` walks sub-folders (which turns
    off partition discovery). Finding no files is an error.
    """
    reader = spark.read
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    if merge_schema:
        reader = reader.option("mergeSchema", "true")
    paths = [paths] if isinstance(paths, str) else list(paths)
    if not paths:
        raise FileNotFoundError("no Parquet paths given")
    return reader.parquet(*paths)


def with_source_path(df: DataFrame, name: str = "filename") -> DataFrame:
    """Add each row's source file path (a URI) as a column."""
    return df.withColumn(name, F.col("_metadata.file_path"))


def with_row_position(df: DataFrame, name: str = "_row_position") -> DataFrame:
    """Add a stable physical position: source file and row index within it.

    File sources read the same rows in the same order on every attempt, so the
    position survives task retries, unlike ``monotonically_increasing_id``
    over a shuffled input.
    """
    return df.withColumn(
        name,
        F.struct(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.row_index").alias("row"),
        ),
    )


def scan_csv(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: str | None = None,
    sep: str = ",",
    null_tokens: Sequence[str] = ("",),
    infer_types: bool = False,
    line_sep: str | None = None,
) -> DataFrame:
    """Read headed delimited text.

    With ``schema`` (a DDL string naming the header's columns) values are read
    with those types and the header is checked against the names; otherwise
    every column is text unless ``infer_types`` asks Spark to sample types.
    Values equal to any of ``null_tokens`` become null; text is not trimmed.
    Lines end as in any system, or only with ``line_sep``, which keeps others in the text.
    """
    reader = (
        spark.read.option("header", "true")
        .option("sep", sep)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("nullValue", null_tokens[0] if null_tokens else "")
    )
    if line_sep:
        reader = reader.option("lineSep", line_sep)
    if schema:
        reader = reader.schema(schema).option("enforceSchema", "false")
    elif infer_types:
        reader = reader.option("inferSchema", "true")
    df = reader.csv([paths] if isinstance(paths, str) else list(paths))
    extra = [t for t in null_tokens[1:]]
    if not extra:
        return df
    text = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
    return df.withColumns({c: F.when(~F.col(c).isin(*extra), F.col(c)) for c in text})


def sql_over_view(spark: SparkSession, df: DataFrame, name: str, sql: str) -> DataFrame:
    """Name ``df`` as a temporary view and run ``sql`` over it."""
    df.createOrReplaceTempView(name)
    return spark.sql(sql)

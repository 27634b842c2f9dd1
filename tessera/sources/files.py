"""Delimited text, JSON lines and plain text files.

Paths may be local or on any Hadoop file system (``hdfs://``, ``s3a://``...):
everything goes through Spark's DataFrame readers and writers.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Options shared by the delimited reader and writer: standard CSV quoting
# (a quote inside a quoted field is doubled) and no trimming of values.
_CSV_QUOTING = {"quote": '"', "escape": '"'}


def read_delimited(
    spark: SparkSession,
    path: str,
    sep: str = ",",
    encoding: str = "UTF-8",
    text_columns: Iterable[str] = (),
    schema: T.StructType | str | None = None,
) -> DataFrame:
    """Read delimited text with a header line.

    Without ``schema`` the column types are inferred by Spark (one extra pass
    over the files).  ``text_columns`` are then forced back to strings, so
    that a column which happens to hold only numbers in one delivery keeps
    its text form ('0.9167', '28,5', 'NA').  Empty fields read as null.
    """
    reader = spark.read.options(
        header=True,
        sep=sep,
        encoding=encoding,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        **_CSV_QUOTING,
    )
    if schema is not None:
        return reader.schema(schema).csv(path)
    inferred = reader.option("inferSchema", True).csv(path)
    keep = set(text_columns)
    if not keep:
        return inferred
    fields = [
        T.StructField(f.name, T.StringType(), True) if f.name in keep else f
        for f in inferred.schema.fields
    ]
    return reader.schema(T.StructType(fields)).csv(path)


def write_delimited(
    df: DataFrame,
    path: str,
    sep: str = ",",
    encoding: str = "UTF-8",
    mode: str = "errorifexists",
) -> None:
    """Write delimited text with a header; nulls and empty strings become empty fields."""
    (
        df.write.mode(mode)
        .options(
            header=True,
            sep=sep,
            encoding=encoding,
            nullValue="",
            emptyValue="",
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
            **_CSV_QUOTING,
        )
        .csv(path)
    )


def convert_format(
    spark: SparkSession,
    src: str,
    dst: str,
    target: str = "parquet",
    mode: str = "overwrite",
    sep: str = ",",
    columns: str | None = None,
) -> None:
    """Convert a delimited file with a header into Parquet or JSON lines.

    Types are inferred from the text, then cast to ``columns``, a DDL schema
    string, if given: stored types then stay the same between deliveries.  ``mode`` is Spark's save mode:
    'overwrite' replaces earlier output, 'errorifexists' fails on it.
    """
    df = read_delimited(spark, src, sep=sep)
    if columns:
        df = cast_columns(df, columns)
    df.write.mode(mode).format(target).save(dst)


def cast_columns(df: DataFrame, ddl: str) -> DataFrame:
    """Select the columns of a DDL schema string, cast to its types, in its order."""
    schema = T._parse_datatype_string(ddl)
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def write_text(values: Column, df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write one line per row holding ``values`` as text; fails if ``path`` exists."""
    df.select(values.cast("string").alias("value")).write.mode(mode).text(path)


def read_text(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file or folder, one row per line, as column ``line``."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def read_single_byte_csv(
    spark: SparkSession,
    path: str,
    encoding: str = "cp1251",
    sep: str = ",",
    text_columns: Iterable[str] = (),
) -> DataFrame:
    """Read delimited text in a legacy single-byte encoding, header and values decoded.

    The bytes are read as ISO-8859-1 (one character per byte, always
    accepted by Spark) and each string column is translated to the legacy
    encoding's characters in the JVM; column names are decoded the same way.
    """
    from tessera.functions.charsets import decode_header, decode_single_byte

    raw = read_delimited(spark, path, sep=sep, encoding="ISO-8859-1", text_columns=text_columns)
    return raw.select(
        [
            (decode_single_byte(F.col(f"`{f.name}`"), encoding) if isinstance(f.dataType, T.StringType)
             else F.col(f"`{f.name}`")).alias(decode_header(f.name, encoding))
            for f in raw.schema.fields
        ]
    )

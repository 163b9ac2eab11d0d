"""Reading and writing the raw and prepared tables.

Every reader takes the folder that holds the tables; nothing here names a
fixed location.  Floating NaN values are turned into nulls on request so that
downstream aggregates treat them as missing, as the exports intend.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, FloatType, StringType, StructField, StructType

from riskloom.session import configure


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Load a Parquet dataset; filters and projections reach the scan.

    The session gets the library's defaults first (only those it lacks), so a
    job called on a bare session still runs with adaptive execution and with
    the package importable by its Python workers.
    """
    configure(spark)
    return spark.read.parquet(path)


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Load table ``name`` from the folder ``base``."""
    return read_parquet(spark, table_path(base, name))


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    columns: list[str] | None = None,
    limit: int | None = None,
    sep: str = ",",
) -> DataFrame:
    """Header CSV with a declared or inferred schema.

    A leading unnamed index column (as written by tools that save the row
    position) is dropped.  ``columns`` keeps a subset; ``limit`` caps rows and
    is meant for previews only.
    """
    reader = spark.read.option("header", True).option("escape", '"').option("sep", sep)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    df = reader.csv(path)
    index_like = [c for c in df.columns if c in ("_c0", "Unnamed: 0", "")]
    if index_like:
        df = df.drop(*index_like)
    if columns:
        df = df.select(*columns)
    if limit is not None:
        df = df.limit(limit)
    return df


def read_json_records(spark: SparkSession, path: str, field: str | None = None,
                      schema: StructType | None = None) -> DataFrame:
    """JSON documents whose top-level ``field`` holds an array of records.

    With the ``schema`` of a record, files hold one document a line, as
    ``write_json_records`` writes them, and can be split between tasks;
    without it, each file is one document and types are inferred.
    """
    if schema is not None and field is not None:
        documents = spark.read.schema(StructType().add(field, ArrayType(schema))).json(path)
    else:
        documents = spark.read.option("multiLine", True).json(path)
    return documents if field is None else documents.select(F.inline(F.col(field)))


def write_json_records(df: DataFrame, path: str, field: str, key: Column, per_document: int = 1000) -> None:
    """Rows as JSON documents, one a line, each with about ``per_document`` records in a list named ``field``.

    ``key`` deals the rows to documents, so it should differ between rows.
    """
    documents = max(1, -(-df.count() // per_document))
    dealt = df.select(F.struct(*df.columns).alias("record"), F.pmod(F.xxhash64(key), F.lit(documents)).alias("document"))
    lists = dealt.groupBy("document").agg(F.collect_list("record").alias(field)).select(field)
    lists.write.option("ignoreNullFields", False).json(path)


CSV_FORMAT = {"header": True, "quote": '"', "escape": '"', "nullValue": "\\N", "lineSep": "\n", "encoding": "UTF-8",
              "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def export_csv(df: DataFrame, path: str) -> None:
    """CSV with a header that ``import_csv`` loads without changing a value.

    Null is written as \\N.  In text, a backslash is written twice and line
    ends as \\n and \\r, so each row stays on one line and large files can be
    split between tasks.  An empty text is written as two quotes.
    """
    escaped = {}
    for f in df.schema.fields:
        if isinstance(f.dataType, StringType):
            text = F.replace(F.col(f"`{f.name}`"), F.lit("\\"), F.lit("\\\\"))
            text = F.replace(F.replace(text, F.lit("\n"), F.lit("\\n")), F.lit("\r"), F.lit("\\r"))
            escaped[f.name] = text
    df.withColumns(escaped).write.options(**CSV_FORMAT, emptyValue='""').csv(path)


def import_csv(spark: SparkSession, path: str, schema: StructType, rejected: str | None = None) -> DataFrame:
    """Loads what ``export_csv`` wrote, with the types of ``schema``.

    With ``rejected``, a column of that name holds the whole line wherever a
    line does not fit the schema, and null elsewhere.  Without it, such a line
    raises an error.
    """
    reader = spark.read.options(**CSV_FORMAT, emptyValue="", enforceSchema=False)
    fields = StructType([StructField(f.name, f.dataType) for f in schema.fields])
    if rejected is None:
        df = reader.option("mode", "FAILFAST").schema(fields).csv(path)
    else:
        df = reader.option("columnNameOfCorruptRecord", rejected).schema(fields.add(rejected, "string")).csv(path)
    plain = {}
    for f in schema.fields:
        if isinstance(f.dataType, StringType):
            # Between doubled backslashes, a single one can only start a line end.
            parts = F.transform(F.split(F.col(f"`{f.name}`"), r"\\\\", -1), lambda x: F.replace(
                F.replace(x, F.lit("\\n"), F.lit("\n")), F.lit("\\r"), F.lit("\r")))
            plain[f.name] = F.array_join(parts, "\\")
    return df.withColumns(plain)


def write_csv(df: DataFrame, path: str, sep: str = ",", mode: str = "overwrite") -> None:
    df.write.mode(mode).option("header", True).option("sep", sep).csv(path)


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> None:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_json(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    df.write.mode(mode).json(path)


def nan_as_null(c: Column) -> Column:
    """Null for NaN, the value otherwise."""
    return F.when(F.isnan(c), F.lit(None)).otherwise(c)


def nan_to_null(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Replace NaN by null in floating columns (all of them by default)."""
    floating = [f.name for f in df.schema.fields if isinstance(f.dataType, (DoubleType, FloatType))]
    targets = [c for c in (cols if cols is not None else floating) if c in floating]
    if not targets:
        return df
    return df.withColumns({c: nan_as_null(F.col(c)) for c in targets})

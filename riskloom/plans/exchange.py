"""Exchange of tables with other tools: the loan book as CSV, the recipes as JSON documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.session import output_dir
from riskloom.sources.tables import export_csv, import_csv, read_json_records, read_table, write_json_records

LOAN_COLUMNS = ["id", "loan_amnt", "term", "int_rate", "emp_title", "annual_inc", "issue_d", "loan_status", "desc",
                "title", "dti", "revol_util"]


def loan_csv_import(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Writes the distinct rows of the raw loan table as CSV and loads main columns from those files, unchanged.

    The files go to ``path``, by default a new folder under the shared
    checkpoint folder.  A line that does not fit the table's types stops the load.
    """
    path = path or output_dir(spark, "loan_csv", base)
    loans = read_table(spark, base, "loan_book").distinct()
    export_csv(loans, path)
    return import_csv(spark, path, loans.schema).select(*LOAN_COLUMNS)


def recipe_json_import(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Writes the distinct recipes, without embeddings, as JSON documents with a ``recipes`` list and loads them again."""
    path = path or output_dir(spark, "recipe_json", base)
    recipes = read_table(spark, base, "recipes").distinct().drop("embedding")
    write_json_records(recipes, path, "recipes", F.col("recipe_id"))
    return read_json_records(spark, path, "recipes", recipes.schema)

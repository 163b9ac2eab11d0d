"""Cleaning a corpus for training: quality, near copies, benchmark passages, secrets, then tokens.

Each stage takes (spark, docs, sf_dir), where ``docs`` is what the stage before
kept, and returns the rows that go on with the columns of ``documents``.  The
last one returns the encoded corpus.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.columns import stored
from riskloom.llm.leaks import with_leaks
from riskloom.llm.near_duplicates import near_duplicates
from riskloom.llm.pieces import PieceTokenizer, default_model, with_pieces
from riskloom.llm.quality import fit_on_labels, with_quality
from riskloom.llm.secret_scan import with_secrets
from riskloom.sources.tables import read_table


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the quality classifier rejects."""
    model = fit_on_labels(docs, read_table(spark, sf_dir, "labels"))
    return with_quality(docs, model).filter("score >= 0.5").select(*docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates, the one with the smallest id; repeated rows count as copies."""
    found = near_duplicates(docs)
    dropped = found.filter("doc_id <> component_id").select("doc_id").distinct()
    kept = docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
    repeated = found.filter("doc_id = component_id").groupBy("doc_id").count().filter("count > 1").select("doc_id")
    # Rows that share their id are few; only they are compared as whole rows.
    return kept.join(repeated, "doc_id", "left_anti").select(*docs.columns).unionByName(
        kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"]).select(*docs.columns))


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a passage of a benchmark item."""
    return with_leaks(docs, read_table(spark, sf_dir, "benchmark")).filter("leaked_words = 0").select(*docs.columns)


def secrets_masked(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces every secret by ``[secret]``; the documents stay."""
    found = with_secrets(docs)
    # Overlapping spans of several kinds are cut out once, from left to right.
    start = F.struct(F.lit("").alias("text"), F.lit(0).cast("long").alias("at"))
    masked = F.aggregate(
        F.array_sort("secrets", lambda a, b: (a["start"] - b["start"]).cast("int")), start,
        lambda done, s: F.when(s["start"] < done["at"], F.struct(done["text"].alias("text"), F.greatest(done["at"], s["end"]).alias("at"))).otherwise(
            F.struct(F.concat(done["text"], F.substring(F.col("text"), (done["at"] + 1).cast("int"), (s["start"] - done["at"]).cast("int")), F.lit("[secret]")).alias("text"), s["end"].alias("at"))),
        lambda done: F.concat(done["text"], F.substring(F.col("text"), (done["at"] + 1).cast("int"), F.length("text"))))
    clean = F.when(F.size("secrets") > 0, masked).otherwise(F.col("text"))
    return found.withColumn("text", clean).withColumn("n_chars", F.when(F.size("secrets") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))).select(*docs.columns)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, packed as little-endian 32-bit integers, with their number."""
    coded = with_pieces(docs.select("doc_id", "lang", "source", "text"), PieceTokenizer.from_file(default_model()))
    return coded.select("doc_id", "lang", "source", F.expr("octet_length(piece_ids) div 4").alias("n_tokens"), "piece_ids")


STAGES = [
    ("quality", good_quality),
    ("near duplicates", one_of_each),
    ("benchmark decontamination", without_benchmarks),
    ("secrets", secrets_masked),
    ("tokens", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to ``documents``; each stage's rows are written and read again by the next."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

"""Benchmark decontamination: finds benchmark passages inside documents with a prefix-filtered set join.

A benchmark item is cut into windows of ten consecutive words (a shorter item
is one window).  A document can hold a window only if it holds its rarest
word, so that word alone is the prefix that has to be joined: documents are
read as (word, position), and the rarity of benchmark words is counted over
the whole corpus first.  Positions and lengths rule out places where the
window would start before the text or end after it; what is left is compared
word by word.  Everything is a DataFrame operation inside Spark's JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.llm.columns import stored
from riskloom.sources.tables import read_table

WINDOW = 10
#: Most row ids (some 50 bytes each) that are sent to every task.
BROADCAST_ROWS = 1_000_000
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: ASCII other than digits and letters stands between words; all other characters belong to them.
_BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def word_array(text: Column) -> Column:
    """Words of a text with A-Z in lower case; an empty array for null."""
    lowered = F.translate(F.coalesce(text.cast("string"), F.lit("")), _UPPER, _LOWER)
    return F.array_remove(F.split(lowered, _BETWEEN), "")


def item_windows(items: DataFrame, item_id: str, text: str, size: int = WINDOW) -> DataFrame:
    """Distinct (item, words) windows of ``size`` consecutive words; an item with fewer words, but not none, is one window."""
    n = F.size("words")
    return (
        items.select(F.col(item_id).cast("string").alias("item"), word_array(F.col(text)).alias("words"))
        .filter(n > 0)
        .select("item", "words", F.explode(F.sequence(F.lit(1), F.greatest(n - size + 1, F.lit(1)))).alias("at"))
        .select("item", F.slice("words", F.col("at"), size).alias("window"))
        .distinct()
    )


def find_windows(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id",
                 item_text: str = "text", size: int = WINDOW) -> DataFrame:
    """One row for every place where a window of an item stands in a document: (row_id, start, length, items).

    ``row_id`` identifies a document by id and text, so that repeated ids stay
    apart and repeated rows count as one.  Starts count words from 0.
    """
    windows = stored(item_windows(items, item_id, item_text, size).groupBy("window").agg(F.collect_set("item").alias("items")), "windows")
    numbered = docs.select(row_id(doc_id, text), word_array(F.col(text)).alias("words"))
    # The length is taken before the words are laid out, or each of them would carry the whole array along.
    words = numbered.withColumn("n", F.size("words")).select("row_id", "n", F.posexplode("words").alias("at", "word"))

    # Rarity over the whole corpus of every word that some window holds.
    vocabulary = windows.select(F.explode("window").alias("word")).distinct()
    counts = words.join(vocabulary, "word").groupBy("word").agg(F.count(F.lit(1)).alias("held"))
    rarest = (
        windows.select("window", "items", F.posexplode("window").alias("offset", "word"))
        .join(counts, "word", "left")
        .groupBy("window")
        .agg(F.min(F.struct(F.coalesce("held", F.lit(0)).alias("held"), "word", "offset")).alias("least"), F.first("items").alias("items"))
        .filter("least.held > 0")
        .select("window", "items", F.size("window").alias("length"), F.col("least.word").alias("word"), F.col("least.offset").alias("offset"))
    )
    rarest = stored(rarest, "prefixes")

    start = F.col("at") - F.col("offset")
    places = words.join(rarest.select("word", "offset", "length", F.xxhash64("window").alias("window_id")), "word").filter(
        (start >= 0) & (start + F.col("length") <= F.col("n")))
    places = stored(places.select("row_id", start.alias("start"), "length", "window_id").distinct(), "places")
    # Only documents with a place are read again; their ids go to all tasks if they are few enough to hold in memory.
    ids = places.select("row_id").distinct()
    read = numbered.join(F.broadcast(ids) if ids.count() <= BROADCAST_ROWS else ids, "row_id", "left_semi")
    held = read.join(places, "row_id").select(
        "row_id", "start", "length", F.slice("words", F.col("start") + 1, F.col("length")).alias("window"))
    return held.distinct().join(rarest.select("window", "items"), "window").select("row_id", "start", "length", "items")


def row_id(doc_id: str, text: str) -> Column:
    """Identifies a document row by its id and text."""
    return F.struct(F.col(doc_id).cast("string").alias("id"), F.xxhash64(F.col(text)).alias("text")).alias("row_id")


def leak_counts(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id",
                item_text: str = "text", size: int = WINDOW) -> DataFrame:
    """(row_id, leaked_words, leaked_items) of each document that holds a window of an item."""
    found = find_windows(docs, items, doc_id, text, item_id, item_text, size)
    # Occurrences overlap: each adds only the words after the furthest end so far.
    earlier = Window.partitionBy("row_id").orderBy("start", "length").rowsBetween(Window.unboundedPreceding, -1)
    end = F.col("start") + F.col("length")
    added = F.greatest(end - F.greatest(F.col("start"), F.coalesce(F.max(end).over(earlier), F.lit(0))), F.lit(0))
    return found.select("row_id", "items", added.alias("added")).groupBy("row_id").agg(
        F.sum("added").alias("leaked_words"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("leaked_items"))


def with_leaks(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id",
               item_text: str = "text", size: int = WINDOW) -> DataFrame:
    """``docs`` with ``leaked_words`` (words inside any occurrence of a window) and ``leaked_items`` (sorted ids of the items found).

    Documents without a match, also null and empty ones, have 0 and an empty
    array.  Existing columns of these names are replaced.
    """
    return _attach(docs.drop("leaked_words", "leaked_items").withColumn("_row", row_id(doc_id, text)),
                   leak_counts(docs, items, doc_id, text, item_id, item_text, size))


def _attach(rows: DataFrame, counts: DataFrame) -> DataFrame:
    kept = [F.col(f"`{c}`") for c in rows.columns if c != "_row"]
    return rows.join(counts.withColumnRenamed("row_id", "_row"), "_row", "left").select(
        *kept, F.coalesce("leaked_words", F.lit(0)).alias("leaked_words"), F.coalesce("leaked_items", F.array().cast("array<string>")).alias("leaked_items"))


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark passages in every document: words hit, items found and whether the document is contaminated."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    lengths = docs.select("doc_id", row_id("doc_id", "text").alias("_row"), F.size(word_array(F.col("text"))).cast("long").alias("n_words"))
    return _attach(lengths, leak_counts(docs, read_table(spark, sf_dir, "benchmark"))).select(
        "doc_id",
        "n_words",
        F.col("leaked_words").cast("long").alias("n_hit"),
        F.size("leaked_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("leaked_items", ","), 256).alias("items_sha256"),
        (F.col("leaked_words") > 0).alias("contaminated"),
    )

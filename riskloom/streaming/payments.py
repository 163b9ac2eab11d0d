"""Structured Streaming jobs over the loan servicing feed.

The feed is read as a file stream.  Redelivered copies share a payment id.  A
copy never changes which record is the latest, and each key keeps the ids of
its records, so neither copies nor restarts count a record twice and the stream
itself needs no state.  Each micro-batch is reduced to the latest record per key
and written as ``changes/v=<batch id>`` with
``foreachBatch``; a batch that is replayed after a failure rewrites the same
folder.  Once the feed is drained, all changes since the last version of the
keyed table are merged into it at once, as version ``v=<last batch id>``.  The
table is so rewritten once for each run, not for each batch, and a run that
stopped before the merge leaves its changes to the next one.  Readers always
take the highest complete version.

Checkpoints and tables live under the cluster's shared ``spark.checkpoint.dir``;
folders are listed through the Hadoop FileSystem API, so the same code works
on a local disk, HDFS or an object store.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskloom.session import checkpoint_dir, configure

RECORD_FIELDS = ["payment_id", "due_month", "received_at", "amount", "status"]
#: Size of the new files that one micro-batch takes in; a larger file is a batch of its own.
BATCH_BYTES = 256 << 20


def _hadoop_path(spark: SparkSession, path: str):
    """(FileSystem, Path) of ``path`` under the session's Hadoop configuration."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _hadoop_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def feed_stream(spark: SparkSession, path: str, schema: StructType, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """The payment feed at ``path`` (a Parquet file or folder) as a streaming DataFrame."""
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes)
    if is_folder(spark, path):
        return reader.parquet(path)
    folder, name = path.rstrip("/").rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(folder)


def _work_dir(spark: SparkSession, job: str, source: str) -> str:
    tag = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:12]
    # Tables without the ids of their records, and checkpoints with state, lie one level higher and are not continued.
    return "/".join([checkpoint_dir(spark).rstrip("/"), job, "by_id", tag])


def versions(spark: SparkSession, table: str) -> list[int]:
    """Complete versions (folders ``v=<batch>`` holding a ``_SUCCESS`` marker) of a merged table."""
    fs, p = _hadoop_path(spark, table)
    if not fs.exists(p):
        return []
    jvm = spark.sparkContext._jvm
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if name.startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            out.append(int(name[2:]))
    return sorted(out)


def latest_version(spark: SparkSession, table: str) -> DataFrame | None:
    vs = versions(spark, table)
    return spark.read.parquet(f"{table}/v={vs[-1]}") if vs else None


def latest_records(df: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    """Per key the record with the largest ``order``, the distinct ids of all its records and their number.

    ``df`` holds single records or earlier results of this function.
    """
    rec = F.struct(*[F.col(c) for c in RECORD_FIELDS if c not in key])
    ids = F.array_distinct(F.flatten(F.collect_list("payment_ids"))) if "payment_ids" in df.columns else F.collect_set("payment_id")
    return df.groupBy(*key).agg(F.max_by(rec, F.struct(*[F.col(c) for c in order])).alias("r"), ids.alias("payment_ids")).select(
        *key, "r.*", "payment_ids", F.size("payment_ids").cast("bigint").alias("n_records"))


def merge_changes(spark: SparkSession, changes: str, table: str, key: list[str], order: list[str]) -> None:
    """Merges the changes of all batches after the table's last version into a new version."""
    done = versions(spark, table)[-1:]
    new = [v for v in versions(spark, changes) if v > max(done, default=-1)]
    if new:
        parts = spark.read.parquet(*[f"{changes}/v={v}" for v in new])
        for v in done:
            parts = parts.unionByName(spark.read.parquet(f"{table}/v={v}"))
        # A single batch has one record per key already.
        merged = parts if len(new) + len(done) == 1 else latest_records(parts, key, order)
        merged.write.mode("overwrite").parquet(f"{table}/v={new[-1]}")


def run_keyed_upsert(spark: SparkSession, source: str, job: str, key: list[str], order: list[str],
                     prepare=None, batch_bytes: int = BATCH_BYTES) -> str:
    """Stream the feed into a table keyed by ``key``; returns the table folder once the feed is drained."""
    configure(spark)
    work = _work_dir(spark, job, source)
    table, changes = f"{work}/table", f"{work}/changes"
    schema = spark.read.parquet(source).schema
    stream = feed_stream(spark, source, schema, batch_bytes)
    if prepare is not None:
        stream = prepare(stream)
    # Batches reach ``write`` as they are read, so columns that are not needed are left out here.
    stream = stream.select(*dict.fromkeys([*key, *order, *RECORD_FIELDS]))

    def write(batch: DataFrame, batch_id: int) -> None:
        latest_records(batch, key, order).write.mode("overwrite").parquet(f"{changes}/v={batch_id}")

    query = (stream.writeStream.foreachBatch(write).option("checkpointLocation", f"{work}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    merge_changes(spark, changes, table, key, order)
    return table


def _read_table(spark: SparkSession, table: str, schema: str) -> DataFrame:
    df = latest_version(spark, table)
    return df.drop("payment_ids") if df is not None else spark.createDataFrame([], schema)


def payment_status_upsert(spark: SparkSession, base: str) -> DataFrame:
    """Current status per loan: its latest record (by received time, then payment id) and record count."""
    source = f"{base.rstrip('/')}/loan_payments.parquet"
    table = run_keyed_upsert(spark, source, "payment_status", ["loan_id"], ["received_at", "payment_id"],
                             prepare=lambda s: s.filter(F.col("received_at").isNotNull()))
    d = _read_table(spark, table, "loan_id string, payment_id bigint, due_month date, received_at timestamp, "
                                  "amount double, status string, n_records bigint")
    return d.select("loan_id", "payment_id", "due_month", "received_at", "amount", "status", "n_records")


def late_limit(due_month: Column, days: int = 60) -> Column:
    """Latest accepted arrival: the end of the due month plus ``days``, as a timestamp."""
    return F.date_add(F.last_day(due_month), days + 1).cast("timestamp")


def counted_records(spark: SparkSession, base: str) -> DataFrame:
    """The record that counts for each (loan, due month): the latest arrival, corrections applied."""
    source = f"{base.rstrip('/')}/loan_payments.parquet"
    table = run_keyed_upsert(spark, source, "payment_monthly", ["loan_id", "due_month"], ["received_at", "payment_id"])
    d = _read_table(spark, table, "loan_id string, due_month date, payment_id bigint, received_at timestamp, "
                                  "amount double, status string, n_records bigint")
    return d.withColumn("late", F.col("received_at") > late_limit(F.col("due_month")))


def late_records(spark: SparkSession, base: str) -> DataFrame:
    """Side table: counted records that arrived more than 60 days after their due month ended."""
    return counted_records(spark, base).filter("late")


def late_table_path(spark: SparkSession, base: str) -> str:
    """Where the side table of late records of the feed in ``base`` is written."""
    return _work_dir(spark, "payment_monthly", f"{base.rstrip('/')}/loan_payments.parquet") + "/late_records"


def payment_monthly_totals(spark: SparkSession, base: str) -> DataFrame:
    """Monthly collected totals from the feed, corrections applied and very late records set aside.

    Event time is the due month.  The counted record of a (loan, month) that
    arrived more than 60 days after the month ended is written to a side
    table (``late_table_path``) and excluded from the totals.
    """
    d = counted_records(spark, base)
    d.filter("late").drop("late").write.mode("overwrite").parquet(late_table_path(spark, base))
    used = ~F.col("late")
    return d.groupBy("due_month").agg(
        F.count_if(used).alias("loans"),
        F.coalesce(F.sum(F.when(used, F.col("amount"))), F.lit(0.0)).alias("collected"),
        F.count_if(used & (F.col("amount") < 0)).alias("reversals"),
        F.count_if(used & (F.col("status") != "Current")).alias("behind"),
        F.count_if(F.col("late")).alias("late_dropped"))

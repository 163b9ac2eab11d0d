"""Spark session settings used by the library's jobs.

The jobs express their work with the DataFrame API and rely on Catalyst and
adaptive query execution for physical choices.  ``configure`` only sets
defaults that are unset, so a cluster's own settings always win.
"""

from __future__ import annotations

import hashlib
import io
import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # RocksDB keeps the state of streams off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply library defaults that the session does not already set."""
    conf = spark.conf
    for key, value in DEFAULTS.items():
        if conf.get(key, None) is None:
            conf.set(key, value)
    checkpoint_dir(spark)
    ship_package(spark)
    return spark


def local_session(cpus: int = 8, shuffle_partitions: int = 8, app: str = "riskloom") -> SparkSession:
    """A local session for development and tests, with the UI off."""
    spark = (
        SparkSession.builder.master(f"local[{cpus}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    configure(spark)
    checkpoint_dir(spark)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in spark.checkpoint.dir, registered for ``checkpoint()``.

    When the setting is unset, a local session gets a fresh folder under the
    system temporary directory.  On a cluster that folder would be out of the
    other machines' sight, so there the setting is required.
    """
    registered = spark.sparkContext.getCheckpointDir()
    if registered:
        return registered
    found = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get("spark.checkpoint.dir")
    if not found:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        found = tempfile.mkdtemp(prefix="riskloom-ckpt-")
        spark.conf.set("spark.checkpoint.dir", found)
    spark.sparkContext.setCheckpointDir(found)
    return found


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers, once per Spark application.

    Vectorised UDFs defined in the package are pickled by reference, so the
    executors must be able to import it.  A cluster normally installs it or
    passes it with ``--py-files``; when that was not done, the package is
    zipped in memory, written once into the shared checkpoint folder (named by
    its content hash) and added with ``addPyFile``, which every executor
    fetches from there.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    _SHIPPED.add(app)
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    root = os.path.dirname(pkg_dir)
    name = os.path.basename(pkg_dir)
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in sorted(os.walk(pkg_dir)):
            for f in sorted(files):
                if f.endswith(".py"):
                    full = os.path.join(folder, f)
                    zf.write(full, os.path.relpath(full, root))
    data = buf.getvalue()
    digest = hashlib.sha1(data).hexdigest()[:16]
    target = f"{checkpoint_dir(spark).rstrip('/')}/code/{name}-{digest}.zip"
    jvm = sc._jvm
    path = jvm.org.apache.hadoop.fs.Path(target)
    fs = path.getFileSystem(sc._jsc.hadoopConfiguration())
    if not fs.exists(path):
        out = fs.create(path, True)
        out.write(bytearray(data))
        out.close()
    sc.addPyFile(target)


def output_dir(spark: SparkSession, job: str, base: str) -> str:
    """Default folder for a job's persisted outputs: under the shared checkpoint folder, a new one for each run.

    Results are read lazily, so a later run must not write over the folder of
    an earlier one.
    """
    tag = hashlib.sha1(base.rstrip("/").encode()).hexdigest()[:12]
    return f"{checkpoint_dir(spark).rstrip('/')}/outputs/{job}/{tag}/{uuid.uuid4().hex}"

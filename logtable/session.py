"""Session settings the library relies on, and where jobs keep their state."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# JSON payloads may repeat a member name; the last occurrence wins, also inside
# nested objects that are parsed into variants.
JSON_SETTINGS = {"spark.sql.variant.allowDuplicateKeys": "true"}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the SQL settings the JSON functions need; safe to call repeatedly.

    Also ships this package's functions to Python workers by value, so user
    handlers and pandas UDFs run on executors without the package installed.
    """
    for key, value in JSON_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    _ship_package_by_value()
    return spark


def _ship_package_by_value() -> None:
    import logtable
    from pyspark import cloudpickle

    if logtable.__name__ not in cloudpickle.list_registry_pickle_by_value():
        cloudpickle.register_pickle_by_value(logtable)


def build_session(app_name: str = "logtable", master: str | None = None,
                  shuffle_partitions: int | None = None, partition_mb: int = 256) -> SparkSession:
    """A session for command-line runs and tests.

    On a cluster, master and resources come from spark-submit; only the SQL
    settings below are added. ``shuffle_partitions`` is the initial count for
    each exchange: size it to the largest shuffle divided by
    ``partition_mb`` (for example 40 000 for 10 TB shuffled); adaptive
    execution then coalesces small partitions towards ``partition_mb`` and
    splits skewed ones, so one hot key does not become one huge task.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", f"{partition_mb}m")
               .config("spark.sql.files.maxPartitionBytes", f"{partition_mb}m")
               .config("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")
               .config("spark.sql.streaming.stateStore.providerClass",
                       "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in JSON_SETTINGS.items():
        builder = builder.config(key, value)
    return configure(builder.getOrCreate())


def _is_local(spark: SparkSession) -> bool:
    return (spark.conf.get("spark.master", "") or "").startswith("local")


def work_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and written tables.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a local session without one gets a fresh folder of its own; a cluster
    session must name a shared folder, since executors may be lost and a
    machine-local folder would not survive that.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:  # sessions without a SparkContext handle (Spark Connect)
            root = None
    if not root:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for this job")
        root = tempfile.mkdtemp(prefix="logtable-")
        try:
            spark.sparkContext.setCheckpointDir(root)
            root = spark.sparkContext.getCheckpointDir() or root
        except Exception:
            pass
    return root


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the work root for one job run."""
    root = work_root(spark)
    if root.startswith("file:"):
        root = root[len("file:"):]
    path = os.path.join(root, "jobs", f"{name}-{uuid.uuid4().hex[:12]}")
    return path

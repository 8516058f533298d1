"""Reading input tables and keeping intermediate ones in the shared folder."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from logtable.session import _ship_package_by_value as ship_by_value
from logtable.session import work_root

DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read(spark: SparkSession, base: str, name: str) -> DataFrame:
    """The Parquet table ``name`` under folder ``base``."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def new_folder(spark: SparkSession, name: str) -> str:
    """A path under ``spark.checkpoint.dir`` that nothing uses yet."""
    return f"{work_root(spark).rstrip('/')}/llm/{name}-{uuid.uuid4().hex}"


@contextmanager
def without_shuffle_files(spark: SparkSession) -> Iterator[None]:
    """Queries that run within drop their shuffle files once they end."""
    before = spark.conf.get(DROP_SHUFFLES, "false")
    spark.conf.set(DROP_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(DROP_SHUFFLES, before)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under ``spark.checkpoint.dir`` and read it back.

    This cuts the lineage, so a lost executor costs a reread and not a
    recomputation, and it fixes values such as partition numbers that a second
    computation could change. The folder is new for each call. The shuffle files
    behind ``df`` are dropped once it is written, since nothing reads them again.
    """
    spark = df.sparkSession
    path = new_folder(spark, name)
    with without_shuffle_files(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def stored_for_now(df: DataFrame, name: str, key: str | None = None) -> Iterator[DataFrame]:
    """As ``stored``, for large tables that only the steps within the ``with`` block read; the folder is then removed.

    With ``key``, rows stay dealt by that column, so that joins and groups on it
    don't move them again.
    """
    spark = df.sparkSession
    path, table = new_folder(spark, name), f"{name}_{uuid.uuid4().hex}"
    try:
        with without_shuffle_files(spark):
            if key is None:
                df.write.parquet(path)
            else:
                parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
                df.repartition(parts, key).write.bucketBy(parts, key).option("path", path).format("parquet").saveAsTable(table)
        yield spark.read.schema(df.schema).parquet(path) if key is None else spark.table(table)
    finally:
        if key is not None:
            spark.sql(f"DROP TABLE IF EXISTS {table}")
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """The vocabulary file ``name`` from ``folder`` (default: ``$TOKENIZER_DIR``).

    It is read where the job is built and travels to the executors inside the
    task, since they need not share a folder with the driver.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def ship_package() -> None:
    """Let Python workers run this package's functions where they can't import it.

    Workers find the package in ``PYTHONPATH`` or the working directory and then
    keep what they have learnt about words from task to task. Elsewhere the
    functions travel with each task.
    """
    here = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    if here not in [*map(os.path.abspath, os.environ.get("PYTHONPATH", "").split(os.pathsep)), os.getcwd()]:
        ship_by_value()

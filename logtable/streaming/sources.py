"""Topic streams: a Kafka subscription, or capture files arriving in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from logtable.session import configure
from logtable.sources.records import RECORD_SCHEMA, from_kafka


def read_topic_stream(spark: SparkSession, path: str, fmt: str = "parquet",
                      schema: T.StructType = RECORD_SCHEMA,
                      max_files_per_trigger: int | None = None,
                      options: dict[str, str] | None = None) -> DataFrame:
    """A streaming DataFrame of records.

    ``fmt="kafka"`` subscribes to a cluster (``options`` carry
    ``kafka.bootstrap.servers`` and ``subscribe``) and yields Kafka's record
    columns. Otherwise files of ``fmt`` landing under ``path`` (in any
    sub-folder) are read with the declared ``schema``, oldest first,
    ``max_files_per_trigger`` per micro-batch.
    """
    configure(spark)
    if fmt == "kafka":
        r = spark.readStream.format("kafka")
        for k, v in (options or {}).items():
            r = r.option(k, v)
        return from_kafka(r.load())
    r = spark.readStream.format(fmt).schema(schema).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", str(max_files_per_trigger))
    for k, v in (options or {}).items():
        r = r.option(k, v)
    return r.load(path)

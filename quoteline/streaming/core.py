"""Shared pieces of the streaming jobs.

Streams read an extract's files as they arrive (the Parquet file source) and
keep a result current through ``foreachBatch``. A micro-batch takes files by
their size, not by their number: each one opens and saves the state of all
partitions, so many small files must not mean as many batches. It writes only
the rows it changed, to a folder named after the batch, so writing costs the
batch's own size, never that of the result. The current result is the newest
row of each key, one grouped aggregate at read time. Spark's checkpoint keeps
track of finished batches: after a stop it runs the unfinished one again,
which replaces that batch's folder.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quoteline.sources.schemas import SCHEMAS

# Most that a micro-batch reads; a larger file is a batch of its own.
BATCH_BYTES = 1 << 30


def read_stream(spark: SparkSession, source: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream the files of extract ``name``, up to BATCH_BYTES or ``files_per_batch`` files at a time.

    ``source`` is either a folder holding only that extract's files, or the
    folder of all extracts, in which case the files named ``<name>.parquet``
    are picked out with a glob filter.
    """
    limit = ("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", BATCH_BYTES)
    reader = spark.readStream.schema(SCHEMAS[name]).option(*limit)
    table_dir = os.path.join(source, f"{name}.parquet")
    if os.path.isdir(table_dir):
        return reader.parquet(table_dir)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(source)


def write_batches(folder: str, keys: list[str], every: int = 50):
    """A ``foreachBatch`` function that writes each batch's rows to a folder of its own.

    A batch that is run again replaces its folder. Every ``every``-th batch
    holds the newest row of all keys so far, so reads start there.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        rows = batch
        if (batch_id + 1) % every == 0:
            earlier = _batches(batch.sparkSession, folder, batch.schema, every, batch_id)
            rows = _newest(earlier.unionByName(batch.withColumn("batch", F.lit(batch_id))), keys)
        rows.write.mode("overwrite").parquet(os.path.join(folder, f"batch={batch_id}"))

    return apply


def _batches(spark: SparkSession, folder: str, schema, every: int, before: int | None = None) -> DataFrame:
    """Rows of the batches (before ``before``), from the last one that is complete and holds all keys."""
    schema = T.StructType([*schema.fields, T.StructField("batch", T.IntegerType())])
    try:
        rows = spark.read.schema(schema).option("basePath", folder).parquet(folder)
    except AnalysisException as problem:
        if problem.getCondition() != "PATH_NOT_FOUND":
            raise
        rows = spark.createDataFrame([], schema)
    if before is not None:
        rows = rows.where(F.col("batch") < before)
    # A batch is complete once a later one has begun.
    last = rows.agg(F.max("batch")).first()[0] or 0
    return rows.where(F.col("batch") >= last // every * every - 1)


def _newest(rows: DataFrame, keys: list[str]) -> DataFrame:
    values = [c for c in rows.columns if c not in (*keys, "batch")]
    newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch")).alias("row"))
    return newest.select(*keys, *[F.col(f"row.{c}").alias(c) for c in values])


def latest_per_key(spark: SparkSession, folder: str, keys: list[str], schema: str, every: int = 50) -> DataFrame:
    """The newest row of every key (NULL is a key value of its own)."""
    return _newest(_batches(spark, folder, T.StructType.fromDDL(schema), every), keys)


def run_to_end(query_writer, checkpoint: str) -> None:
    """Start a stream that processes everything available, then stops."""
    query = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error

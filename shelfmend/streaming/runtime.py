"""Reading catalog tables as streams and writing stream results exactly once.

Two sink shapes are used:

* append-only results (keys, pieces, relinked rows) go to a Parquet file sink,
  whose checkpoint makes a restart neither drop nor repeat a row;
* running aggregates are written per micro-batch as ``epoch=<batch id>`` folders
  of the rows that changed, overwriting that folder when a batch is replayed
  after a failure. The current state is the newest row per key.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Callable, Sequence
from urllib.parse import urlparse

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from shelfmend.session import checkpoint_dir
from shelfmend.sources.catalog import CATALOG_SCHEMAS, join_path, table_path

STREAM_DIR_CONF = "shelfmend.stream.dir"


def stream_table(spark: SparkSession, catalog_dir: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a catalog table as a stream of its Parquet files, with its declared schema.

    A table stored as a folder streams every file added to it. A table stored as a
    single file is streamed from its folder, restricted to that file name.
    """
    reader = spark.readStream.schema(CATALOG_SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = table_path(catalog_dir, table)
    parsed = urlparse(path)
    if parsed.scheme in ("", "file") and os.path.isfile(parsed.path):
        return reader.option("pathGlobFilter", f"{table}.parquet").parquet(catalog_dir)
    return reader.parquet(path)


def run_folder(spark: SparkSession, name: str, catalog_dir: str) -> str:
    """The folder for the results and checkpoints of one stream over one catalog.

    Below ``shelfmend.stream.dir`` it is the same in every call, so that a stream goes on where it
    stopped. Without that setting it is a new one below the shared checkpoint folder.
    """
    base = spark.conf.get(STREAM_DIR_CONF, None)
    if base:
        return join_path(base, name, hashlib.sha256(catalog_dir.encode()).hexdigest()[:32])
    return join_path(checkpoint_dir(spark), "streams", name, uuid.uuid4().hex)


def start_append(df: DataFrame, output: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append a stream to a Parquet folder, exactly once across restarts."""
    writer = df.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(output)


def epoch_writer(output: str, prepare: Callable[[DataFrame], DataFrame] | None = None):
    """A foreachBatch function writing each batch's changed rows to ``output/epoch=<id>``."""

    def write(batch: DataFrame, epoch: int) -> None:
        rows = prepare(batch) if prepare else batch
        rows.write.mode("overwrite").parquet(join_path(output, f"epoch={epoch}"))

    return write


def start_updates(
    df: DataFrame,
    output: str,
    checkpoint: str,
    prepare: Callable[[DataFrame], DataFrame] | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Run a streaming aggregation in update mode, writing changed rows per epoch."""
    writer = (
        df.writeStream.outputMode("update")
        .foreachBatch(epoch_writer(output, prepare))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet folder, or an empty frame when the stream has written nothing yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def latest_per_key(spark: SparkSession, output: str, keys: Sequence[str], schema: T.StructType) -> DataFrame:
    """The newest row per key across the epoch folders of ``output``."""
    epochs = read_or_empty(spark, output, T.StructType([*schema.fields, T.StructField("epoch", T.LongType())]))
    values = [f.name for f in schema.fields if f.name not in keys]
    newest = epochs.groupBy(*keys).agg(F.max(F.struct("epoch", *values)).alias("_row"))
    return newest.select(*keys, *[F.col(f"_row.{v}").alias(v) for v in values])

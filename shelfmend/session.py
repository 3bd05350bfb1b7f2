"""Spark session settings and lineage cutting.

The jobs iterate (three cleaning steps, three split passes, repeated merge
rounds), so their plans grow with every step. ``materialize`` cuts the lineage
with a reliable checkpoint in the folder the cluster names in
``spark.checkpoint.dir``; it never falls back to a machine-local folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: adaptive execution (runtime broadcast choice,
# partition coalescing and skew-join splitting), UTC timestamps and Arrow
# batches for the one vectorized UDF.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "shelfmend",
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Return a session with the settings above; ``conf`` entries win."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


class CheckpointRequiredError(RuntimeError):
    """Raised when a step must store rows but no shared checkpoint folder is set."""


def checkpoint_dir(spark: SparkSession) -> str:
    """The folder for stored rows that the session names in ``spark.checkpoint.dir``.

    A session in local mode without that setting gets a temporary folder. A cluster
    must name a folder that all executors share.
    """
    context = spark.sparkContext
    found = context.getCheckpointDir()
    if found:
        return found
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not context.master.startswith("local[") and context.master != "local":
            raise CheckpointRequiredError("set spark.checkpoint.dir to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="checkpoints-")
    context.setCheckpointDir(configured)
    return context.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and return the stored copy.

    Downstream stages then read the stored rows instead of recomputing the
    whole lineage, and a lost executor costs only the tasks after the cut.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def store(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet below the shared checkpoint folder and return it as read from there.

    Like ``materialize``, but later plans know the size of the stored files, so that joins with small
    tables need no shuffle, and rows are packed by column. Partitions and their order are not kept.
    """
    path = f"{checkpoint_dir(df.sparkSession)}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

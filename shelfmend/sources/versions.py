"""Outputs of jobs as versions: readers see all tables of a run at once, or none.

A run writes its tables to a folder of its own and then adds one row to the list of versions. That row
is the switch. A run that stops before it leaves the earlier version as it was, and a later run simply
publishes the next one, so audit tables are replaced together with the tables that they describe. Tables
that a run doesn't make stay where an earlier version has them. Nothing is overwritten or deleted: how
long old versions stay is for their owner to say.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmend.sources.catalog import join_path

_LIST = "versions"
_COLUMNS = "version long, tables map<string, string>, highest_subject_id long"


@dataclass(frozen=True)
class Version:
    """One published state of a target folder."""

    number: int
    tables: dict[str, str]  # table name to path
    highest_subject_id: int  # the highest id that any subject label ever had

    def paths(self, names: Iterable[str]) -> dict[str, str]:
        """The paths of some tables."""
        return {name: self.tables[name] for name in names}


def latest_version(spark: SparkSession, target: str) -> Version | None:
    """The version that readers of ``target`` see, or None if nothing was published there."""
    try:
        listed = spark.read.schema(_COLUMNS).parquet(join_path(target, _LIST))
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    row = listed.orderBy(F.desc("version")).first()
    return Version(row["version"], row["tables"], row["highest_subject_id"]) if row else None


def publish(spark: SparkSession, tables: dict[str, DataFrame], target: str, highest_subject_id: int = 0) -> Version:
    """Write ``tables`` and make them the latest version of ``target``. One job at a time may publish there."""
    earlier = latest_version(spark, target)
    folder = join_path(target, "runs", uuid.uuid4().hex)
    written = {name: join_path(folder, f"{name}.parquet") for name in tables}
    for name, table in tables.items():
        table.write.parquet(written[name])
    number, known, highest = (earlier.number, earlier.tables, earlier.highest_subject_id) if earlier else (0, {}, 0)
    version = Version(number + 1, known | written, max(highest, highest_subject_id))
    row = (version.number, version.tables, version.highest_subject_id)
    spark.createDataFrame([row], _COLUMNS).coalesce(1).write.mode("append").parquet(join_path(target, _LIST))
    return version

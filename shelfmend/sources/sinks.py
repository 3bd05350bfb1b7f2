"""Writing job outputs.

Jobs never change a table in place: every output goes to a new target, and a
target that the plan itself reads is refused. (Overwriting a Parquet folder that
the same plan reads deletes the input before it is read.) Several tables are
written per job and the writes are not atomic together, so readers should be
switched to the new targets only after all of them succeed.
"""

from __future__ import annotations

import os
from urllib.parse import urlparse

from pyspark.sql import DataFrame


class SourceOverwriteError(ValueError):
    """Raised when a job is asked to write over a table it reads."""


def _normalize(path: str) -> str:
    parsed = urlparse(path)
    local = parsed.path if parsed.scheme in ("", "file") else f"{parsed.scheme}://{parsed.netloc}{parsed.path}"
    return os.path.normpath(local).rstrip("/")


def check_target(df: DataFrame, target: str) -> None:
    """Refuse ``target`` when it is, contains or lies inside a file ``df`` reads."""
    goal = _normalize(target)
    for source in df.inputFiles():
        src = _normalize(source)
        if src == goal or src.startswith(goal + "/") or goal.startswith(src + "/"):
            raise SourceOverwriteError(f"refusing to write {target}: the plan reads {source}")


def write_table(df: DataFrame, target: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as Parquet to a new ``target`` (never over a table it reads)."""
    check_target(df, target)
    df.write.mode(mode).parquet(target)


def write_audit(df: DataFrame, target: str) -> None:
    """Replace an audit table: each run overwrites the previous run's audit rows."""
    check_target(df, target)
    df.write.mode("overwrite").parquet(target)

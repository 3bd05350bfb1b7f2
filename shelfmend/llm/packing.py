"""Moving texts and records between Spark and Python: texts in small batches, and many small numpy
records in few rows, one for each place that they are sent to."""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# Ship this module's functions to the Python workers by value (see functions.match_key).
cloudpickle.register_pickle_by_value(sys.modules[__name__])


BATCH_BYTES = 8 << 20


def read_texts_in_small_batches(documents: DataFrame) -> None:
    """Have the session send at most ``BATCH_BYTES`` to a Python worker at a time, unless it is set to less.

    An executor holds each batch several times, on both sides. This changes a setting of the session.
    """
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    if int(documents.sparkSession.conf.get(setting).rstrip("b")) > BATCH_BYTES:
        documents.sparkSession.conf.set(setting, str(BATCH_BYTES))


def pack(to: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """One row for each number in ``to``, with the bytes of its records' values in each column."""
    order = np.argsort(to, kind="stable")
    places, starts = np.unique(to[order], return_index=True)
    ends = np.append(starts[1:], len(to))[: len(starts)]
    packed = {name: values[order] for name, values in columns.items()}
    arrays = [pa.array([v[a:b].tobytes() for a, b in zip(starts, ends, strict=True)], pa.binary()) for v in packed.values()]
    return pa.RecordBatch.from_arrays([pa.array(places.astype(np.int32)), *arrays], ["part", *columns])


def unpack(group: pa.Table, name: str, kind: type = np.int64) -> np.ndarray:
    """The values of one column in all rows of a group."""
    return np.frombuffer(b"".join([x.as_py() for x in group.column(name)]), dtype=kind)


def lists(owner: np.ndarray, *columns: np.ndarray) -> tuple[np.ndarray, list[pa.Array]]:
    """Records that are sorted by ``owner`` as one list for each owner and column."""
    ids, counts = np.unique(owner, return_counts=True)
    cuts = pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32))
    return ids, [pa.ListArray.from_arrays(cuts, pa.array(c)) for c in columns]

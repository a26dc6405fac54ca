"""Reading corpus tables and storing intermediate ones."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from tradeatlas.session import fresh_path


# Entries per worker and memo, and the characters of the longest key kept.
MEMO_ENTRIES = 400_000
LONGEST_MEMO_KEY = 64


class RecentMemo(dict):
    """Results of ``make`` by key, in bounded memory: what was not used lately is dropped."""

    def __init__(self, make, entries: int = MEMO_ENTRIES):
        super().__init__()
        self.make, self.entries, self.older = make, entries, {}

    def __missing__(self, key):
        value = self.older.get(key)
        if value is None:
            value = self.make(key)
        if len(key) <= LONGEST_MEMO_KEY:
            if len(self) >= self.entries:
                self.older = dict(self)
                self.clear()
            self[key] = value
        return value


class Vocabulary(dict):
    """Numbers words by first use."""

    def __missing__(self, word):
        self[word] = number = len(self)
        return number


def gathered(values: np.ndarray, ends: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The values of some rows in a row, and how many each has; row i ends at ``ends[i + 1]``."""
    starts = ends[rows]
    counts = ends[rows + 1] - starts
    before = np.cumsum(counts) - counts
    return values[np.repeat(starts - before, counts) + np.arange(counts.sum())], counts


def some_texts(texts: pa.Array, size: int) -> Iterator[pa.Array]:
    """Consecutive texts, about ``size`` bytes or one text at once."""
    places = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)) // size
    cuts = [0, *(np.flatnonzero(np.diff(places)) + 1).tolist(), len(texts)]
    return (texts.slice(a, b - a) for a, b in zip(cuts, cuts[1:]) if a < b)


class WorkerObject:
    """An object that each Python worker makes once, from broadcast plain data, and keeps.

    Its memos stay filled from task to task.  Only the data is broadcast, so workers
    need not import this package to read it.
    """

    def __init__(self, spark: SparkSession, make, *data):
        self.make, self.shared = make, spark.sparkContext.broadcast({"data": data})

    def get(self):
        kept = self.shared.value
        if "made" not in kept:
            kept["made"] = self.make(*kept["data"])
        return kept["made"]


def read_corpus(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """The table ``<data_dir>/<table>.parquet`` (a file or a folder of files)."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def stored(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    Later steps then start from files every executor can reach, so a lost
    executor never forces the steps before it to run again.
    """
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)

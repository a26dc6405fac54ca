"""Exact top-k inner products over a bit-sliced index.

Vectors are quantised to integers.  The index holds, for a block of rows, one bitmap
per attribute and binary digit: bit r of a slice is that digit of row r.  A query's
scores for all rows of a block are then sums of slices, added with bitmap arithmetic.
Only the upper digits are added.  The best rows are selected from the most
significant slice of the sum downward; the rows whose lower digits could still lift
them into the result are few, and their scores are resolved exactly.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradeatlas.llm.common import read_corpus, stored

# Rows of one index block, queries answered together, and upper digits that are added.
BLOCK_ROWS = 65_536
QUERY_ROWS = 512
DIGITS = 6


def add_slices(columns: list[list[np.ndarray]]) -> list[np.ndarray]:
    """Sum bitmaps of equal row sets, given by binary weight; the sum's slices, lowest first."""
    out = []
    weight = 0
    while weight < len(columns):
        slices = columns[weight]
        while len(slices) > 1:
            if weight + 1 == len(columns):
                columns.append([])
            a, b = slices.pop(), slices.pop()
            half = a ^ b
            if slices:
                c = slices.pop(0)
                slices.append(half ^ c)
                columns[weight + 1].append((a & b) | (half & c))
            else:
                slices.append(half)
                columns[weight + 1].append(a & b)
        out.append(slices[0] if slices else None)
        weight += 1
    return out


def _count(bitmap: np.ndarray) -> int:
    return int(np.bitwise_count(bitmap).sum())


@dataclass
class SlicedBlock:
    """The index of one block of rows."""

    ids: np.ndarray
    values: np.ndarray
    lowest: np.ndarray
    dropped: int
    slices: np.ndarray
    everyone: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, values: np.ndarray) -> "SlicedBlock":
        order = np.argsort(ids, kind="stable")
        ids, values = ids[order], values[order]
        lowest = values.min(0)
        offset = values - lowest
        digits = max(1, int(offset.max()).bit_length())
        dropped = max(0, digits - DIGITS)
        padded = np.zeros((-(-len(ids) // 64) * 64, values.shape[1]), "i8")
        padded[:len(ids)] = offset >> dropped
        columns = np.ascontiguousarray(padded.T)
        bits = [np.packbits((columns >> d) & 1, axis=1, bitorder="little").view("u8")
                for d in range(digits - dropped)]
        inside = np.packbits(np.arange(len(padded)) < len(ids), bitorder="little").view("u8")
        return cls(ids, values, lowest, dropped, np.stack(bits), inside)

    def candidates(self, query: np.ndarray, k: int) -> np.ndarray:
        """Row numbers that can be among the k best, by the upper digits of their scores."""
        # A negative factor counts how far the attribute stays below its largest value.
        columns: list[list[np.ndarray]] = []
        for attribute in np.flatnonzero(query):
            factor = int(query[attribute])
            slices = self.slices[:, attribute]
            if factor < 0:
                factor, slices = -factor, ~slices
            for place in range(factor.bit_length()):
                if factor >> place & 1:
                    while len(columns) < place + len(slices):
                        columns.append([])
                    for digit, bitmap in enumerate(slices):
                        columns[place + digit].append(bitmap)
        total = [s if s is not None else np.zeros_like(self.everyone) for s in add_slices(columns)]
        # From the top slice down, find the k-th best upper sum and who reaches it.
        sure, tied, level = np.zeros_like(self.everyone), self.everyone, 0
        n_sure = 0
        for place in range(len(total) - 1, -1, -1):
            ones = tied & total[place]
            n_ones = _count(ones)
            if n_sure + n_ones >= k:
                tied, level = ones, level | 1 << place
            else:
                sure, n_sure, tied = sure | ones, n_sure + n_ones, tied & ~total[place]
        # Dropped digits can add up to this much, in units of the lowest added digit.
        margin = int(np.abs(query).sum()) if self.dropped else 0
        least = max(0, level - margin)
        above, equal = np.zeros_like(self.everyone), self.everyone
        for place in range(len(total) - 1, -1, -1):
            if least >> place & 1:
                equal = equal & total[place]
            else:
                above, equal = above | (equal & total[place]), equal & ~total[place]
        reached = np.unpackbits((above | equal).view("u1"), bitorder="little")
        return np.flatnonzero(reached[:len(self.ids)])

    def search(self, query_id: int, query: np.ndarray, k: int) -> list[tuple[int, int]]:
        """(id, score) of the k best rows but the query's own; ties go to smaller ids."""
        rows = self.candidates(query, min(k + int((self.ids == query_id).sum()), len(self.ids)))
        rows = rows[self.ids[rows] != query_id]
        scores = self.values[rows] @ query
        best = np.lexsort((self.ids[rows], -scores))[:k]
        return list(zip(self.ids[rows][best].tolist(), scores[best].tolist()))


def quantised(vectors: DataFrame, factor: int = 256) -> DataFrame:
    """``vec_id`` and ``values``: each component times ``factor``, rounded down.

    Vectors that are null or hold a null or non-finite component are left out.
    """
    parts = F.transform("embedding", lambda x: x.cast("double"))
    # Comparisons with null are null, which forall() passes on and filter() drops.
    finite = F.forall(parts, lambda x: F.abs(x) < float("inf"))
    return vectors.filter(finite & F.col("vec_id").isNotNull()).select(
        F.col("vec_id").cast("long"), F.transform(parts, lambda x: F.floor(x * factor)).alias("values"))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    out = np.zeros((len(column), width), "i8")
    for i, row in enumerate(column.to_pylist()):
        out[i, :len(row)] = row
    return out


def top_matches(rows: DataFrame, queries: DataFrame, k: int, block_rows: int = BLOCK_ROWS,
                query_rows: int = QUERY_ROWS) -> DataFrame:
    """The k highest inner products of every query with all rows but its own id.

    Both inputs have ``vec_id`` and ``values``; a shorter vector counts as filled up with
    zeros.  Rows are dealt into index blocks and queries into groups by a hash of their
    id; every pair of block and group is one unit of work of bounded size.  Scores are
    exact as long as they fit 64 bits.  Returns ``query_id, rank, vec_id, score``.
    """
    size = rows.agg(F.count("*"), F.max(F.size("values"))).first()
    n_queries = queries.count()
    width = max(size[1] or 0, queries.agg(F.max(F.size("values"))).first()[0] or 0)
    blocks, groups = size[0] // block_rows + 1, n_queries // query_rows + 1

    def deal(df: DataFrame, own: str, parts: int, other: str, others: int) -> DataFrame:
        return df.select("vec_id", "values", F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("long").alias(own),
                         F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))).alias(other))

    def search(_, left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        if len(left) and len(right):
            block = SlicedBlock.build(left["vec_id"].to_numpy(), _matrix(left["values"], width))
            for query_id, query in zip(right["vec_id"].to_pylist(), _matrix(right["values"], width)):
                found += [(query_id, *hit) for hit in block.search(query_id, query, k)]
        columns = zip(*found) if found else ([], [], [])
        return pa.table([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])

    best = (deal(rows, "block", blocks, "group", groups).groupBy("block", "group")
            .cogroup(deal(queries, "group", groups, "block", blocks).groupBy("block", "group"))
            .applyInArrow(search, "query_id bigint, vec_id bigint, score bigint"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, data_dir: str, k: int = 5, every: int = 50) -> DataFrame:
    """For embeddings whose id is a multiple of ``every``: the k best matches among all."""
    rows = stored(quantised(read_corpus(spark, data_dir, "embeddings")), "quantised-embeddings")
    return top_matches(rows, rows.filter(F.col("vec_id") % every == 0), k)

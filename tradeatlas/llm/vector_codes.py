"""Short codes for vectors: the nearest codebook entry of each part of a vector.

A vector's integer components are cut into parts, and each part position has a codebook
of its own, fitted by rounds of assigning every part to its nearest entry and moving the
entries to the mean of their parts.  All arithmetic is on integers, so any split of the
input gives the same codes.

The nearest entry is found without comparing all of them.  A codebook keeps each
dimension's coordinates sorted, with a bitmask of the entries up to every place in that
order.  A radius selects a range of each dimension; the AND of the ranges' masks holds
every entry within the radius, and only these are measured.  When the best one lies
farther away than the radius, its distance is the next radius.
"""

from __future__ import annotations

import math
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeatlas.llm.common import read_corpus

SCALE, PARTS, ENTRIES, ROUNDS = 1024, 4, 256, 4
# Scaled components beyond this bound count as the bound, so doubles hold distances exactly.
LARGEST = 1 << 22
ROWS_AT_ONCE = 4096


class MaskedCodebook:
    """Entries of one part position, searched through prefix masks."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        n, dims = entries.shape
        self.order = np.argsort(entries, axis=0, kind="stable").T
        self.sorted = np.take_along_axis(entries.T, self.order, axis=1)
        bits = np.zeros((n, -(-n // 64)), np.uint64)
        bits[np.arange(n), np.arange(n) // 64] = np.uint64(1) << (np.arange(n) % 64).astype(np.uint64)
        self.prefixes = np.zeros((dims, n + 1, bits.shape[1]), np.uint64)
        for d in range(dims):
            self.prefixes[d, 1:] = np.bitwise_or.accumulate(bits[self.order[d]], axis=0)
        self.radius = self._spacing()

    def _spacing(self) -> int:
        """The first radius to try: how far entries usually lie from their nearest neighbour."""
        some = self.entries[:64]
        apart = ((some[:, None] - self.entries[None]) ** 2).sum(axis=2)
        apart[np.arange(len(some)), np.arange(len(some))] = apart.max()
        return math.isqrt(int(np.quantile(apart.min(axis=1), 0.9))) + 1

    def within(self, parts: np.ndarray, radius: np.ndarray) -> np.ndarray:
        """Masks of the entries whose every coordinate is at most ``radius`` away."""
        masks = None
        for d, prefix in enumerate(self.prefixes):
            low = np.searchsorted(self.sorted[d], parts[:, d] - radius, "left")
            high = np.searchsorted(self.sorted[d], parts[:, d] + radius, "right")
            found = prefix[high] ^ prefix[low]
            masks = found if masks is None else masks & found
        return masks

    def _closest(self, parts: np.ndarray, masks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Squared distance and index of each part's best entry in its mask; -1 if it is empty.

        Distances are measured for the entries that some part's mask holds, all at once.
        """
        flags = np.unpackbits(masks.astype("<u8").view(np.uint8), axis=1, bitorder="little")
        held = np.flatnonzero(flags.any(axis=0))
        if not len(held):
            return np.full(len(parts), np.inf), np.full(len(parts), -1)
        entries, parts = self.entries[held].astype(float), parts.astype(float)
        apart = parts @ (-2 * entries.T)
        apart += np.einsum("ij,ij->i", entries, entries)
        apart[flags[:, held] == 0] = np.inf
        best = apart.argmin(axis=1)
        apart = apart[np.arange(len(parts)), best]
        return apart + np.einsum("ij,ij->i", parts, parts), np.where(apart < np.inf, held[best], -1)

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index and squared distance of the nearest entry; ties go to the lower index."""
        index, apart = np.empty(len(parts), np.int64), np.empty(len(parts), np.int64)
        for i in range(0, len(parts), ROWS_AT_ONCE):
            todo = np.arange(i, min(i + ROWS_AT_ONCE, len(parts)))
            radius = np.full(len(todo), self.radius)
            while len(todo):
                best, found = self._closest(parts[todo], self.within(parts[todo], radius))
                done = best <= radius ** 2
                index[todo[done]], apart[todo[done]] = found[done], best[done]
                # An entry found outside the radius bounds the distance of the nearest one.
                todo, best, radius = todo[~done], best[~done], radius[~done]
                radius = np.where(best < np.inf, np.ceil(np.sqrt(np.minimum(best, 1e18))) + 1,
                                  2 * radius).astype(np.int64)
        return index, apart


def usable_vectors(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """Rows with a vector of finite components, and ``cells``: floor(scale * component) of each.

    Vectors of another length than that of the smallest id are left out with the null,
    empty and non-finite ones.
    """
    cells = F.transform("embedding", lambda x: F.floor(F.greatest(F.least(
        x.cast("double") * scale, F.lit(float(LARGEST))), F.lit(-float(LARGEST)))).cast("long"))
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = vectors.filter(F.col("embedding").isNotNull() & (F.size("embedding") > 0)).filter(~bad)
    first = rows.agg(F.min_by(F.size("embedding"), "vec_id")).head()[0]
    return rows.filter(F.size("embedding") == F.lit(first)).withColumn("cells", cells)


def _part_arrays(column: pa.Array, parts: int) -> list[np.ndarray]:
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return np.array_split(flat.reshape(len(column), -1), parts, axis=1)


def fit_codebooks(rows: DataFrame, parts: int = PARTS, entries: int = ENTRIES,
                  rounds: int = ROUNDS) -> list[np.ndarray]:
    """Codebooks of every part position, started from the rows with the smallest ids.

    Each round sums every entry's parts inside the tasks, so what is shuffled and what
    reaches the driver has the size of the codebooks.  Entries without parts stay.
    """
    first = rows.orderBy("vec_id", "cells").select("cells").limit(entries).collect()
    books = np.array_split(np.array([r.cells for r in first], np.int64), parts, axis=1) if first else []
    for _ in range(rounds if books else 0):
        shared = rows.sparkSession.sparkContext.broadcast(books)

        def sums(batches, shared=shared):
            searched = [MaskedCodebook(b) for b in shared.value]
            total = [np.zeros(b.shape, np.int64) for b in shared.value]
            count = [np.zeros(len(b), np.int64) for b in shared.value]
            for batch in batches:
                for p, part in enumerate(_part_arrays(batch.column(0), len(searched))):
                    index, _ = searched[p].nearest(part)
                    np.add.at(total[p], index, part)
                    count[p] += np.bincount(index, minlength=len(count[p]))
            used = [(p, e) for p, c in enumerate(count) for e in np.flatnonzero(c).tolist()]
            if used:
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array([p for p, _ in used], pa.int32()),
                    "entry": pa.array([e for _, e in used], pa.int32()),
                    "n": pa.array([int(count[p][e]) for p, e in used], pa.int64()),
                    "total": pa.array([total[p][e].tolist() for p, e in used], pa.list_(pa.int64()))})

        moved = rows.select("cells").mapInArrow(sums, "part int, entry int, n bigint, total array<bigint>")
        means = (moved.select("part", "entry", "n", F.posexplode("total").alias("at", "x"))
                 .groupBy("part", "entry", "at").agg(F.sum("x").alias("x"), F.sum("n").alias("n")))
        books = [b.copy() for b in books]
        for r in means.collect():
            books[r.part][r.entry, r["at"]] = r.x // r.n
    return books


def encode_vectors(rows: DataFrame, books: list[np.ndarray]) -> DataFrame:
    """Adds ``code`` (each part's entry as two hex digits or more) and ``error`` to ``rows``.

    ``error`` is the squared distance to the entries, summed over the parts.
    """
    shared = rows.sparkSession.sparkContext.broadcast(books)
    columns = [c for c in rows.columns if c not in ("cells", "code", "error")]

    def encode(batches):
        searched = [MaskedCodebook(b) for b in shared.value]
        for batch in batches:
            codes, error = [], np.zeros(batch.num_rows, np.int64)
            for book, part in zip(searched, _part_arrays(batch.column(batch.num_columns - 1), len(searched))):
                index, apart = book.nearest(part)
                codes.append([f"{i:02x}" for i in index.tolist()])
                error += apart
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(map("".join, zip(*codes)), pa.string()), pa.array(error)],
                [*columns, "code", "error"])

    kinds = ", ".join(f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in columns)
    return rows.select(*columns, "cells").mapInArrow(encode, f"{kinds}, code string, error bigint")


def codebook_digest(books: list[np.ndarray]) -> str:
    """SHA-256 of all entries' components, comma-joined by part, entry and position."""
    return sha256(",".join(str(x) for b in books for x in b.ravel().tolist()).encode()).hexdigest()


def compressed_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of all embeddings, with the error of each and of all that share its label.

    Rows whose vector is null or holds null or non-finite components are left out; rows
    sharing an id are encoded one by one.  An empty table gives no rows.
    """
    rows = usable_vectors(read_corpus(spark, data_dir, "embeddings").select("vec_id", "label", "embedding"))
    books = fit_codebooks(rows)
    coded = encode_vectors(rows.select("vec_id", "label", "cells"), books)
    by_label = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(codebook_digest(books)).alias("codebooks_sha256"))

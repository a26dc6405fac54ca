"""Near-duplicate documents by a multi-index Hamming join of MinHash signatures.

A document is the set of its word shingles.  Its signature has 60 symbols, each the
low bits of one smallest shingle hash; two documents agree in a symbol about as often
as their sets overlap.  Signatures are cut into ten chunks of six symbols.  If two
differ in fewer than 20 symbols, some chunk has at most one difference, so it is
enough to look up every chunk with each one of its symbols left out.  Pairs of 0.8
overlap that differ in more places still share such a key but for about one in
40,000.

Documents that share a key are not paired all with all.  Everyone is compared with the
first document of the key; most groups are then connected.  Only members of different
components are compared further, and of these only pairs whose sketches allow enough
overlap.  Every link is confirmed on the full shingle sets.
"""

from __future__ import annotations

from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeatlas.llm.common import read_corpus, stored
from tradeatlas.llm.components import connected_components

CHUNKS, CHUNK_SYMBOLS = 10, 6
SYMBOLS = CHUNKS * CHUNK_SYMBOLS
# Bounds a pair must keep to be confirmed: differing symbols, and differing lowest bits.
# Pairs of 0.8 overlap exceed either about once in a million.
MOST_SYMBOLS, MOST_BITS = 30, 18
SCREEN_SLOTS = 1 << 18
SKETCH_BITS = 1024

_RANDOM = np.random.default_rng(20)
_FACTORS = _RANDOM.integers(0, 1 << 63, SYMBOLS, "u8") | np.uint64(1)
_MASKS = _RANDOM.integers(0, 1 << 63, SYMBOLS, "u8")
_MIX = np.uint64(0x9E3779B97F4A7C15)  # 2**64 divided by the golden ratio
_LOWER = bytes(range(256)).lower()


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted hashes of the distinct shingles of ``words`` words; fewer words are one shingle.

    Words lie between ASCII white space, and A-Z count as a-z.
    """
    found = (text or "").encode("utf-8", "replace").translate(_LOWER).split()
    if not found:
        return np.zeros(0, "u8")
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, found), "u8", len(found))
    length = min(words, len(found))
    shingles = np.full(len(found) - length + 1, length, "u8")
    for i in range(length):
        shingles = (shingles ^ (shingles >> np.uint64(29))) * _MIX + hashes[i:i + len(shingles)]
    return np.unique((shingles ^ (shingles >> np.uint64(32))) * _MIX)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The set's symbols: low bits of its smallest value under each of the hash functions."""
    lowest = np.full(SYMBOLS, np.iinfo("u8").max, "u8")
    for start in range(0, len(shingles), 4096):
        hashed = (shingles[start:start + 4096, None] ^ _MASKS) * _FACTORS
        np.minimum(lowest, hashed.min(0), out=lowest)
    return ((lowest >> np.uint64(16)) & np.uint64(0x7FFF)).astype("i2")


def parity_sketch(shingles: np.ndarray) -> np.ndarray:
    """Whether an odd number of shingles falls in each slot, as 64-bit words.

    Two sets differ in at least as many shingles as their sketches differ in bits.
    """
    slots = (shingles >> np.uint64(64 - SKETCH_BITS.bit_length() + 1)).astype("i8")
    return np.packbits(np.bincount(slots, minlength=SKETCH_BITS) & 1).view("i8")


def signatures(docs: DataFrame, words: int) -> DataFrame:
    """Per document: set size, a fingerprint of the whole set, its sketch and the signature."""
    def run(batches):
        for batch in batches:
            sets = [shingle_set(t.as_py(), words) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").cast(pa.int64()), pa.array(map(len, sets), pa.int64()),
                pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                pa.array([parity_sketch(s) for s in sets], pa.list_(pa.int64())),
                pa.array([signature(s) for s in sets], pa.list_(pa.int16()))],
                ["doc_id", "n_shingles", "fingerprint", "sketch", "symbols"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id bigint, n_shingles bigint, fingerprint binary, sketch array<bigint>, "
             "symbols array<smallint>")


def chunk_keys(classes: DataFrame) -> DataFrame:
    """(key, id) for every chunk of a signature with each one of its symbols left out."""
    symbols = F.col("symbols")
    keys = F.array(*[
        F.xxhash64(F.lit(chunk * CHUNK_SYMBOLS + out), *[
            symbols[chunk * CHUNK_SYMBOLS + i] for i in range(CHUNK_SYMBOLS) if i != out])
        for chunk in range(CHUNKS) for out in range(CHUNK_SYMBOLS)])
    return classes.select(F.explode(keys).alias("key"), "id")


def _outlines(classes: DataFrame) -> DataFrame:
    """What tells most pairs apart without their sets: size, sketch and lowest symbol bits."""
    bits = F.aggregate("symbols", F.lit(0).cast("long"),
                       lambda acc, s: F.shiftleft(acc, 1).bitwiseOR(s.bitwiseAND(F.lit(1).cast("smallint"))))
    return classes.select("id", "n_shingles", "sketch", bits.alias("bits"))


def _may_overlap(left: str, right: str, percent: int) -> Column:
    """False where the outlines rule out an overlap of ``percent`` of the union."""
    def both(column: str) -> tuple[Column, Column]:
        return F.col(f"{left}.{column}"), F.col(f"{right}.{column}")

    def differing(a: Column, b: Column) -> Column:
        return F.bit_count(a.bitwiseXOR(b))

    sketch_a, sketch_b = both("sketch")
    apart = reduce(add, [differing(sketch_a[i], sketch_b[i]) for i in range(SKETCH_BITS // 64)])
    return (differing(*both("bits")) <= MOST_BITS) & (
        (100 + percent) * apart <= (100 - percent) * add(*both("n_shingles")))


def _confirmed(pairs: DataFrame, classes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets overlap by ``percent`` of their union."""
    def of(df: DataFrame, side: str, column: str) -> DataFrame:
        return df.select(F.col("id").alias(side), F.col(column).alias(f"{column}_{side}"))

    differ = F.size(F.filter(F.zip_with("symbols_a", "symbols_b", lambda x, y: x != y), lambda d: d))
    near = (pairs.join(of(classes, "a", "symbols"), "a").join(of(classes, "b", "symbols"), "b")
            .filter(differ <= MOST_SYMBOLS).select("a", "b"))
    both = near.join(of(sets, "a", "shingles"), "a").join(of(sets, "b", "shingles"), "b")
    shared = F.size(F.array_intersect("shingles_a", "shingles_b"))
    union = F.size("shingles_a") + F.size("shingles_b") - shared
    return both.filter(100 * shared >= percent * union).select("a", "b")


def near_duplicate_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets overlap by at least ``percent`` of their union.

    Returns ``doc_id, n_shingles, component_id``: the smallest ``doc_id`` that links
    lead to.  Null, empty and blank texts have no shingles and stand alone.  Rows with
    one ``doc_id`` count as one document.
    """
    signed = stored(signatures(docs, words), "signatures")
    # Documents with equal sets are one class, named by its smallest id.
    classes = stored(signed.filter("n_shingles > 0").groupBy("fingerprint", "n_shingles", "sketch", "symbols")
                     .agg(F.min("doc_id").alias("id")), "shingle-classes")
    keyed = chunk_keys(classes).repartition("key")
    firsts = keyed.groupBy("key").agg(F.min("id").alias("first"), F.max("id").alias("last"))
    shared = stored(keyed.join(firsts.filter("first < last").select("key", "first"), "key"),
                    "shared-keys")

    # Full sets, only of documents that share a key.  A table of at most SCREEN_SLOTS
    # hash values keeps most other texts out of the join.
    needed = shared.select("id").distinct()
    slot = lambda column: F.pmod(F.xxhash64(column), F.lit(SCREEN_SLOTS)).alias("slot")
    screened = docs.select(F.col("doc_id").cast("long").alias("id"), "text", slot(F.col("doc_id").cast("long"))).join(
        F.broadcast(needed.select(slot("id")).distinct()), "slot", "left_semi")

    def full_sets(batches):
        for batch in batches:
            sets = [shingle_set(t.as_py(), words).view("i8") for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sets, pa.list_(pa.int64()))], ["id", "shingles"])

    sets = stored(screened.join(needed, "id").select("id", "text").dropDuplicates(["id"])
                  .mapInArrow(full_sets, "id bigint, shingles array<bigint>"), "shingle-sets")

    with_first = shared.filter("id > first").select(F.col("first").alias("a"), F.col("id").alias("b"))
    links = stored(_confirmed(with_first.distinct(), classes, sets, percent), "links")
    found = connected_components(links)

    # Keys whose members are still in several components: compare across these.
    labelled = shared.join(found.withColumnRenamed("node", "id"), "id", "left").withColumn(
        "component", F.coalesce("component", "id"))
    mixed = (labelled.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                         F.min_by("component", "id").alias("main"))
             .filter("low < high").select("key", "main"))
    open_rows = stored(labelled.join(mixed, "key").join(_outlines(classes), "id"), "open-keys")
    left, right = open_rows.filter("component != main").alias("l"), open_rows.alias("r")
    across = left.join(right, (F.col("l.key") == F.col("r.key"))
                       & (F.col("l.component") != F.col("r.component"))
                       & (F.col("r.id") != F.col("r.first")) & (F.col("l.id") != F.col("l.first"))
                       & ((F.col("r.component") == F.col("r.main")) | (F.col("l.id") < F.col("r.id")))
                       & _may_overlap("l", "r", percent))
    pairs = across.select(F.col("l.id").alias("a"), F.col("r.id").alias("b")).distinct()
    more = _confirmed(pairs, classes, sets, percent)
    found = connected_components(links.union(more))

    named = (classes.join(found.withColumnRenamed("node", "id"), "id", "left")
             .select("fingerprint", F.coalesce("component", "id").alias("component")))
    return signed.join(named, "fingerprint", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def near_duplicate_documents(spark: SparkSession, data_dir: str, words: int = 4) -> DataFrame:
    """Every document's near-duplicate group; the one with the smallest id is kept."""
    groups = near_duplicate_groups(read_corpus(spark, data_dir, "documents"), words)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def drop_near_duplicates(docs: DataFrame, words: int = 5) -> DataFrame:
    """``docs`` with one document, the one of smallest id, of each near-duplicate group."""
    dropped = near_duplicate_groups(docs, words).filter("doc_id != component_id").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)

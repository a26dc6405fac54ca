"""Log-probabilities of texts under an n-gram model with deleted interpolation.

The chance of a word mixes its maximum-likelihood estimates after no, one, two, ... words
of context with a uniform one.  How much each estimate counts depends on how often its
context was seen: contexts fall into buckets by frequency, and every bucket's weight is
learned by expectation-maximisation on training documents that were deleted from the
counts.

Counts are kept for every n-gram of the corpus.  Documents are packed into blocks of
tokens.  Each block asks for the counts of its distinct n-grams, hashed and dealt over
count tasks by their hash, so a frequent n-gram is one entry of each block that holds it
and no task meets all its occurrences.  The number of count tasks grows with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeatlas.llm.common import Vocabulary, read_corpus, stored

ORDER = 3
# Tokens after which a block is closed, and tokens of the corpus for each count task.
BLOCK_TOKENS, TASK_TOKENS = 1 << 19, 1 << 21
# One in so many training documents is deleted from the counts to learn the weights.
HELD_BACK = 10
EM_ROUNDS, EM_GAIN = 20, 1e-5
FREQUENCY_BUCKETS = 40

SCORED, COUNTED, DELETED = 0, 1, 2  # what a block's documents are used for

BLOCKS = ("block bigint, use int, n_docs int, n_tokens bigint, n_words bigint, doc_ids array<bigint>, lengths binary, "
          "words binary, tokens binary")
# N-grams are told apart by 56 bits of their hash, enough for many trillions.
HASH_BITS, UNUSED_BITS = 56, np.uint64(8)
_START, _END = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD1B54A32D192ED03)
_MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def _packed(array: np.ndarray) -> bytes:
    """Unsigned integers in the fewest bytes that hold them all, compressed.

    The first bytes of all come first, then the second ones and so on, as those alike
    compress well together.
    """
    kind = np.min_scalar_type(int(array.max()) if len(array) else 0)
    planes = array.astype(kind).view(np.uint8).reshape(len(array), -1).T
    return zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def _unpacked(data: bytes, length: int) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8)
    return planes.reshape(-1, length).T.copy().view(f"<u{len(planes) // length}").ravel() if length else planes


class BlockWriter:
    """Packs documents of one use into blocks."""

    def __init__(self, use: int):
        self.use = use
        self.clear()

    def clear(self) -> None:
        self.words, self.doc_ids, self.documents, self.n_tokens = Vocabulary(), [], [], 0

    def add(self, doc_id: int, text: str | None) -> None:
        # Only A to Z are lower-cased, and only ASCII white space ends a word.
        words = (text or "").encode().lower().split()
        words.append(b" ")  # the end of the document, which no word equals
        self.documents.append(np.fromiter(map(self.words.__getitem__, words), np.uint32, len(words)))
        self.doc_ids.append(doc_id)
        self.n_tokens += len(words)

    def close(self, number: int) -> dict:
        hashes = [int(_END) if w == b" " else xxhash.xxh64_intdigest(w) for w in self.words]
        block = {"block": number, "use": self.use, "n_docs": len(self.doc_ids), "n_tokens": self.n_tokens,
                 "doc_ids": self.doc_ids,
                 "lengths": np.array([len(d) for d in self.documents], "<u4").tobytes(),
                 "n_words": len(hashes), "words": _packed(np.array(hashes, np.uint64) >> UNUSED_BITS),
                 "tokens": _packed(np.concatenate(self.documents))}
        self.clear()
        return block


def pack_blocks(docs: DataFrame, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """Blocks of the documents in ``docs`` (``doc_id``, ``text``, ``use``), stored."""

    kinds = {"int": pa.int32(), "bigint": pa.int64(), "binary": pa.binary(), "array<bigint>": pa.list_(pa.int64())}
    schema = pa.schema([(n, kinds[k]) for n, k in (c.split() for c in BLOCKS.split(", "))])

    def pack(batches):
        writers = [BlockWriter(use) for use in (SCORED, COUNTED, DELETED)]
        numbers = count(TaskContext.get().partitionId() << 32)  # one attempt of a task is kept
        for batch in batches:
            for doc_id, text, use in zip(*(batch.column(i) for i in range(3))):
                writer = writers[use.as_py()]
                writer.add(doc_id.as_py(), text.as_py())
                if writer.n_tokens >= block_tokens:
                    yield pa.RecordBatch.from_pylist([writer.close(next(numbers))], schema=schema)
        for writer in writers:
            if writer.n_tokens:
                yield pa.RecordBatch.from_pylist([writer.close(next(numbers))], schema=schema)

    return stored(docs.select("doc_id", "text", "use").mapInArrow(pack, BLOCKS), "lm-blocks")


def _rows(batches) -> Iterator[dict]:
    """Rows one at a time, as each is large."""
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.slice(i, 1).to_pylist()[0]


class Block:
    """N-grams of a block's tokens, as hashes."""

    def __init__(self, row: dict):
        self.doc_ids = pa.array(row["doc_ids"], pa.int64())
        self.lengths = np.frombuffer(row["lengths"], "<u4").astype(np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.words = _unpacked(row["words"], row["n_words"])[_unpacked(row["tokens"], row["n_tokens"])]

    def grams(self, order: int) -> Iterator[np.ndarray]:
        """Hashes of the n-grams that end at each token, for n from 1 to ``order``."""
        grams = self.words
        yield grams
        for _ in range(1, order):
            before = np.empty_like(grams)
            before[1:] = grams[:-1]
            before[self.starts] = _START
            grams = (before ^ (before >> np.uint64(31))) * _MIX[0] + self.words
            grams = (grams ^ (grams >> np.uint64(29))) * _MIX[1]
            grams ^= grams >> np.uint64(32)
            yield grams >> UNUSED_BITS


def _bounds(hashes: np.ndarray, tasks: int) -> np.ndarray:
    """Where each task's share of the sorted hashes starts and ends."""
    edges = np.array([(i << HASH_BITS) // tasks for i in range(1, tasks)], np.uint64)
    return np.concatenate([[0], np.searchsorted(hashes, edges), [len(hashes)]])


def count_grams(blocks: DataFrame, order: int, tasks: int) -> DataFrame:
    """Each block's n-grams with their counts in the training documents, stored.

    A row holds the counts of one block's n-grams of one length in one task's share, in
    the order of their hashes: ``total`` in all of them, ``deleted`` in the deleted ones
    (only for blocks of these, as no other block asks for it).  One row per share has no
    block, and says how many n-grams either count knows.
    """

    def ask(batches):
        for row in _rows(batches):
            for n, grams in enumerate(Block(row).grams(order), 1):
                distinct, counts = np.unique(grams, return_counts=True)
                cuts = _bounds(distinct, tasks)
                pieces = [(t, a, b) for t, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
                yield pa.RecordBatch.from_pydict({
                    "n": pa.array([n] * len(pieces), pa.int32()),
                    "task": pa.array([t for t, _, _ in pieces], pa.int32()),
                    "block": [row["block"]] * len(pieces),
                    "use": pa.array([row["use"]] * len(pieces), pa.int32()),
                    "size": pa.array([b - a for _, a, b in pieces], pa.int64()),
                    "grams": [_packed(np.diff(distinct[a:b], prepend=np.uint64(0))) for _, a, b in pieces],
                    "counts": pa.array([_packed(counts[a:b]) if row["use"] != SCORED else None
                                        for _, a, b in pieces], pa.binary())})

    def answer(table: pa.Table) -> pa.Table:
        rows = table.select(["block", "use", "size", "grams", "counts"]).to_pylist()
        sizes = [r["size"] for r in rows]
        pieces = [np.cumsum(_unpacked(r["grams"], r["size"]), dtype=np.uint64) for r in rows]
        distinct, places = np.unique(np.concatenate(pieces), return_inverse=True)
        kept, total = np.zeros(len(distinct), np.int64), np.zeros(len(distinct), np.int64)
        ends = np.cumsum(sizes)
        for row, size, end in zip(rows, sizes, ends):
            if row["use"] != SCORED:  # a piece holds each n-gram once, so plain indexing adds it up
                counts = _unpacked(row["counts"], size)
                total[places[end - size:end]] += counts
                if row["use"] == COUNTED:
                    kept[places[end - size:end]] += counts
        places = [places[end - size:end] for size, end in zip(sizes, ends)]
        n, task = table["n"][0].as_py(), table["task"][0].as_py()
        return pa.table({
            "n": pa.array([n] * (len(rows) + 1), pa.int32()),
            "task": pa.array([task] * (len(rows) + 1), pa.int32()),
            "block": pa.array([*(r["block"] for r in rows), None], pa.int64()),
            "size": pa.array([*sizes, 0], pa.int64()),
            "deleted": pa.array([*(_packed((total - kept)[p]) if r["use"] == DELETED else None
                                   for r, p in zip(rows, places)), None], pa.binary()),
            "total": pa.array([*(_packed(total[p]) for p in places), b""], pa.binary()),
            "known_kept": pa.array([0] * len(rows) + [int((kept > 0).sum())], pa.int64()),
            "known_total": pa.array([0] * len(rows) + [int((total > 0).sum())], pa.int64())})

    asked = blocks.mapInArrow(ask, "n int, task int, block bigint, use int, size bigint, grams binary, counts binary")
    return stored(asked.groupBy("n", "task").applyInArrow(
        answer, "n int, task int, block bigint, size bigint, deleted binary, total binary, "
               "known_kept bigint, known_total bigint"), "lm-counts")


class Estimates:
    """Maximum-likelihood estimates for every token of a block."""

    def __init__(self, block: Block, answers: Iterable[dict], order: int, sizes: dict):
        by_length = {}
        for row in sorted(answers, key=lambda r: (r["n"], r["task"])):
            counts = _unpacked(row["total"], row["size"]).astype(np.int64)
            if "deleted" in row:
                counts -= _unpacked(row["deleted"], row["size"]).astype(np.int64)
            by_length.setdefault(row["n"], []).append(counts)
        self.counts, self.chances, self.contexts = [], [], []
        context = np.full(len(block.words), sizes["tokens"], np.int64)
        for n, grams in enumerate(block.grams(order), 1):
            _, places = np.unique(grams, return_inverse=True)
            counts = np.concatenate(by_length[n])[places]
            self.counts.append(counts)
            self.chances.append(counts / np.maximum(context, 1))
            self.contexts.append(np.minimum(np.ceil(np.log2(context + 1)), FREQUENCY_BUCKETS - 1).astype(np.int64))
            # The next longer context of a token is the n-gram that ends before it.
            context = np.empty_like(counts)
            context[1:] = counts[:-1]
            context[block.starts] = sizes["documents"]
        self.uniform = 1 / (sizes["words"] + 1)


def mixed(chances: list[np.ndarray], contexts: list[np.ndarray], weights: np.ndarray,
          uniform: float) -> list[np.ndarray]:
    """Interpolated chances up to each length of context, the uniform one first."""
    steps = [np.full(len(chances[0]), uniform)]
    for chance, context, weight in zip(chances, contexts, weights):
        steps.append(weight[context] * chance + (1 - weight[context]) * steps[-1])
    return steps


def expected_shares(chances, contexts, weights, uniform) -> tuple[np.ndarray, np.ndarray, float]:
    """For each length and bucket: how often its estimate was asked, and how often it was the source.

    Also returns the log-likelihood.
    """
    steps = mixed(chances, contexts, weights, uniform)
    asked, used = np.zeros_like(weights), np.zeros_like(weights)
    reached = np.ones(len(steps[0]))
    for k in reversed(range(len(chances))):
        source = reached * weights[k][contexts[k]] * chances[k] / steps[k + 1]
        asked[k] = np.bincount(contexts[k], reached, FREQUENCY_BUCKETS)
        used[k] = np.bincount(contexts[k], source, FREQUENCY_BUCKETS)
        reached = reached - source
    return asked, used, float(np.log(steps[-1]).sum())


def learn_weights(events: DataFrame, order: int, uniform: float, rounds: int = EM_ROUNDS) -> np.ndarray:
    """Weights by length and context bucket, from stored estimates of the deleted documents.

    A round reads all events where they are and returns one small table of sums per task.
    It ends early when the likelihood hardly gains.
    """
    weights, last = np.full((order, FREQUENCY_BUCKETS), 0.5), -np.inf
    weights[:, 0] = 0  # a context never seen has no estimate
    for _ in range(rounds):
        def expect(batches, weights=weights):
            sums = [np.zeros_like(weights), np.zeros_like(weights), 0.0]
            for row in _rows(batches):
                chances = np.frombuffer(row["chances"], "<f4").reshape(order, -1)
                contexts = np.frombuffer(row["contexts"], "<u1").reshape(order, -1)
                for i, part in enumerate(expected_shares(chances, contexts, weights, uniform)):
                    sums[i] += part
            yield pa.RecordBatch.from_pydict({
                "place": pa.array(range(2 * weights.size + 1), pa.int32()),
                "x": np.concatenate([sums[0].ravel(), sums[1].ravel(), [sums[2]]])})

        parts = events.mapInArrow(expect, "place int, x double").groupBy("place").agg(F.sum("x")).collect()
        if not parts:
            break
        sums = np.array([x for _, x in sorted(map(tuple, parts))])
        asked, used = sums[:-1].reshape(2, order, -1)
        if not asked.any():
            break
        weights = np.where(asked > 0, used / np.maximum(asked, 1e-300), weights)
        # Some chance stays with shorter contexts, or an unseen word would be impossible.
        weights = np.clip(weights, 0, 1 - 1e-6)
        weights[:, 0] = 0
        if sums[-1] - last < EM_GAIN * abs(sums[-1]):
            break
        last = sums[-1]
    return weights


def score_documents(docs: DataFrame, learn: str, order: int = ORDER,
                    block_tokens: int = BLOCK_TOKENS, task_tokens: int = TASK_TOKENS) -> DataFrame:
    """Score all ``docs`` under a model learned from those where the condition ``learn`` holds.

    Words are separated by ASCII white space, with A to Z lower-cased; each document ends
    with a token of its own.  Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens that
    the training documents hold), ``train_tokens``, ``base_score`` (smoothed word
    frequencies alone) and ``score``, both as log10 of the text's probability.  Null and
    empty texts have just the end token.  Without training documents every token has the
    uniform chance.  Rows that share an id are scored one by one.
    """
    spark = docs.sparkSession
    learns = F.coalesce(F.expr(learn), F.lit(False))
    deleted = F.pmod(F.xxhash64("doc_id"), F.lit(HELD_BACK)) == 0
    use = F.when(~learns, SCORED).when(deleted, DELETED).otherwise(COUNTED)
    blocks = pack_blocks(docs.select(F.col("doc_id").cast("long"), "text", use.alias("use")), block_tokens)
    size = {r.use: r for r in blocks.groupBy("use").agg(
        F.sum("n_tokens").alias("tokens"), F.sum("n_docs").alias("documents")).collect()}
    tasks = 1 + sum(r.tokens for r in size.values()) // task_tokens
    counts = count_grams(blocks, order, tasks)
    known = counts.filter("n = 1").agg(F.sum("known_kept"), F.sum("known_total")).head()
    sizes = {column: {"tokens": sum(size[u].tokens for u in uses if u in size),
                      "documents": sum(size[u].documents for u in uses if u in size), "words": words or 0}
             for column, uses, words in (("kept", [COUNTED], known[0]), ("total", [COUNTED, DELETED], known[1]))}

    def answers(*columns):
        return counts.filter("block is not null").select("block", "n", "task", "size", *columns)

    def estimates(table, found, column):
        (row,) = table.to_pylist()
        block = Block(row)
        return block, Estimates(block, found.to_pylist(), order, sizes[column])

    def events(table: pa.Table, found: pa.Table) -> pa.Table:
        _, e = estimates(table, found, "kept")
        return pa.table({"chances": pa.array([np.concatenate(e.chances).astype("<f4").tobytes()], pa.binary()),
                         "contexts": pa.array([np.concatenate(e.contexts).astype("<u1").tobytes()], pa.binary())})

    held_back = blocks.filter(F.col("use") == DELETED)
    heard = answers("total", "deleted").join(held_back.select("block"), "block", "left_semi")
    weights = learn_weights(stored(held_back.groupBy("block").cogroup(heard.groupBy("block")).applyInArrow(
        events, "chances binary, contexts binary"), "lm-events"), order, 1 / (sizes["kept"]["words"] + 1))

    def score(table: pa.Table, found: pa.Table) -> pa.Table:
        block, e = estimates(table, found, "total")
        n, v = sizes["total"]["tokens"], sizes["total"]["words"]
        base = np.log10((e.counts[0] + 0.5) / (n + 0.5 * (v + 1)))
        model = np.log10(mixed(e.chances, e.contexts, weights, e.uniform)[-1])
        per_doc = [np.add.reduceat(x, block.starts) for x in ((e.counts[0] > 0).astype(np.int64), base, model)]
        return pa.table({"doc_id": block.doc_ids, "n_tokens": block.lengths, "n_known": per_doc[0],
                         "train_tokens": np.full(len(block.doc_ids), n, np.int64),
                         "base_score": per_doc[1], "score": per_doc[2]})

    return blocks.groupBy("block").cogroup(answers("total").groupBy("block")).applyInArrow(
        score, "doc_id bigint, n_tokens bigint, n_known bigint, train_tokens bigint, "
               "base_score double, score double")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents; a fifth of them, chosen by id, is held out from learning."""
    held_out = "coalesce(crc32(cast(doc_id as string)) % 5 = 1, false)"
    return score_documents(read_corpus(spark, data_dir, "documents"), f"not {held_out}").selectExpr(
        "doc_id", f"{held_out} as held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")

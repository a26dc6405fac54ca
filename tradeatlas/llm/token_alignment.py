"""Alignment of two tokenizers' tokens over the same texts.

Both tokenizers cover a text's bytes from start to end, so their tokens meet wherever a
token of each ends at the same byte.  These common ends cut the tokens into groups that
hold the same bytes, and the two tokens before a common end are linked.

Common ends are found by galloping: each end of the shorter list looks for its place in
the longer one from a place known to lie before it, in steps that double until they pass
it, then by halving the last step.  All ends of many documents take each step together.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tradeatlas.llm.common import Vocabulary, WorkerObject, gathered, read_corpus, some_texts, stored

# Each element of a list starts galloping where the one at the last multiple of this ended.
STRIDE = 16
# Bytes of the texts aligned together; words known to a worker, and their characters.
BYTES_AT_ONCE = 1 << 21
LINKS_AT_ONCE = 1 << 22
WORDS_KEPT, WORD_CHARS_KEPT = 1_000_000, 1 << 25


def gallop(values: np.ndarray, within: np.ndarray) -> np.ndarray:
    """For each of the increasing ``values``, the first place in ``within`` that is not less."""
    n = len(within)
    low = (np.zeros(len(values), np.int64) if len(values) <= STRIDE
           else np.repeat(gallop(values[::STRIDE], within), STRIDE)[:len(values)])
    high, going, step = low.copy(), np.arange(len(values)), 1
    while len(going):
        at = high[going]
        going = going[at < n]
        going = going[within[high[going]] < values[going]]
        low[going] = high[going] + 1
        high[going] += step
        step *= 2
    np.minimum(high, n, out=high)
    going = np.flatnonzero(low < high)
    while len(going):
        middle = (low[going] + high[going]) // 2
        less = within[middle] < values[going]
        low[going[less]] = middle[less] + 1
        high[going[~less]] = middle[~less]
        going = going[low[going] < high[going]]
    return low


def common_places(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``a`` and in ``b`` of the values that both increasing arrays hold."""
    if len(a) > len(b):
        return common_places(b, a)[::-1]
    at = gallop(a, b)
    held = np.flatnonzero(at < len(b))
    held = held[b[at[held]] == a[held]]
    return held, at[held]


class ByteLevelTokenizer:
    """A byte-level BPE file of the tokenizers library."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        # The vocabulary writes each byte as one character: printable ones as themselves,
        # the others in order from U+0100.
        shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        others = [b for b in range(256) if b not in shown]
        byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(others)}
        self.tokens = [b""] * self.tokenizer.get_vocab_size()
        for token, i in self.tokenizer.get_vocab(with_added_tokens=False).items():
            self.tokens[i] = bytes(byte[c] for c in token) if all(c in byte for c in token) else token.encode()

    def encode(self, texts: list[str]) -> list[int]:
        """The ids of all texts in a row."""
        return [i for t in texts for i in self.tokenizer.encode_batch_fast([t], add_special_tokens=False)[0].ids]


class PieceTokenizer:
    """A sentencepiece model; it puts a space before every text."""

    def __init__(self, path: str):
        self.model = SentencePieceProcessor(model_file=path)
        self.tokens = []
        for i in range(self.model.get_piece_size()):
            piece = self.model.id_to_piece(i)
            byte = re.fullmatch("<0x([0-9A-F]{2})>", piece)
            self.tokens.append(bytes.fromhex(byte[1]) if byte else piece.replace("▁", " ").encode())

    def encode(self, texts: list[str]) -> list[int]:
        """The ids of all texts in a row; each starts with the space that the model adds."""
        return [i for t in texts for i in self.model.encode(t[1:], num_threads=1)]


class WordTable:
    """Token ids of every word met, each with the space before it.

    No token of either tokenizer reaches past a space that follows other characters, so a
    text's tokens are those of its words.  New words are encoded together.
    """

    def __init__(self, tokenizers: list):
        self.tokenizers = tokenizers
        self.lengths = [np.array([len(t) for t in tok.tokens], np.int64) for tok in tokenizers]
        self.clear()

    def clear(self) -> None:
        self.words, self.chars = Vocabulary(), 0
        self.ids = [np.zeros(0, np.uint32) for _ in self.tokenizers]
        self.ends = [np.zeros(1, np.int64) for _ in self.tokenizers]
        self.exact = np.zeros(0, bool)

    def learn(self) -> None:
        """Encode the words numbered since the last call."""
        new = list(self.words)[len(self.exact):]
        self.chars += sum(map(len, new))
        for some in [new[i:i + 50_000] for i in range(0, len(new), 50_000)]:
            sizes = np.array([len(w.encode()) + 1 for w in some])
            # White space at a word's end would join the next word's, so a text ends there.
            cuts = [i + 1 for i, w in enumerate(some) if not w or w[-1].isspace()]
            texts = [" " + " ".join(some[a:b]) for a, b in zip([0, *cuts], [*cuts, len(some)]) if a < b]
            whole = [self._encode(i, texts, sizes) for i in range(len(self.tokenizers))]
            exact = np.ones(len(some), bool)
            if any(w is None for w in whole):  # a tokenizer changed some word's bytes
                alone = [[self._encode(i, [" " + word], sizes[k:k + 1]) for k, word in enumerate(some)]
                         for i in range(len(self.tokenizers))]
                exact = np.array([all(words) for words in zip(*alone)])
                none = (np.zeros(0, np.uint32), np.zeros(1, np.int64))
                whole = [tuple(np.concatenate(parts) for parts in zip(*(w or none for w in words)))
                         for words in alone]
            for i, (ids, counts) in enumerate(whole):
                self.ids[i] = np.concatenate([self.ids[i], ids])
                self.ends[i] = np.concatenate([self.ends[i], self.ends[i][-1] + np.cumsum(counts)])
            self.exact = np.concatenate([self.exact, exact])

    def _encode(self, i: int, texts: list[str], sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
        """Ids of texts, and how many each of their words has; None if the bytes differ."""
        tokenizer = self.tokenizers[i]
        ids = tokenizer.encode(texts)
        if b"".join(map(tokenizer.tokens.__getitem__, ids)) != "".join(texts).encode():
            return None
        ids = np.array(ids, np.uint32)
        ends = np.cumsum(self.lengths[i][ids])
        cuts = np.searchsorted(ends, np.cumsum(sizes)) + 1
        return ids, np.diff(cuts, prepend=0)

    def encode(self, i: int, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of a row of words, and how many each has."""
        return gathered(self.ids[i], self.ends[i], words)


def words_of(text: str) -> list[str]:
    """Parts of a text, cut at the spaces that follow other characters than white space."""
    body = text.rstrip(" ")
    words = parts = body.split(" ")
    if "" in parts or re.search(r"\s ", body):
        words = parts[:1]
        for before, part in zip(parts, parts[1:]):
            if before and not before[-1].isspace():
                words.append(part)
            else:
                words[-1] += " " + part
    words[-1] += text[len(body):]
    return words


@dataclass
class Alignment:
    """Tokens of some texts in a row, and their groups.

    ``ids`` has both tokenizers' ids.  ``tokens`` says how many each text has, ``ends``
    how many come up to the end of each group, and ``groups`` how many groups each text has.
    """

    ids: list[np.ndarray]
    tokens: list[np.ndarray]
    ends: list[np.ndarray]
    groups: np.ndarray


class Aligner:
    """Aligns texts; remembers how words are encoded."""

    def __init__(self, a_path: str, b_path: str):
        self.tables = [ByteLevelTokenizer(a_path), PieceTokenizer(b_path)]
        self.table = WordTable(self.tables)

    def align(self, texts: list[str | None]) -> Alignment:
        """Align each text with a space before it.

        Null and empty texts have no tokens, nor have texts whose bytes a tokenizer changes.
        """
        table = self.table
        if len(table.words) > WORDS_KEPT or table.chars > WORD_CHARS_KEPT:
            table.clear()
        words = [np.fromiter(map(table.words.__getitem__, words_of(t)), np.int64) if t else
                 np.zeros(0, np.int64) for t in texts]
        table.learn()
        words = [w if table.exact[w].all() else w[:0] for w in words]
        sizes = np.array([len(w) for w in words])
        words = np.concatenate([*words, np.zeros(0, np.int64)])
        ids, tokens, ends = [], [], []
        for i in (0, 1):
            some, counts = table.encode(i, words)
            ids.append(some)
            tokens.append(np.diff(np.concatenate([[0], np.cumsum(counts)])[np.cumsum(sizes)], prepend=0))
            ends.append(np.cumsum(table.lengths[i][some]))
        # Texts end at the same byte for both, so no group reaches from one to the next.
        places = common_places(*ends)
        last = np.searchsorted(places[0], np.cumsum(tokens[0]) - 1, "right")
        return Alignment(ids, tokens, [p + 1 for p in places], np.diff(last, prepend=0))

    def batches(self, texts: pa.Array) -> Iterator[tuple[int, int, Alignment]]:
        """Alignments of consecutive texts, with the places of the first and after the last."""
        start = 0
        for some in some_texts(texts, BYTES_AT_ONCE):
            yield start, start + len(some), self.align(some.to_pylist())
            start += len(some)


def _pieces(array: np.ndarray, counts: np.ndarray) -> list[bytes]:
    ends = np.cumsum(counts)
    return [array[e - n:e].tobytes() for n, e in zip(counts.tolist(), ends.tolist())]


class GroupText:
    """Writes groups as text: ids joined by commas, ``|`` between the sides, ``;`` between groups."""

    def __init__(self, sizes: list[int]):
        width = len(str(max(sizes))) + 1
        self.cells = [np.array([f"{i}{mark}".encode() for i in range(size) for mark in marks], f"S{width}")
                      .view(np.uint8).reshape(-1, width) for size, marks in zip(sizes, (",|", ",;"))]

    def write(self, found: Alignment) -> list[bytes]:
        """The groups of every text."""
        cells = np.zeros((sum(map(len, found.ids)), self.cells[0].shape[1]), np.uint8)
        for side in (0, 1):
            ids, ends, others = found.ids[side], found.ends[side], found.ends[1 - side]
            last = np.zeros(len(ids), np.int64)
            last[ends - 1] = 1
            # Tokens of the first side follow the earlier groups of the second; those of
            # the second also follow their own group of the first.
            before = others if side else np.concatenate([[0], others[:-1]])[:len(others)]
            places = np.arange(len(ids)) + np.repeat(before, np.diff(ends, prepend=0))
            cells[places] = self.cells[side][2 * ids.astype(np.int64) + last]
        used = cells != 0
        text, ends = cells[used].tobytes(), np.concatenate([[0], np.cumsum(used.sum(axis=1))])
        ends = ends[np.cumsum(found.tokens[0] + found.tokens[1])].tolist()
        return [text[a:max(a, b - 1)] for a, b in zip([0, *ends], ends)]


def align_documents(docs: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """Both tokenizers' ids and groups for every document.

    Returns ``doc_id``, ``a_ids`` and ``b_ids``, and ``a_ends`` and ``b_ends``: how many
    tokens of each side the groups up to each one hold.  All are unsigned 32-bit
    little-endian integers.  ``a_path`` names a byte-level BPE file, ``b_path`` a
    sentencepiece model.  Null and empty texts have no tokens, nor have texts that a
    tokenizer does not give back byte for byte.
    """
    shared = WorkerObject(docs.sparkSession, Aligner, a_path, b_path)

    def run(batches):
        for batch in batches:
            for start, end, found in shared.get().batches(batch.column("text")):
                columns = {"doc_id": batch.column("doc_id").slice(start, end - start)}
                for side, name in enumerate("ab"):
                    before = np.cumsum(found.tokens[side]) - found.tokens[side]
                    ends = found.ends[side] - np.repeat(before, found.groups)
                    columns[f"{name}_ids"] = _pieces(found.ids[side].astype("<u4"), found.tokens[side])
                    columns[f"{name}_ends"] = _pieces(ends.astype("<u4"), found.groups)
                yield pa.RecordBatch.from_pydict(columns)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, a_ids binary, a_ends binary, b_ids binary, b_ends binary")


def linked_documents(docs: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """Counts of tokens and groups of every document, a digest of its groups, and its links.

    ``links`` holds one unsigned 64-bit integer for each group: the id of its last
    ``a`` token in the upper half and that of its last ``b`` token in the lower one.
    """
    shared = WorkerObject(docs.sparkSession, lambda *paths: (a := Aligner(*paths), GroupText(
        [len(t.tokens) for t in a.tables])), a_path, b_path)

    def run(batches):
        aligner, writer = shared.get()
        for batch in batches:
            for start, end, found in aligner.batches(batch.column("text")):
                a, b = (found.ids[i][found.ends[i] - 1].astype("<u8") for i in (0, 1))
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column("doc_id").slice(start, end - start),
                    "n_a": found.tokens[0], "n_b": found.tokens[1], "n_groups": found.groups,
                    "groups_sha256": [sha256(t).hexdigest() if t else "" for t in writer.write(found)],
                    "links": _pieces(a << np.uint64(32) | b, found.groups)})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, n_a bigint, n_b bigint, n_groups bigint, groups_sha256 string, links binary")


def link_counts(linked: DataFrame) -> DataFrame:
    """How often each pair of ids is linked: ``a``, ``b``, ``n``, and ``best`` if no other
    ``a`` is linked more often with this ``b``.

    Of two linked tokens one ends with the other's bytes, so the number of pairs is
    bounded by the tokens' lengths, whatever the texts.
    """

    def count(batches):
        pairs, counts, waiting, size = np.zeros(0, np.uint64), np.zeros(0, np.int64), [], 0

        def added():
            every, places = np.unique(np.concatenate([pairs, *waiting]), return_inverse=True)
            total = np.bincount(places[len(pairs):], minlength=len(every))
            total[places[:len(pairs)]] += counts
            return every, total

        for batch in batches:
            for links in batch.column(0):
                waiting.append(np.frombuffer(links.as_py(), "<u8"))
                size += len(waiting[-1])
                if size >= LINKS_AT_ONCE:
                    pairs, counts = added()
                    waiting, size = [], 0
        pairs, counts = added()
        yield pa.RecordBatch.from_pydict({"a": (pairs >> np.uint64(32)).astype(np.int64),
                                          "b": (pairs & np.uint64(0xFFFFFFFF)).astype(np.int64), "n": counts})

    totals = linked.select("links").mapInArrow(count, "a bigint, b bigint, n bigint").groupBy("a", "b").agg(
        F.sum("n").alias("n"))
    return totals.withColumn("best", F.col("n") == F.max("n").over(Window.partitionBy("b")))


def rate_links(linked: DataFrame) -> DataFrame:
    """Replaces ``links`` by ``n_links``, ``n_best`` (links that are their ``b`` token's most
    frequent) and ``count_sum`` (the corpus-wide counts of all links' pairs).

    The counts are broadcast: see ``link_counts`` for their bound.
    """
    table = link_counts(linked).orderBy("a", "b").toArrow()
    a, b, n, best = (table[c].to_numpy() for c in ("a", "b", "n", "best"))
    shared = linked.sparkSession.sparkContext.broadcast(
        (a.astype(np.uint64) << np.uint64(32) | b.astype(np.uint64), n, best.astype(np.int64)))
    columns = [c for c in linked.columns if c != "links"]

    def rate(batches):
        pairs, counts, best = shared.value
        for batch in batches:
            found = []
            for links in batch.column(batch.num_columns - 1):
                places = np.searchsorted(pairs, np.frombuffer(links.as_py(), "<u8"))
                found.append((len(places), int(best[places].sum()), int(counts[places].sum())))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], *(pa.array(c, pa.int64()) for c in zip(*found))],
                [*columns, "n_links", "n_best", "count_sum"])

    kinds = ", ".join(f"{c} {linked.schema[c].dataType.simpleString()}" for c in columns)
    return linked.select(*columns, "links").mapInArrow(
        rate, f"{kinds}, n_links bigint, n_best bigint, count_sum bigint")


def aligned_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How a byte-level and a piece tokenizer agree on every document."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    linked = stored(linked_documents(read_corpus(spark, data_dir, "documents"), f"{folder}/byte_bpe_50k.json",
                                     f"{folder}/piece_bpe_32k.model"), "aligned-documents", "zstd")
    return rate_links(linked).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
                                     "groups_sha256")

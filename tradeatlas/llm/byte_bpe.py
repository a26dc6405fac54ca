"""Byte-level BPE as a lazily built transducer, with streaming decode.

Merging bytes by rank gives the one token sequence in which every adjacent pair
of tokens is itself what merging gives for their joined bytes.  So each prefix of
a piece has one last token, and a token is final once every continuation passes
through its end.  The transducer reads a byte at a time, keeps only the bytes that
are not final yet, and emits tokens as they become final.  Its states and steps are
built when an input first needs them, then reused.  Words share a state as soon as
what they began with no longer matters for the tokens to come.
"""

from __future__ import annotations

import base64
import os
import re
from array import array
from collections.abc import Iterable, Iterator
from hashlib import sha256

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from tradeatlas.llm.common import RecentMemo, WorkerObject, read_corpus

# How the rank files' vocabularies split text into pieces that never merge.
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"""
                 r"""|\s+(?!\S)|\s+""")
# Text can be cut before any white space that follows other characters: no piece
# spans such a place.  (Python also counts U+001C to U+001F as white space.)
_CHUNK = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+")
# States, and answers on pairs of tokens, kept per worker before they are built anew.
STATES_KEPT = 200_000
PAIRS_KEPT = 400_000


def load_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a rank file: one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def token_table(ranks: dict[bytes, int]) -> list[bytes]:
    """Each id's bytes; ids without a token have none."""
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    return tokens


def merge_by_rank(data: bytes, ranks: dict[bytes, int]) -> Iterator[list[bytes]]:
    """The defining procedure: join the neighbours of lowest rank until none has one.

    Yields the parts after each join, the single bytes first.
    """
    parts = [data[i:i + 1] for i in range(len(data))]
    while True:
        yield parts
        rank, i = min(((ranks.get(parts[i] + parts[i + 1], len(ranks)), i)
                       for i in range(len(parts) - 1)), default=(len(ranks), 0))
        if rank == len(ranks):
            return
        parts = [*parts[:i], parts[i] + parts[i + 1], *parts[i + 2:]]


# A token's outermost parts while it is built, each with the rank at which it grows.
_Edge = list[tuple[bytes, int]]


class _State:
    """Bytes read but not final, after the last final token or one that acts like it."""

    __slots__ = ("context", "pending", "starts", "live", "steps", "rest")

    def __init__(self, context: bytes, pending: bytes, starts: tuple[int, ...],
                 live: tuple[int, ...]):
        self.context, self.pending = context, pending
        self.starts = starts  # for each prefix of pending: where its last token starts
        self.live = live      # where a token that ends later can start
        self.steps: dict[int, tuple[tuple[int, ...], _State]] = {}
        self.rest: tuple[int, ...] | None = None


class MergeTransducer:
    """Encodes the bytes of one piece at a time."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.open_ends = {t[:n] for t in ranks for n in range(1, len(t))}
        self.edges: dict[bytes, tuple[_Edge, _Edge] | None] = {}
        self.pairs: dict[tuple[bytes, bytes], bool] = {}
        self._forget()

    def _forget(self) -> None:
        self.start = _State(b"", b"", (0,), (0,))
        self.states = {(b"", b""): self.start}
        self.alike: dict[tuple[bytes, tuple[tuple[bytes, int], ...]], bytes] = {}

    def _edges(self, token: bytes) -> tuple[_Edge, _Edge] | None:
        """First and last parts of ``token`` while merging builds it; None if it never does.

        Each part comes with the rank at which it grows into the next one.
        """
        if token not in self.edges:
            history = list(merge_by_rank(token, self.ranks))
            sides = [list(dict.fromkeys(parts[i] for parts in history)) for i in (0, -1)]
            self.edges[token] = None if len(history[-1]) > 1 else tuple(
                [(part, self.ranks[grown] if grown else len(self.ranks))
                 for part, grown in zip(side, [*side[1:], None])] for side in sides)
        return self.edges[token]

    def _follows(self, left: bytes, right: bytes) -> bool:
        """Whether merging the joined bytes gives just these two tokens.

        It does unless a part at the end of ``left`` joins one at the start of
        ``right`` before either has grown on.
        """
        edges = self._edges(right)
        if edges is None:
            return False
        if not left:
            return True
        rank_of, none = self.ranks.get, len(self.ranks)
        ends, heads = iter(self._edges(left)[1]), iter(edges[0])
        (end, end_grows), (head, head_grows) = next(ends), next(heads)
        while True:
            across = rank_of(end + head, none)
            if across < end_grows and across <= head_grows:
                return False
            if end_grows == head_grows == none:
                return True
            if end_grows <= head_grows:
                end, end_grows = next(ends)
            else:
                head, head_grows = next(heads)

    def _context(self, token: bytes, text: bytes) -> bytes:
        """One token for all that let the same tokens follow as ``token`` does, from ``text`` on.

        Only those parts at its end matter that can join a start of ``text``, and the
        ranks between which they last.
        """
        ends: list[tuple[bytes, int]] = []
        for end, grows in self._edges(token)[1] if token else ():
            if not self._joins(end, text):
                end = b""
                if ends and not ends[-1][0]:
                    ends.pop()
            ends.append((end, grows))
        return self.alike.setdefault((text, tuple(ends)), token) if any(end for end, _ in ends) else b""

    def _joins(self, end: bytes, text: bytes) -> bool:
        """Whether ``end`` makes a token with a start of ``text`` or of what may come after it."""
        return end + text in self.open_ends or any(
            end + text[:n] in self.ranks for n in range(1, len(text) + 1))

    def _last_start(self, state: _State, text: bytes) -> int:
        """Where the last token of ``text`` starts."""
        ranks, starts, pairs = self.ranks, state.starts, self.pairs
        for start in state.live:
            token = text[start:]
            if token in ranks:
                pair = (text[starts[start]:start] if start else state.context, token)
                follows = pairs.get(pair)
                if follows is None:
                    if len(pairs) >= PAIRS_KEPT:
                        pairs.clear()
                    follows = pairs[pair] = self._follows(*pair)
                if follows:
                    return start
        raise ValueError(f"no token ends at byte {text[-1]}")

    def _state(self, context: bytes, pending: bytes, starts: tuple[int, ...],
               live: tuple[int, ...]) -> _State:
        key = (context, pending)
        found = self.states.get(key)
        if found is None:
            found = self.states[key] = _State(context, pending, starts, live)
        return found

    def _step(self, state: _State, byte: int) -> tuple[tuple[int, ...], _State]:
        text, open_ends = state.pending + bytes((byte,)), self.open_ends
        starts = (*state.starts, self._last_start(state, text))
        live = [start for start in state.live if text[start:] in open_ends]
        live.append(len(text))
        emitted, context = [], state.context
        if live[0]:  # else a token from the very front may still come: nothing is final
            # What all paths from the live places back to the front share is final.
            final = live[-1]
            for other in live:
                while final != other:
                    if final > other:
                        final = starts[final]
                    else:
                        other = starts[other]
            if final:
                context = text[starts[final]:final]
                end = final
                while end:
                    emitted.append(self.ranks[text[starts[end]:end]])
                    end = starts[end]
                emitted.reverse()
                text = text[final:]
                starts = (0, *[s - final for s in starts[final + 1:]])
                live = [i - final for i in live]
        context = b"" if live[0] else self._context(context, text)
        step = state.steps[byte] = (tuple(emitted), self._state(context, text, starts, tuple(live)))
        return step

    def _flush(self, state: _State) -> tuple[int, ...]:
        if state.rest is None:
            rest, end = [], len(state.pending)
            while end:
                rest.append(self.ranks[state.pending[state.starts[end]:end]])
                end = state.starts[end]
            state.rest = tuple(reversed(rest))
        return state.rest

    def encode(self, piece: bytes) -> list[int]:
        if len(self.states) > STATES_KEPT:
            self._forget()
        ids: list[int] = []
        state = self.start
        for byte in piece:
            step = state.steps.get(byte) or self._step(state, byte)
            if step[0]:
                ids += step[0]
            state = step[1]
        ids += self._flush(state)
        return ids


class Encoder:
    """Texts to ids as little-endian 32-bit integers; remembers recurring chunks."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.transducer = MergeTransducer(ranks)
        self.split = regex.compile(pattern).findall
        self.pieces = RecentMemo(self._encode_piece)
        self.chunks = RecentMemo(self._encode_chunk)

    def _encode_piece(self, piece: str) -> bytes:
        data = piece.encode("utf-8", "replace")
        rank = self.ranks.get(data)
        return array("I", self.transducer.encode(data) if rank is None else (rank,)).tobytes()

    def _encode_chunk(self, chunk: str) -> bytes:
        return b"".join([self.pieces[piece] for piece in self.split(chunk)])

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.chunks.__getitem__, _CHUNK.findall(text)))


class Utf8Stream:
    """Incremental UTF-8 decoding: holds back a character until its last byte arrives."""

    def __init__(self):
        self.held = b""

    def feed(self, data: bytes) -> str:
        data = self.held + data
        cut = len(data)
        for back in range(1, min(4, len(data)) + 1):
            byte = data[-back]
            if byte & 0xC0 != 0x80:  # a lead byte says how many bytes it needs
                needs = 1 if byte < 0xC0 else 2 if byte < 0xE0 else 3 if byte < 0xF0 else 4
                cut -= back if needs > back else 0
                break
        self.held = data[cut:]
        return data[:cut].decode("utf-8", "replace")

    def finish(self) -> str:
        rest, self.held = self.held, b""
        return rest.decode("utf-8", "replace")


def decode_stream(ids: Iterable[int], tokens: list[bytes], per_step: int = 4096) -> Iterator[str]:
    """Text of ``ids`` in steps of ``per_step`` tokens, each step whole characters."""
    stream, buffer = Utf8Stream(), []
    for token_id in ids:
        buffer.append(tokens[token_id])
        if len(buffer) == per_step:
            yield stream.feed(b"".join(buffer))
            buffer.clear()
    yield stream.feed(b"".join(buffer))
    yield stream.finish()


def _mapped(df: DataFrame, source: str, target: str, kind: pa.DataType, start) -> DataFrame:
    """``doc_id`` and ``target``, made from ``source`` by the function ``start()`` returns."""
    def run(batches):
        convert = start()
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([convert(v.as_py()) for v in batch.column(1)], kind)],
                ["doc_id", target])

    doc_id = df.schema["doc_id"].dataType.simpleString()
    spark_kind = "string" if kind == pa.large_string() else "binary"
    return df.select("doc_id", source).mapInArrow(run, f"doc_id {doc_id}, {target} {spark_kind}")


def encode_documents(docs: DataFrame, ranks: dict[bytes, int],
                     pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``doc_id`` and ``ids binary``: the text's token ids, four bytes each, little-endian.

    Null and empty texts have no ids.
    """
    shared = WorkerObject(docs.sparkSession, Encoder, ranks, pattern)

    def start():
        return lambda text: shared.get().encode(text or "")

    return _mapped(docs, "text", "ids", pa.large_binary(), start)


def decode_documents(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``doc_id`` and ``text`` of the ids that ``encode_documents`` returns."""
    shared = WorkerObject(encoded.sparkSession, token_table, ranks)

    def start():
        return lambda ids: "".join(decode_stream(array("I", ids or b""), shared.get()))

    return _mapped(encoded, "ids", "text", pa.large_string(), start)


def tokenize_documents(spark: SparkSession, data_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Token counts and digests of every document's ids and of the text they decode to."""
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return token_digests(read_corpus(spark, data_dir, "documents"), load_ranks(path))


def token_digests(docs: DataFrame, ranks: dict[bytes, int], with_ids: bool = False) -> DataFrame:
    """Encode and decode ``docs`` in one pass; see ``tokenize_documents``.

    ``with_ids`` adds the column ``ids`` as ``encode_documents`` returns it.
    """
    shared = WorkerObject(docs.sparkSession, lambda r: (Encoder(r), token_table(r)), ranks)

    def run(batches):
        encoder, tokens = shared.get()
        for batch in batches:
            ids = [encoder.encode(t.as_py() or "") for t in batch.column("text")]
            decoded = ["".join(decode_stream(array("I", i), tokens)).encode() for i in ids]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"),
                "n_tokens": pa.array([len(i) // 4 for i in ids], pa.int64()),
                "ids_sha256": [sha256(i).hexdigest() for i in ids],
                "decoded_sha256": [sha256(d).hexdigest() for d in decoded],
                **({"ids": pa.array(ids, pa.large_binary())} if with_ids else {})})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
        + (", ids binary" if with_ids else ""))

"""Token ids in seekable zstandard files.

A file is a row of independent zstandard frames, one per document in ascending
``doc_id`` order, each holding the ids as little-endian unsigned 32-bit integers.
Two skippable frames follow: the documents' ids, and the seek table of the public
zstandard seekable format with every frame's sizes and checksum.  Any zstandard
tool can unpack the whole file; a reader that wants single documents decompresses
only their frames.
"""

from __future__ import annotations

import os
import struct
import uuid
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import xxhash
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from tradeatlas.llm.common import Vocabulary, WorkerObject, gathered, read_corpus, some_texts, stored
from tradeatlas.session import fresh_path

END_ID = 1
# A file is closed once it holds this many ids or documents.
FILE_IDS, FILE_DOCS = 1 << 27, 1 << 20

# Constants of the zstandard seekable format: the skippable frame holding the seek
# table, the number that ends it, and the flag that says entries have checksums.
SEEK_TABLE_FRAME = 0x184D2A5E
SEEK_TABLE_END = 0x8F92EAB1
HAS_CHECKSUMS = 0x80
DOC_IDS_FRAME = 0x184D2A50

# Python splits at these characters too, but the tokenizer doesn't see them as white space.
_NOT_SPACE = "\x1c\x1d\x1e\x1f"
_WORDS = regex.compile(rf"[\S{_NOT_SPACE}]+")
# Stands between new words; words that hold it are encoded alone.  The vocabulary writes
# bytes as characters, this one as the second.
_MARK, _PLAIN_MARK = "\x01", "\u0101"
# Words known to a worker, their characters, and bytes of the texts encoded together.
WORDS_KEPT, WORD_CHARS_KEPT = 1_000_000, 1 << 25
BYTES_AT_ONCE = 1 << 21


def _checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


class TokenFileWriter:
    def __init__(self, folder: str):
        self.path = f"{folder}/{uuid.uuid4().hex}.tok.zst"
        filesystem, path = fs.FileSystem.from_uri(self.path)
        self.out = filesystem.open_output_stream(path, compression=None)
        self.compressor = zstandard.ZstdCompressor(level=3)
        self.doc_ids: list[int] = []
        self.entries: list[tuple[int, int, int]] = []
        self.n_ids = 0

    def add(self, doc_id: int, ids: bytes) -> None:
        frame = self.compressor.compress(ids)
        self.out.write(frame)
        self.doc_ids.append(doc_id)
        self.entries.append((len(frame), len(ids), _checksum(ids)))
        self.n_ids += len(ids) // 4

    def close(self) -> dict:
        """Finish the file; returns its manifest row."""
        doc_ids = np.array(self.doc_ids, "<i8").tobytes()
        self.out.write(struct.pack("<II", DOC_IDS_FRAME, len(doc_ids)) + doc_ids)
        self.entries.append((len(doc_ids) + 8, 0, _checksum(b"")))
        table = np.array(self.entries, "<u4").tobytes() + struct.pack(
            "<IBI", len(self.entries), HAS_CHECKSUMS, SEEK_TABLE_END)
        self.out.write(struct.pack("<II", SEEK_TABLE_FRAME, len(table)) + table)
        self.out.close()
        return {"path": self.path, "first_doc": self.doc_ids[0], "n_docs": len(self.doc_ids),
                "n_ids": self.n_ids}


class TokenFile:
    """Reads documents of one file by their number in it."""

    def __init__(self, path: str):
        filesystem, local = fs.FileSystem.from_uri(path)
        self.path, self.file = path, filesystem.open_input_file(local)
        size = self.file.size()
        n_frames, _, end = struct.unpack("<IBI", self.file.read_at(9, size - 9))
        if end != SEEK_TABLE_END:
            raise ValueError(f"{path} has no seek table")
        table = self.file.read_at(12 * n_frames, size - 9 - 12 * n_frames)
        self.entries = np.frombuffer(table, "<u4").reshape(-1, 3).astype("int64")
        self.offsets = np.concatenate([[0], np.cumsum(self.entries[:, 0])])
        ids_at = int(self.offsets[-2]) + 8
        self.doc_ids = np.frombuffer(self.file.read_at(int(self.offsets[-1]) - ids_at, ids_at), "<i8")
        self.unpack = zstandard.ZstdDecompressor().decompress

    def read(self, index: int) -> bytes:
        """The ids of one document, checked against the stored checksum."""
        packed, size, checksum = map(int, self.entries[index])
        data = self.unpack(self.file.read_at(packed, int(self.offsets[index])), max_output_size=size)
        if _checksum(data) != checksum:
            raise ValueError(f"{self.path}: document {self.doc_ids[index]} is damaged")
        return data

    def find(self, doc_id: int) -> list[bytes]:
        """The ids of every document with this id."""
        return [self.read(i) for i in range(*np.searchsorted(self.doc_ids, [doc_id, doc_id + 1]))]

    def __iter__(self) -> Iterator[tuple[int, bytes]]:
        return ((int(d), self.read(i)) for i, d in enumerate(self.doc_ids))


def _ids(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids


class WordEncoder:
    """Encodes texts with a tokenizer that treats words between white space apart.

    The tokenizer encodes each distinct word once while it stays in the vocabulary.  ASCII
    words are encoded in lower case and apart from the punctuation at their end, as the
    tokenizer itself takes them; other words, and those that may hold a special token,
    just as they are.
    """

    def __init__(self, tokenizer_path: str):
        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        # Lower-case ASCII letters stay as they are, so they need no normalising or splitting.
        self.plain = Tokenizer.from_file(tokenizer_path)
        self.plain.normalizer, self.plain.pre_tokenizer = None, pre_tokenizers.WhitespaceSplit()
        self._clear()

    def _clear(self) -> None:
        self.words, self.parts, self.chars = Vocabulary(), Vocabulary(), 0
        self.parts_of = np.zeros((0, 2), np.int64)
        self.ids, self.ends = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Each text's ids, four bytes each; null and empty texts have none."""
        if len(self.words) > WORDS_KEPT or self.chars > WORD_CHARS_KEPT:
            self._clear()
        words = pc.utf8_split_whitespace(pc.fill_null(texts, ""))
        if pc.any(pc.match_substring_regex(texts, f"[{_NOT_SPACE}]")).as_py():
            words = pa.array([_WORDS.findall(t or "") for t in texts.to_pylist()], pa.list_(pa.string()))
        found = words.flatten().dictionary_encode()
        known = np.fromiter(map(self.words.__getitem__, found.dictionary.to_pylist()), np.int64,
                            len(found.dictionary))
        texts_end = np.concatenate([[0], np.cumsum(pc.list_value_length(words).to_numpy())])
        self._split(list(self.words)[len(self.parts_of):])
        self._learn(list(self.parts)[len(self.ends) - 1:])
        ids, counts = gathered(self.ids, self.ends, self.parts_of[known[found.indices.to_numpy()]].ravel())
        ends = np.concatenate([[0], np.cumsum(counts)])[2 * texts_end].tolist()
        return [ids[a:b].astype("<u4").tobytes() for a, b in zip(ends, ends[1:])]

    def _split(self, words: list[str]) -> None:
        """Number the parts of new words."""
        parts = []
        for word in words:
            stem, tail = word, ""
            if word.isascii() and "<|" not in word:
                stem = word.rstrip(".,;:!?")
                stem, tail = (stem.lower(), word[len(stem):]) if stem[-1:].isalnum() else (word, "")
            parts += stem, tail
        self.parts_of = np.concatenate([self.parts_of, np.fromiter(
            map(self.parts.__getitem__, parts), np.int64, len(parts)).reshape(-1, 2)])

    def _learn(self, words: list[str]) -> None:
        """Encode new words, all plain ones and all others in one call each."""
        self.chars += sum(map(len, words))
        plain = np.array([w.isascii() and w.isalpha() for w in words], bool)
        order = np.concatenate([np.flatnonzero(plain), np.flatnonzero(~plain)])
        parts = [self._encode(self.plain, _PLAIN_MARK, [w for w, p in zip(words, plain) if p]),
                 self._encode(self.tokenizer, _MARK, [w for w, p in zip(words, plain) if not p])]
        ids, counts = (np.concatenate(part) for part in zip(*parts))
        ids, counts = gathered(ids, np.concatenate([[0], np.cumsum(counts)]), np.argsort(order))
        self.ids = np.concatenate([self.ids, ids])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(counts)])

    def _encode(self, tokenizer: Tokenizer, mark: str, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of words, told apart by a mark that is a word of its own."""
        if not words:
            return np.zeros(0, np.uint32), np.zeros(0, np.int64)
        (end,) = _ids(tokenizer, mark)
        ids = np.array(_ids(tokenizer, f" {mark} ".join(w if mark not in w else "" for w in words)), np.uint32)
        marks = np.flatnonzero(ids == end)
        counts = np.diff(np.concatenate([[-1], marks, [len(ids)]])) - 1
        ids = np.delete(ids, marks)
        for i, word in enumerate(words):
            if mark in word:
                own = _ids(tokenizer, word)
                ids = np.insert(ids, counts[:i].sum(), own)
                counts[i] = len(own)
        return ids, counts


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str,
                      end_id: int = END_ID, file_ids: int = FILE_IDS) -> DataFrame:
    """Encode ``docs`` and write their ids to files in ``folder``; returns the manifest.

    Null texts count as empty, and every document ends with ``end_id``.  Rows with a
    null ``doc_id`` are left out, as files are ordered by it.  Every attempt of a task
    writes files of its own, and the manifest names only those of attempts that
    finished.  An empty input writes no file.
    """
    filesystem, local = fs.FileSystem.from_uri(folder)
    filesystem.create_dir(local, recursive=True)
    end = np.array([end_id], "<u4").tobytes()
    schema = "path string, first_doc bigint, n_docs bigint, n_ids bigint"

    shared = WorkerObject(docs.sparkSession, WordEncoder, tokenizer_path)

    def write(batches):
        encoder, out = shared.get(), None
        for batch in batches:
            done = []
            encoded = chain.from_iterable(map(encoder.encode, some_texts(batch.column("text"), BYTES_AT_ONCE)))
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoded):
                out = out or TokenFileWriter(folder)
                out.add(doc_id, ids + end)
                if out.n_ids >= file_ids or len(out.doc_ids) >= FILE_DOCS:
                    done.append(out.close())
                    out = None
            if done:
                yield pa.RecordBatch.from_pylist(done)
        if out:
            yield pa.RecordBatch.from_pylist([out.close()])

    ordered = (docs.select(F.col("doc_id").cast("long"), "text").filter("doc_id is not null")
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    return stored(ordered.mapInArrow(write, schema), "token-file-manifest")


def read_token_files(manifest: DataFrame) -> DataFrame:
    """Every document in the manifest's files: where its ids start, their number and CRC-32."""
    before = Window.orderBy("first_doc", "path").rowsBetween(Window.unboundedPreceding, -1)
    files = manifest.select("path", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("start"))

    def read(batches):
        for batch in batches:
            for path, start in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist()):
                rows = []
                for doc_id, ids in TokenFile(path):
                    rows.append((doc_id, start, len(ids) // 4, zlib.crc32(ids)))
                    start += len(ids) // 4
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, pa.int64()) for column in zip(*rows)],
                    ["doc_id", "start", "n_tokens", "ids_crc32"])

    return files.repartition(max(1, manifest.count())).mapInArrow(
        read, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def token_file_index(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Write all documents' ids to token files and describe them as read back."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return read_token_files(write_token_files(
        read_corpus(spark, data_dir, "documents"), fresh_path(spark, "token-files"), path))

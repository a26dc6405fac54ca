"""Finding benchmark passages in documents with Wu-Manber search.

Both sides are reduced to lower-case words joined by single spaces.  Every window
of consecutive item words is a pattern.  The search reads one block of bytes at a
time: a shift table says how far the text can be skipped because no pattern holds
that block any later, and where nothing can be skipped the block selects the few
patterns that are compared directly.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeatlas.llm.common import read_corpus, stored

WINDOW_WORDS = 10
# Patterns below this length get tables of their own, so that a few short items
# do not shorten the skips of all others.
SHORT_PATTERN = 24
# Item text one search holds; its tables take about a hundred times as much memory.
# Larger benchmarks are searched in parts.
ITEM_BYTES = 4 << 20

# Maps A-Z to a-z and every ASCII byte that is neither letter nor digit to a space.
_WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()

HITS_SCHEMA = ("doc_id bigint, n_words bigint, spans array<struct<first:int, last:int>>, "
               "items array<string>")


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(_WORD_BYTES).split()


class PatternSearch:
    """Wu-Manber tables over patterns that map to the items holding them."""

    def __init__(self, patterns: dict[bytes, tuple[str, ...]]):
        self.patterns = patterns
        self.shortest = min(map(len, patterns))
        self.block = max(1, min(8, self.shortest // 2))
        self.skip = self.shortest - self.block + 1
        self.shift: dict[bytes, int] = {}
        self.buckets: defaultdict[bytes, list[bytes]] = defaultdict(list)
        for pattern in patterns:
            for end in range(self.block, self.shortest + 1):
                block = pattern[end - self.block:end]
                self.shift[block] = min(self.shift.get(block, self.skip), self.shortest - end)
            self.buckets[block].append(pattern)

    def occurrences(self, text: bytes) -> Iterator[tuple[int, bytes]]:
        """(start, pattern) of every occurrence, overlapping ones too, by start."""
        size, shift, skip, end = self.block, self.shift.get, self.skip, self.shortest
        while end <= len(text):
            block = text[end - size:end]
            step = shift(block, skip)
            if step:
                end += step
                continue
            for pattern in self.buckets[block]:
                if text.startswith(pattern, end - self.shortest):
                    yield end - self.shortest, pattern
            end += 1


def build_searches(items: list[tuple[str, str | None]],
                   window: int = WINDOW_WORDS) -> list[PatternSearch]:
    """Searches for every window of the items; an item of fewer words is one window."""
    short, long = {}, {}
    for item_id, text in items:
        words, own = words_of(text), (item_id,)  # shared by all the item's windows
        for i in range(max(1, len(words) - window + 1) if words else 0):
            pattern = b" " + b" ".join(words[i:i + window]) + b" "
            found = short if len(pattern) < SHORT_PATTERN else long
            others = found.get(pattern, ())
            found[pattern] = others if item_id in others else others + own if others else own
    return [PatternSearch(p) for p in (short, long) if p]


def find_items(text: str | None, searches: list[PatternSearch]):
    """Word count, merged ranges of hit words (last inclusive) and ids of the items found."""
    words = words_of(text)
    joined = b" " + b" ".join(words) + b" "
    ranges, items = [], set()
    for search in searches:
        at = index = 0
        for start, pattern in search.occurrences(joined):
            index += joined.count(b" ", at, start)
            at = start
            ranges.append((index, index + pattern.count(b" ") - 2))
            items.update(search.patterns[pattern])
    merged: list[list[int]] = []
    for first, last in sorted(ranges):
        if merged and first <= merged[-1][1] + 1:
            merged[-1][1] = max(merged[-1][1], last)
        else:
            merged.append([first, last])
    return len(words), merged, items


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS,
                   item_bytes: int = ITEM_BYTES) -> DataFrame:
    """Where windows of ``benchmark`` items occur in ``docs``, one row for each of its rows.

    Null texts have no words, and items without words are found nowhere.  Repeated
    items count once.  Items travel to the tasks in parts of about ``item_bytes``
    bytes, which bounds a worker's search tables.  With several parts, the rows are
    stored under a key of their own, by which the parts' findings are joined.
    """
    items = benchmark.select(F.col("item_id").cast("string"), "text")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = total // item_bytes + 1
    rows = docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row"))
    if parts > 1:
        rows = stored(rows, "searched-documents")
    schema = pa.schema([("row", pa.int64()), ("doc_id", pa.int64()), ("n_words", pa.int64()),
                        ("spans", pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))),
                        ("items", pa.list_(pa.string()))])

    def search_part(part: int) -> DataFrame:
        chosen = [tuple(r) for r in items.filter(
            F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part).collect()]

        def scan(batches):
            searches = build_searches(chosen, window)
            for batch in batches:
                found = [find_items(t.as_py(), searches) for t in batch.column("text")]
                yield pa.RecordBatch.from_arrays([
                    batch.column("row"), batch.column("doc_id").cast(pa.int64()),
                    pa.array([n for n, _, _ in found], pa.int64()),
                    pa.array([[{"first": a, "last": b} for a, b in m] for _, m, _ in found],
                             schema.field("spans").type),
                    pa.array([sorted(i for i in s if i is not None) for _, _, s in found],
                             schema.field("items").type)], schema=schema)

        return rows.mapInArrow(scan, f"row bigint, {HITS_SCHEMA}")

    if parts == 1:
        return search_part(0).drop("row")
    return reduce(DataFrame.union, map(search_part, range(parts))).groupBy("row").agg(
        F.first("doc_id").alias("doc_id"), F.max("n_words").alias("n_words"), F.flatten(F.collect_list("spans")).alias("spans"),
        F.flatten(F.collect_list("items")).alias("items")).drop("row")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document is benchmark text, and how many items it holds."""
    hits = benchmark_hits(read_corpus(spark, data_dir, "documents"),
                          read_corpus(spark, data_dir, "benchmark"))
    words = F.array_distinct(F.flatten(F.transform(
        "spans", lambda s: F.sequence(s["first"], s["last"]))))
    items = F.sort_array(F.array_distinct("items"))
    return hits.select("doc_id", "n_words", F.size(words).cast("long").alias("n_hit"),
                       F.size(items).cast("long").alias("n_items"),
                       F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
                       (F.size("spans") > 0).alias("contaminated"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without those that hold a window of any benchmark item."""
    hit = benchmark_hits(docs, benchmark).filter(F.size("spans") > 0).select("doc_id")
    return docs.join(hit, "doc_id", "left_anti").select(*docs.columns)

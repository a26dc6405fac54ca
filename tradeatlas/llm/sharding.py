"""Consistent-hash sharding with virtual nodes and bounded loads.

Shards own several virtual nodes on a ring; a key belongs to the next node
clockwise.  A shard takes no more than its share of the keys: those that overflow
continue clockwise to the next shard with room.  Loads are therefore balanced for
any input, while keys of shards with room never leave home.

The ring has a fixed number of positions.  Only the number of keys at each
position reaches the driver, where the overflow is settled; which key of a
position goes where follows from its rank among that position's keys.
"""

from __future__ import annotations

import hashlib
import json
from bisect import bisect_left
from collections import deque

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradeatlas.llm.common import read_corpus

RING_POSITIONS = 8192
VIRTUAL_NODES = 32


def ring_nodes(n_shards: int, virtual_nodes: int = VIRTUAL_NODES,
               positions: int = RING_POSITIONS) -> list[tuple[int, int]]:
    """The ring's (position, shard) pairs in clockwise order.

    A position that several nodes hash to keeps its first owner; every shard's
    first node moves on to a free position, so that each shard is on the ring.
    """
    owner: dict[int, int] = {}
    for node in range(virtual_nodes):
        for shard in range(n_shards):
            digest = hashlib.blake2b(f"{shard}/{node}".encode(), digest_size=8).digest()
            position = int.from_bytes(digest, "little") % positions
            while node == 0 and position in owner:
                position = (position + 1) % positions
            owner.setdefault(position, shard)
    return sorted(owner.items())


def settle_loads(counts: dict[int, int], nodes: list[tuple[int, int]], n_shards: int,
                 slack: float = 0.0) -> list[tuple[int, int, int, int, int]]:
    """Deal the keys of each ring position to shards with bounded loads.

    Returns (position, first rank, end rank, shard, first slot) segments.  With
    ``slack`` 0 the shards' counts differ by at most one; otherwise a shard takes
    up to ``1 + slack`` times the mean.
    """
    total = sum(counts.values())
    if slack > 0:
        room = [-int(-(1 + slack) * total // n_shards)] * n_shards
    else:
        room = [total // n_shards + (s < total % n_shards) for s in range(n_shards)]
    used = [0] * n_shards
    segments = []

    def place(position: int, first: int, end: int, shard: int) -> int:
        taken = min(end - first, room[shard] - used[shard])
        if taken > 0:
            segments.append((position, first, first + taken, shard, used[shard]))
            used[shard] += taken
        return first + taken

    places = [p for p, _ in nodes]
    overflow: dict[int, list[tuple[int, int, int]]] = {}
    for position in sorted(counts):
        home = bisect_left(places, position) % len(nodes)
        first = place(position, 0, counts[position], nodes[home][1])
        if first < counts[position]:
            overflow.setdefault(home, []).append((position, first, counts[position]))
    moving: deque[tuple[int, int, int]] = deque()
    while overflow or moving:
        for i, (_, shard) in enumerate(nodes):
            while moving and used[shard] < room[shard]:
                position, first, end = moving.popleft()
                first = place(position, first, end, shard)
                if first < end:
                    moving.appendleft((position, first, end))
            moving.extend(overflow.pop(i, []))
    return segments


def assign_shards(keyed: DataFrame, key: str, n_shards: int, slack: float = 0.0,
                  virtual_nodes: int = VIRTUAL_NODES,
                  positions: int = RING_POSITIONS) -> DataFrame:
    """Add ``shard int`` and ``slot long`` (gapless from 0 per shard) to every row.

    ``key`` should identify rows.  Rows with equal keys (null included) are
    ordered by their other columns, so equal rows are interchangeable.  An empty
    input gives an empty result.  Input columns named like the added ones are
    replaced.
    """
    position = F.pmod(F.xxhash64(key), F.lit(positions)).cast("int")
    counts = {r[0]: r[1] for r in keyed.groupBy(position).count().collect()}
    segments = settle_loads(counts, ring_nodes(n_shards, virtual_nodes, positions), n_shards, slack)
    # At most one segment per ring position and a few per shard: bounded by parameters.
    plan = keyed.sparkSession.range(1).select(F.inline(F.from_json(
        F.lit(json.dumps([dict(zip("pfesn", s)) for s in segments])),
        "array<struct<p int, f bigint, e bigint, s int, n bigint>>")))
    others = [F.col(f"row.`{c}`") for c in keyed.columns if c != key]
    ranked = keyed.select(F.struct(*keyed.columns).alias("row"), position.alias("at")).withColumn(
        "rank", F.row_number().over(Window.partitionBy("at").orderBy(
            F.xxhash64(f"row.{key}"), f"row.{key}", *others)) - 1)
    kept = [f"row.`{c}`" for c in keyed.columns if c not in ("shard", "slot")]
    return (ranked.join(F.broadcast(plan), (F.col("at") == F.col("p"))
                        & (F.col("rank") >= F.col("f")) & (F.col("rank") < F.col("e")))
            .select(*kept, F.col("s").alias("shard"),
                    (F.col("n") + F.col("rank") - F.col("f")).alias("slot")))


def shard_documents(spark: SparkSession, data_dir: str, n_shards: int = 24) -> DataFrame:
    """Every document's shard and slot, with row counts at most one apart.

    ``size`` is the stored size: the text's UTF-8 bytes plus eight for the id; a
    null text has no bytes.  ``grown_shard`` is null: one more shard also moves
    the bounds, so no key-only prediction exists.
    """
    text = F.coalesce("text", F.lit(""))
    rows = read_corpus(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + F.lit(8)).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"))
    return assign_shards(rows, "doc_id", n_shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))

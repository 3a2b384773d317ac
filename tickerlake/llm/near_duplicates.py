"""Near-duplicate documents by SimHash fingerprints a few bits apart.

Fingerprints are split into blocks of bits that tend to agree, and every block
gets a distance of its own. If the distances plus one add up to more than the
allowed distance, two fingerprints within it must be near in some block
(generalised pigeonhole). A dynamic program picks the blocks and distances that
cost least on the given fingerprints; the candidates that share a block are
then compared in full.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.components import connected_components
from tickerlake.session import new_workspace
from tickerlake.sources.tables import publish

BITS = 64
HASH_SEED = 42
# Hashes whose bits are counted at once, and members of a block compared in one piece.
HASHES_AT_ONCE = 1 << 16
MEMBERS_AT_ONCE = 2048
# Cost of sending a row to its block, in comparisons of two fingerprints.
ROW_COST = 100


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """SimHash of the text's word shingles, as a signed 64-bit number; 0 without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    total = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(BITS, np.int64)
    for first in range(0, total, HASHES_AT_ONCE):
        places = range(first, min(total, first + HASHES_AT_ONCE))
        hashes = np.fromiter(
            (xxhash.xxh64_intdigest(b" ".join(words[i:i + shingle_words]), HASH_SEED) for i in places),
            np.uint64, len(places),
        )
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view(np.int64)[0])


def simhash(text: Column, shingle_words: int) -> Column:
    @F.arrow_udf("bigint")
    def hashed(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(x.as_py(), shingle_words) for x in texts], pa.int64())

    return hashed(text)


def _bit_matrix(fingerprints: np.ndarray) -> np.ndarray:
    return np.unpackbits(fingerprints.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def bit_counts(distinct: DataFrame) -> np.ndarray:
    """How many fingerprints have bits i and j set, for all i and j."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((BITS, BITS))
        for batch in batches:
            bits = _bit_matrix(batch.column(0).to_numpy()).astype(np.float32)
            total += bits.T @ bits
        yield pa.record_batch([pa.array([total.ravel()], pa.list_(pa.float64()))], ["together"])

    rows = (
        distinct.select("fingerprint").mapInArrow(counted, "together array<double>")
        .select(F.posexplode("together")).groupBy("pos").agg(F.sum("col")).orderBy("pos").collect()
    )
    return np.array([r[1] for r in rows] or np.zeros(BITS * BITS)).reshape(BITS, BITS)


def correlated_blocks(together: np.ndarray, count: int, blocks: int) -> list[list[int]]:
    """Split the bits into equal blocks, each grown from a bit by its most correlated companions."""
    share = np.diag(together) / max(1, count)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    related = np.abs((together / max(1, count) - np.outer(share, share)) / np.outer(spread, spread))
    free, found = list(range(BITS)), []
    for left in range(blocks, 0, -1):
        block = [free.pop(0)]
        while len(block) < (len(free) + len(block)) // left:
            best = max(free, key=lambda bit: related[bit, block].sum())
            free.remove(best)
            block.append(best)
        found.append(sorted(block))
    return found


def _block_costs(block: list[int], share: np.ndarray, count: int, most: int) -> list[float]:
    """Estimated cost of finding all pairs within 0, 1, ... ``most`` bits in a block."""
    within = np.array([1.0])
    for differ in 2 * share[block] * (1 - share[block]):
        within = np.convolve(within, [1 - differ, differ])
    costs = []
    for t in range(most + 1):
        rows = count * sum(math.comb(len(block), k) for k in range(t + 1))
        costs.append(ROW_COST * rows + count * count / 2 * within[:t + 1].sum())
    return costs


def plan_blocks(together: np.ndarray, count: int, max_distance: int) -> list[tuple[list[int], int]]:
    """The cheapest blocks with their distances; blocks that need no probing are left out.

    A distance of -1 leaves a block out, and the distances plus one add up to
    ``max_distance`` + 1. Few fingerprints get many blocks with exact matches;
    many fingerprints get fewer, wider blocks that are probed at a distance.
    """
    count = max(1, count)
    share, need, best = np.diag(together) / count, max_distance + 1, None
    # One block alone would need a probe for every near fingerprint there could be.
    for blocks in range(min(2, need), need + 1):
        parts = correlated_blocks(together, count, blocks)
        plans = {0: (0.0, [])}
        for block in parts:
            costs = _block_costs(block, share, count, min(max_distance, len(block)))
            grown = dict(plans)
            for spent, (cost, chosen) in plans.items():
                for t, extra in enumerate(costs):
                    to = spent + t + 1
                    if to <= need and (to not in grown or cost + extra < grown[to][0]):
                        grown[to] = (cost + extra, [*chosen, (block, t)])
            plans = grown
        if need in plans and (best is None or plans[need][0] < best[0]):
            best = plans[need]
    return best[1]


def _signed(bits: tuple[int, ...] | list[int]) -> int:
    return int(np.array(sum(1 << b for b in bits), np.uint64).view(np.int64))


def local_roots(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For numbered nodes and their links, the smallest number that each node is connected to."""
    root = np.arange(size)
    while True:
        x, y = root[a], root[b]
        apart = x != y
        if not apart.any():
            return root
        np.minimum.at(root, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
        while (root != root[root]).any():
            root = root[root]


def _spanning_links(table: pa.Table, max_distance: int) -> pa.RecordBatch:
    """Links that connect all near fingerprints of each cell, one fewer than it connects."""
    cells = np.stack([table[c].to_numpy() for c in ("block", "key", "cell")])
    # Unsigned, because counting the bits of a negative number would count those of its absolute value.
    codes, nodes = table["fingerprint"].to_numpy().view(np.uint64), table["node"].to_numpy()
    starts = np.flatnonzero(np.r_[True, (cells[:, 1:] != cells[:, :-1]).any(0)])
    ends = np.repeat(np.r_[starts[1:], len(codes)], np.diff(np.r_[starts, len(codes)]))
    root, shift = np.arange(len(codes)), 1
    left = np.flatnonzero(~table["probe"].to_numpy() & (np.arange(len(codes)) + 1 < ends))
    while left.size:
        near = left[np.bitwise_count(codes[left] ^ codes[left + shift]) <= max_distance]
        if near.size:
            root = local_roots(len(codes), np.r_[np.arange(len(codes)), near], np.r_[root, near + shift])
        shift += 1
        left = left[left + shift < ends[left]]
    hung = np.flatnonzero(nodes != nodes[root])
    return pa.record_batch([pa.array(nodes[hung]), pa.array(nodes[root[hung]])], ["a", "b"])


def near_links(distinct: DataFrame, plan: list[tuple[list[int], int]], max_distance: int) -> DataFrame:
    """Links that connect all fingerprints within ``max_distance`` bits, through any number of steps.

    A block key that many fingerprints share is cut into slices, and each pair
    of slices is compared by itself, so that no task has to hold a large group.
    """
    places = [
        F.struct(
            F.lit(i).alias("block"),
            F.col("fingerprint").bitwiseXOR(F.lit(_signed(flips))).bitwiseAND(F.lit(_signed(block))).alias("key"),
            F.lit(bool(flips)).alias("probe"),
        )
        for i, (block, t) in enumerate(plan) for k in range(t + 1) for flips in combinations(block, k)
    ]
    placed = distinct.select("fingerprint", "node", F.explode(F.array(*places)).alias("place")).select(
        "fingerprint", "node", "place.*")
    crowded = (
        placed.groupBy("block", "key").count().where(F.col("count") > MEMBERS_AT_ONCE)
        .select("block", "key", F.ceil(F.col("count") / MEMBERS_AT_ONCE).alias("slices"))
    )
    own = F.pmod(F.xxhash64("fingerprint"), "slices")
    slices = F.when(F.col("slices").isNull(), F.array(F.lit(0).cast("bigint"))).otherwise(
        F.transform(F.sequence(F.lit(0).cast("bigint"), F.col("slices") - 1),
                    lambda other: F.least(own, other) * F.col("slices") + F.greatest(own, other)))
    cells = placed.join(crowded, ["block", "key"], "left").select(
        "block", "key", F.explode(slices).alias("cell"), "probe", "fingerprint", "node")

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([kept, table]).combine_chunks() if kept else table
            same = np.logical_and.reduce([(c := table[n].to_numpy()) == c[-1] for n in ("block", "key", "cell")])
            last = len(same) - int(same.sum())
            if last:
                yield _spanning_links(table.slice(0, last), max_distance)
            kept = table.slice(last)
        if kept:
            yield _spanning_links(kept, max_distance)

    dealt = cells.repartition("block", "key", "cell").sortWithinPartitions("block", "key", "cell", "probe")
    return dealt.mapInArrow(linked, "a bigint, b bigint")


def near_duplicate_groups(docs: DataFrame, max_distance: int = 3, shingle_words: int = 3) -> DataFrame:
    """Fingerprint and group of every document.

    Returns ``doc_id``, ``fingerprint`` (signed number), ``component_id``, the
    smallest id reachable over fingerprints at most ``max_distance`` bits
    apart, and ``text_hash``, which tells rows that repeat an id apart. Texts
    that are null, empty or without words have fingerprint 0 and link like any
    other. Rows without an id link too; a group without any id has none itself.
    Other columns of ``docs`` are not read.
    """
    folder = new_workspace(docs.sparkSession, "near-duplicates")
    hashed = publish(docs.select("doc_id", simhash(F.col("text"), shingle_words).alias("fingerprint"),
                                 F.xxhash64("text").alias("text_hash")), f"{folder}/fingerprints")
    distinct = publish(hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("least")), f"{folder}/distinct")
    nodes = distinct.select("fingerprint", F.col("fingerprint").alias("node"))
    plan = plan_blocks(bit_counts(nodes), nodes.count(), max_distance)
    linked = connected_components(near_links(nodes, plan, max_distance)).withColumnRenamed("node", "fingerprint")
    groups = publish(distinct.join(linked, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint")),
                     f"{folder}/groups")
    ids = groups.groupBy("component").agg(F.min("least").alias("component_id"))
    found = groups.join(ids, "component").select("fingerprint", "component_id")
    return hashed.join(found, "fingerprint", "left").select("doc_id", "fingerprint", "component_id", "text_hash")

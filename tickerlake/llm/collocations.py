"""Phrases whose words stand together far more often than their parts would by chance.

Every run of words gets a fingerprint from prefix polynomials over the hashes of
its words. Tasks count fingerprints within blocks of text, and ranges of
fingerprints are then summed over all blocks. Only those that occur often enough
go back to their blocks, as marks, where the words are read and compared. Phrases
are counted by their text in the end, so equal fingerprints of different phrases
do no harm, and rare phrases are never written out.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.llm.text_blocks import block_text, pack_numbers, text_blocks, unpack_numbers
from tickerlake.session import new_workspace
from tickerlake.sources.tables import publish

# Kinds of bytes: part of a word, a gap between words, the end of a piece that phrases do not cross.
WORD, GAP, BREAK = 0, 1, 2
KINDS = np.zeros(256, np.uint8)
KINDS[list(b" \t")] = GAP
KINDS[list(b".,;:!?\n\x0b\x0c\r")] = BREAK
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
BASE = 0x9E3779B97F4A7C15
# Text whose words are held at once, with some thirty times as much memory, and text of which only fingerprints are kept.
BLOCK_BYTES = 1 << 22
PART_BYTES = 1 << 20
# Bytes of text for each range of fingerprints; a range holds about a quarter as many.
RANGE_BYTES = 1 << 23
# Parts into which each label is cut before its best phrases are put in order.
RANK_PARTS = 64


@dataclass
class Words:
    """Words of a block: number of each in ``values``, and the piece it belongs to."""

    codes: np.ndarray
    pieces: np.ndarray
    values: pa.Array

    def places(self, length: int) -> np.ndarray:
        """Where runs of ``length`` words begin that lie within one piece."""
        last = max(0, len(self.codes) - length + 1)
        return np.flatnonzero(self.pieces[:last] == self.pieces[length - 1:][:last]).astype(np.int32)


def words_of(data: np.ndarray, ends: np.ndarray) -> Words:
    """Lower-case words of texts that end at ``ends``."""
    kinds, data = KINDS[data], LOWER[data]
    inner = ends[(ends > 0) & (ends < len(data))]
    word = kinds == WORD
    before, after = np.r_[False, word[:-1]], np.r_[word[1:], False]
    before[inner], after[inner - 1] = False, False
    starts, stops = np.flatnonzero(word & ~before), np.flatnonzero(word & ~after) + 1
    breaks = np.union1d(np.flatnonzero(kinds == BREAK), inner)
    if not len(starts):
        return Words(np.zeros(0, np.int32), np.zeros(0, np.int32), pa.array([], pa.binary()))
    # Words and the gaps between them alternate, so that their offsets describe the data as it lies.
    offsets = np.stack([starts, stops], 1).ravel().astype(np.int64)
    both = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)])
    found = both.take(pa.array(np.arange(0, len(offsets) - 1, 2))).dictionary_encode()
    return Words(found.indices.to_numpy(), np.searchsorted(breaks, starts, "right").astype(np.int32), found.dictionary)


def fingerprints(words: Words, label: str | None, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fingerprint, first word and length of every run of up to ``longest`` words."""
    seed = xxhash.xxh64_intdigest(label or "") if label is not None else 1
    hashes = np.array([xxhash.xxh64_intdigest(w.as_buffer(), seed) for w in words.values], np.uint64)[words.codes] \
        if len(words.codes) else np.zeros(0, np.uint64)
    with np.errstate(over="ignore"):
        powers = np.cumprod(np.full(len(hashes), BASE, np.uint64), dtype=np.uint64)
        back = np.cumprod(np.full(len(hashes), pow(BASE, -1, 1 << 64), np.uint64), dtype=np.uint64)
        prefix = np.r_[np.uint64(0), np.cumsum(hashes * powers, dtype=np.uint64)]
        places = [words.places(n) for n in range(1, longest + 1)]
        keys = [(prefix[at + n] - prefix[at]) * back[at] + np.uint64(n) for n, at in enumerate(places, 1)]
    return np.concatenate(keys), np.concatenate(places), np.repeat(np.arange(1, longest + 1, dtype=np.int8), [len(p) for p in places])


def text_parts(data: np.ndarray, ends: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """A block in parts of whole texts, because words take far more memory than their fingerprints."""
    cuts = np.unique(np.r_[0, np.searchsorted(ends, np.arange(PART_BYTES, len(data), PART_BYTES)), len(ends)])
    starts = np.r_[0, ends]
    for a, b in zip(cuts, cuts[1:]):
        yield data[starts[a]:starts[b]], ends[a:b] - starts[a]


def _cuts(keys: np.ndarray, ranges: int) -> np.ndarray:
    """Where each of the equal ranges of fingerprints begins in sorted ``keys``, and the end."""
    firsts = np.array([(i << 64) // ranges for i in range(ranges)], np.uint64)
    return np.r_[np.searchsorted(keys, firsts), len(keys)]


def _counted(blocks: DataFrame, longest: int, ranges: int) -> DataFrame:
    """How often each fingerprint occurs in each block, by range of fingerprints."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                label = batch.column("label")[row].as_py()
                keys = np.concatenate([fingerprints(words_of(*part), label, longest)[0] for part in text_parts(*block_text(batch, row))])
                keys.sort()
                firsts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, np.int64)
                keys, counts = keys[firsts], np.diff(np.r_[firsts, len(keys)])
                cuts, block = _cuts(keys, ranges), batch.column("block")[row].as_py()
                parts = [(r, block, int(b - a), pack_numbers(keys[a:b]), pack_numbers(np.cumsum(counts[a:b], dtype=np.uint64)))
                         for r, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
                types = (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.binary())
                yield pa.record_batch([pa.array(c, t) for c, t in zip(list(zip(*parts)) or [[]] * 5, types)],
                                      ["range", "block", "size", "keys", "sums"])

    return blocks.mapInArrow(counted, "range bigint, block bigint, size bigint, keys binary, sums binary")


def _marks(counted: DataFrame, least: int) -> DataFrame:
    """For each block and range, which of its fingerprints occur ``least`` times in all blocks together."""

    def marked(table: pa.Table) -> pa.Table:
        sizes = table["size"].to_numpy()
        keys = np.concatenate([unpack_numbers(k, n) for k, n in zip(table["keys"], sizes)])
        counts = np.concatenate([np.diff(unpack_numbers(s, n), prepend=np.uint64(0)) for s, n in zip(table["sums"], sizes)])
        order = np.argsort(keys)
        firsts = np.flatnonzero(np.r_[True, np.diff(keys[order]) != 0])
        often = np.add.reduceat(counts[order], firsts) >= least
        frequent = np.empty(len(keys), bool)
        frequent[order] = np.repeat(often, np.diff(np.r_[firsts, len(keys)]))
        marks = [np.packbits(part).tobytes() for part in np.split(frequent, np.cumsum(sizes)[:-1])]
        return pa.table({"block": table["block"], "range": table["range"], "marks": pa.array(marks, pa.binary())})

    return counted.groupBy("range").applyInArrow(marked, "block bigint, range bigint, marks binary")


def _phrases(marked: DataFrame, longest: int, ranges: int) -> DataFrame:
    """Text and count of the marked phrases of each block, and the number of its words with no phrase."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                label = batch.column("label")[row].as_py()
                words = words_of(*block_text(batch, row))
                keys, places, lengths = fingerprints(words, label, longest)
                order = np.argsort(keys)
                keys, places, lengths = keys[order], places[order], lengths[order]
                firsts = np.flatnonzero(np.r_[True, np.diff(keys) != 0]) if len(keys) else np.zeros(0, np.int64)
                cuts, frequent = _cuts(keys[firsts], ranges), np.zeros(len(firsts), bool)
                for part in batch.column("marks")[row].as_py() or []:
                    a, b = cuts[part["range"]:part["range"] + 2]
                    frequent[a:b] = np.unpackbits(np.frombuffer(part["marks"], np.uint8), count=b - a)
                counts = np.diff(np.r_[firsts, len(keys)])
                chosen = np.flatnonzero(np.repeat(frequent, counts))
                first = np.repeat(firsts[frequent], counts[frequent])
                # A place whose words differ from the first with its fingerprint counts by itself.
                own, codes = np.zeros(len(chosen), bool), np.r_[words.codes, np.zeros(longest, np.int32)]
                for n in range(longest):
                    own |= (codes[places[chosen] + n] != codes[places[first] + n]) & (n < lengths[chosen])
                own |= lengths[chosen] != lengths[first]
                keep = own | (chosen == first)
                times = np.ones(len(chosen), np.int64)
                runs = np.flatnonzero(chosen == first)
                if len(runs):
                    times[runs] = np.add.reduceat((~own).astype(np.int64), runs)
                yield pa.record_batch([pa.array([label], pa.string()), pa.array([""]), pa.array([0]), pa.array([len(words.codes)])],
                                      ["label", "phrase", "words", "times"])
                at, size, times = places[chosen[keep]], lengths[chosen[keep]], times[keep]
                for n in range(1, longest + 1):
                    these = np.flatnonzero(size == n)
                    parts = [words.values.take(pa.array(codes[at[these] + i])) for i in range(n)]
                    text = pc.binary_join_element_wise(*parts, pa.scalar(b" ", parts[0].type)) if n > 1 else parts[0]
                    yield pa.record_batch([pa.array([label] * len(these), pa.string()), text.cast(pa.binary()).cast(pa.string()),
                                           pa.array(np.full(len(these), n)), pa.array(times[these])],
                                          ["label", "phrase", "words", "times"])

    return marked.select("label", "ends", "data", "marks").mapInArrow(
        read, "label string, phrase string, words bigint, times bigint")


def frequent_phrases(docs: DataFrame, least: int, longest: int) -> DataFrame:
    """Phrases of up to ``longest`` words that occur ``least`` times within a ``lang``, with their ``times``.

    Besides them, each language has one row with no phrase that counts all its words.
    """
    folder = new_workspace(docs.sparkSession, "collocations")
    blocks = text_blocks(docs, F.coalesce("lang", F.lit("und")), f"{folder}/blocks", BLOCK_BYTES)
    size = blocks.agg(F.sum(F.element_at("ends", -1))).first()[0] or 0
    ranges = 1 + size // RANGE_BYTES
    marks = _marks(_counted(blocks, longest, ranges), least).groupBy("block").agg(
        F.collect_list(F.struct("range", "marks")).alias("marks"))
    found = _phrases(blocks.join(marks, "block", "left"), longest, ranges)
    counted = found.groupBy(F.col("label").alias("lang"), "phrase", "words").agg(F.sum("times").alias("times"))
    return publish(counted.where(f"times >= {least} or words = 0"), f"{folder}/phrases")


def collocations(docs: DataFrame, least: int = 10, longest: int = 3, best: int = 2000, covered: int = 50) -> DataFrame:
    """The ``best`` phrases of 2 to ``longest`` words of each language, those that stick together most first.

    ``docs`` needs ``text`` and ``lang``; a null language counts as ``und`` and
    a null text is empty. A phrase of ``a`` occurrences is cut where its
    parts, with ``l`` and ``r``, give the lowest ``score`` of a * a / (l * r) in
    millionths. One that lies in a longer candidate at least ``covered``
    percent of the time is left out. ``n`` counts the language's words. Ties go
    to the more frequent phrase, then to the smaller text.
    """
    found = frequent_phrases(docs.withColumn("doc_id", F.lit(None).cast("bigint")), least, longest)
    counts = found.where("words > 0").drop("words")
    parts = F.split("phrase", " ")
    candidates = found.where("words > 1").select("lang", "phrase", "words", F.col("times").alias("a"))
    cut = candidates.withColumn("cut", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("words") - 1))).select(
        "lang", "phrase", "a", "cut", F.array_join(F.slice(parts, 1, F.col("cut").cast("int")), " ").alias("left"),
        F.array_join(F.slice(parts, F.col("cut").cast("int") + 1, F.col("words").cast("int")), " ").alias("right"))
    scored = (
        cut.join(counts.select("lang", F.col("phrase").alias("left"), F.col("times").alias("l")), ["lang", "left"])
        .join(counts.select("lang", F.col("phrase").alias("right"), F.col("times").alias("r")), ["lang", "right"])
        .withColumn("score", F.expr(
            "cast(1000000 as decimal(7,0)) * (cast(a as decimal(15,0)) * cast(a as decimal(15,0)))"
            " div (cast(l as decimal(15,0)) * cast(r as decimal(15,0)))"))
        .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("lowest"))
    )
    inner = candidates.where("words > 2").select(
        "lang", "a", parts.alias("parts"), F.explode(F.sequence(F.lit(2), (F.col("words") - 1).cast("int"))).alias("size")
    ).select("lang", "a", "parts", "size", F.explode(F.sequence(F.lit(1), F.size("parts") - F.col("size") + 1)).alias("first"))
    longer = inner.groupBy("lang", F.array_join(F.slice("parts", F.col("first"), F.col("size")), " ").alias("phrase")).agg(
        F.max("a").alias("longer"))
    kept = scored.join(longer, ["lang", "phrase"], "left").where(f"longer is null or 100 * longer < {covered} * a")
    order = (F.desc("score"), F.desc("a"), "phrase")
    rows = kept.select("lang", "phrase", "a", "lowest.l", "lowest.r", "lowest.score",
                       F.pmod(F.xxhash64("phrase"), F.lit(RANK_PARTS)).alias("part"))
    first = rows.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order))).where(
        f"rank <= {best}")
    ranked = first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(f"rank <= {best}")
    totals = found.where("words = 0").select("lang", F.col("times").alias("n"))
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")

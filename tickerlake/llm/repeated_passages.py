"""Cut passages that occur more than once, within or across texts, byte for byte.

A window of ``least`` bytes is repeated if it also starts elsewhere. Each
window is led by the smallest hashed gram in it, so equal windows share their
leader, and neighbouring windows with one leader form a segment. Leaders are
counted over all texts; most occur once and go no further. Segments that share
a leader but differ come together in a Burrows-Wheeler transform, where
intervals of equal strings grow backwards one byte at a time. Growth finds the
common prefixes of neighbouring suffixes in rising order and stops at ``least``:
neighbours that are not told apart by then begin repeated windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.text_blocks import block_text, pack_numbers, text_blocks, unpack_numbers
from tickerlake.session import new_workspace
from tickerlake.sources.tables import publish

# Windows whose leaders are found at once; places within them fit in PLACE_BITS.
WINDOWS_AT_ONCE = 1 << 18
PLACE_BITS = 24
BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
# Text whose leaders one task counts, and text that one transform takes.
RANGE_BYTES = 1 << 26
TRANSFORM_BYTES = 1 << 20
# Different segments with one leader that are compared in a transform; windows of larger groups are counted one by one.
CROWD = 1024
COPIED, COMPARED, CROWDED = 1, 2, 4


@cache
def _powers(size: int, which: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A number for each byte, and rising and falling powers of a base."""
    base = BASES[which]
    bytes_ = np.random.default_rng(base).integers(0, 1 << 64, 256, np.uint64)
    with np.errstate(over="ignore"):
        return bytes_, *(np.cumprod(np.full(size, b, np.uint64), dtype=np.uint64) for b in (base, pow(base, -1, 1 << 64)))


class Hashes:
    """Hashes of any stretch of some bytes."""

    def __init__(self, data: np.ndarray, which: int = 0):
        values, powers, self.back = _powers(1 << int(len(data)).bit_length(), which)
        self.prefix = np.r_[np.uint64(0), np.cumsum(values[data] * powers[:len(data)], dtype=np.uint64)]

    def of(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        found = (self.prefix[stops] - self.prefix[starts]) * self.back[starts]
        return (found ^ found >> np.uint64(32)) * np.uint64(BASES[1])


def least_of_each(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbouring values."""
    count = len(values) - width + 1
    padded = np.r_[values, np.full(-len(values) % width, np.iinfo(values.dtype).max, values.dtype)].reshape(-1, width)
    upto = np.minimum.accumulate(padded, 1).ravel()
    after = np.minimum.accumulate(padded[:, ::-1], 1)[:, ::-1].ravel()
    return np.minimum(after[:count], upto[width - 1:][:count])


def segments(data: np.ndarray, ends: np.ndarray, least: int) -> tuple[np.ndarray, ...]:
    """Leader, content hash, first and last window of each segment, in the order of the text."""
    gram, found = (least + 1) // 2, []
    for begin in range(0, len(data) - least + 1, WINDOWS_AT_ONCE):
        part = data[begin:begin + WINDOWS_AT_ONCE + least - 1]
        hashes, starts = Hashes(part), np.arange(len(part) - gram + 1)
        grams = hashes.of(slice(0, len(starts)), slice(gram, None))
        # The leftmost of equal grams leads.
        low = np.uint64((1 << PLACE_BITS) - 1)
        leader = (least_of_each(grams & ~low | starts.astype(np.uint64), least - gram + 1) & low).astype(np.int64)
        # Windows must not run over the end of a text.
        whole = np.ones(len(leader), bool)
        for end in ends[np.searchsorted(ends, begin, "right"):np.searchsorted(ends, begin + len(part), "left")] - begin:
            whole[max(0, end - least + 1):end] = False
        new = np.r_[True, leader[1:] != leader[:-1]]
        first = np.flatnonzero(whole & (new | ~np.r_[False, whole[:-1]]))
        last = np.flatnonzero(whole & (np.r_[new[1:], True] | ~np.r_[whole[1:], False]))
        # The place of the leader in its segment is part of the content.
        content = hashes.of(first, last + least) + (leader[first] - first).astype(np.uint64)
        # Leaders are small as they are the least of many; multiplied by an odd number they spread evenly and stay different.
        found.append((grams[leader[first]] * np.uint64(BASES[1]), content, first + begin, last + begin))
    return tuple(map(np.concatenate, zip(*found))) if found else tuple(np.zeros(0, t) for t in ("u8", "u8", "i8", "i8"))


def _grouped(leaders: np.ndarray, contents: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order by leader and content, and where in it each different pair begins."""
    order = np.lexsort((contents, leaders))
    a, b = leaders[order], contents[order]
    return order, np.flatnonzero(np.r_[True, (a[1:] != a[:-1]) | (b[1:] != b[:-1])]) if len(a) else np.zeros(0, np.int64)


def _cuts(leaders: np.ndarray, ranges: int) -> np.ndarray:
    firsts = np.array([(i << 64) // ranges for i in range(ranges)], np.uint64)
    return np.r_[np.searchsorted(leaders, firsts), len(leaders)]


def _listed(blocks: DataFrame, least: int, ranges: int) -> DataFrame:
    """Different segments of each block by range of leaders, and whether each occurs in it more than once."""

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                leaders, contents, _, _ = segments(*block_text(batch, row), least)
                order, firsts = _grouped(leaders, contents)
                many = np.diff(np.r_[firsts, len(order)]) > 1
                leaders, contents = leaders[order[firsts]], contents[order[firsts]]
                cuts, block = _cuts(leaders, ranges), batch.column("block")[row].as_py()
                parts = [(r, block, int(b - a), pack_numbers(leaders[a:b]), contents[a:b].tobytes(), np.packbits(many[a:b]).tobytes())
                         for r, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
                types = (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.binary())
                yield pa.record_batch([pa.array(c, t) for c, t in zip(list(zip(*parts)) or [[]] * 6, types)],
                                      ["range", "block", "size", "leaders", "contents", "many"])

    return blocks.mapInArrow(listed, "range bigint, block bigint, size bigint, leaders binary, contents binary, many binary")


def _marks(listed: DataFrame) -> DataFrame:
    """What to do with each block's segments: nothing for most, whose leader is found nowhere else.

    Segments that occur again as they are (COPIED) are repeated as a whole. One
    of each different segment with a common leader is COMPARED, or CROWDED if
    there are too many.
    """

    def marked(table: pa.Table) -> pa.Table:
        sizes = table["size"].to_numpy()
        leaders = np.concatenate([unpack_numbers(k, n) for k, n in zip(table["leaders"], sizes)])
        contents = np.concatenate([np.frombuffer(c.as_buffer(), np.uint64) for c in table["contents"]])
        many = np.concatenate([np.unpackbits(np.frombuffer(m.as_buffer(), np.uint8), count=n) for m, n in zip(table["many"], sizes)])
        order, firsts = _grouped(leaders, contents)
        times = np.diff(np.r_[firsts, len(order)])
        copied = (np.add.reduceat(many[order].astype(np.int64), firsts) > 0) | (times > 1)
        leading = leaders[order[firsts]]
        heads = np.flatnonzero(np.r_[True, leading[1:] != leading[:-1]])
        kinds = np.diff(np.r_[heads, len(firsts)])
        compared = np.repeat(np.where(kinds > CROWD, CROWDED, np.where(kinds > 1, COMPARED, 0)), kinds)
        marks = np.zeros(len(order), np.uint8)
        marks[order] = np.repeat(copied * COPIED, times)
        marks[order[firsts]] |= compared.astype(np.uint8)
        parts = [part.tobytes() if part.any() else None for part in np.split(marks, np.cumsum(sizes)[:-1])]
        return pa.table({"block": table["block"], "range": table["range"], "marks": pa.array(parts, pa.binary())})

    return listed.groupBy("range").applyInArrow(marked, "block bigint, range bigint, marks binary").where("marks is not null")


def _sorted_out(marked: DataFrame, least: int, ranges: int) -> DataFrame:
    """Bytes of a block that are known to be repeated, segments to compare, and single windows of crowded segments."""

    def sorted_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["block", "leader", "second", "start", "stop", "text"]
        types = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
        for batch in batches:
            for row in range(batch.num_rows):
                data, ends = block_text(batch, row)
                leaders, contents, first, last = segments(data, ends, least)
                order, firsts = _grouped(leaders, contents)
                cuts, marks = _cuts(leaders[order[firsts]], ranges), np.zeros(len(firsts), np.uint8)
                for part in batch.column("marks")[row].as_py():
                    a, b = cuts[part["range"]:part["range"] + 2]
                    marks[a:b] = np.frombuffer(part["marks"], np.uint8)
                block = batch.column("block")[row].as_py()
                copied = order[np.repeat(marks & COPIED > 0, np.diff(np.r_[firsts, len(order)]))]
                starts, stops = joined(first[copied], last[copied] + least, ends)
                compared = order[firsts[marks & COMPARED > 0]]
                none = np.zeros(0, np.int64)
                rows = [(none, none, starts, stops, [None] * len(starts)),
                        (leaders[compared].view(np.int64), none, first[compared], last[compared] + least,
                         [data[a:b].tobytes() for a, b in zip(first[compared], last[compared] + least)])]
                for i in order[firsts[marks & CROWDED > 0]]:
                    part, at = data[first[i]:last[i] + least], np.arange(last[i] - first[i] + 1)
                    pair = [Hashes(part, which).of(at, at + least).view(np.int64) for which in (0, 1)]
                    rows.append((*pair, at + first[i], at + first[i] + least, [None] * len(at)))
                for leader, second, start, stop, text in rows:
                    columns = [[block] * len(start), *(x if len(x) else [None] * len(start) for x in (leader, second)), start, stop, text]
                    yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names)

    return marked.select("block", "ends", "data", "marks").mapInArrow(
        sorted_out, "block bigint, leader bigint, second bigint, start bigint, stop bigint, text binary")


def joined(starts: np.ndarray, stops: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stretches that overlap or touch as one, except where a text ends between them."""
    order = np.argsort(starts)
    starts, stops = starts[order], stops[order]
    texts, reach = np.searchsorted(ends, starts, "right"), np.maximum.accumulate(stops)
    new = np.flatnonzero(np.r_[True, (starts[1:] > reach[:-1]) | (texts[1:] != texts[:-1])]) if len(starts) else starts
    return starts[new], reach[np.r_[new[1:] - 1, len(reach) - 1]] if len(new) else stops


def suffix_order(text: np.ndarray, bits: int, depth: int) -> np.ndarray:
    """Suffixes of small numbers in order of at least their first ``depth`` ones."""
    known = 64 // bits
    padded, keys = np.r_[text, np.zeros(known, text.dtype)].astype(np.uint64), np.zeros(len(text), np.uint64)
    for i in range(known):
        keys = keys << np.uint64(bits) | padded[i:i + len(text)]
    while True:
        order = np.argsort(keys)
        ranks = np.empty(len(text), np.uint64)
        ranks[order] = np.cumsum(np.r_[True, np.diff(keys[order]) != 0])
        if known >= depth:
            return order
        keys = ranks << np.uint64(32) | np.r_[ranks[known:], np.zeros(min(known, len(text)), np.uint64)]
        known *= 2


class Occurrences:
    """For intervals of a sequence, which numbers occur in them and where their occurrences rank."""

    def __init__(self, sequence: np.ndarray, bits: int):
        self.levels = []
        sizes = np.bincount(sequence, minlength=1 << bits)
        for bit in reversed(range(bits)):
            zero = sequence >> bit & 1 == 0
            self.levels.append(np.r_[0, np.cumsum(zero)].astype(np.int32))
            sequence = np.r_[sequence[zero], sequence[~zero]]
        firsts = np.zeros(1 << bits, np.int64)
        starts = np.flatnonzero(np.r_[True, sequence[1:] != sequence[:-1]])
        firsts[sequence[starts]] = starts
        # From a place among equal numbers here to the place among suffixes that begin with that number.
        self.moved = np.r_[0, np.cumsum(sizes)[:-1]] - firsts

    def extended(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Intervals of all strings that are one number longer at the front; number 0 is never put before one."""
        value = np.zeros(len(low), np.int64)
        for zeros in self.levels:
            a, b = zeros[low], zeros[high]
            left, right = b > a, high - low > b - a
            low = np.r_[a[left], (zeros[-1] + low - a)[right]]
            high = np.r_[b[left], (zeros[-1] + high - b)[right]]
            value = np.r_[value[left] * 2, value[right] * 2 + 1]
        low, high, value = low[value > 0], high[value > 0], value[value > 0]
        return low + self.moved[value], high + self.moved[value]


def repeated_starts(text: np.ndarray, least: int) -> np.ndarray:
    """Where strings of ``least`` numbers begin that also begin elsewhere in ``text``.

    Number 0 ends each part of ``text`` and its whole; no string runs over it.
    """
    size, bits = len(text), int(text.max()).bit_length() or 1
    order = suffix_order(text, bits, least + 1)
    before = text[order - 1]
    occurrences = Occurrences(before, bits)
    onward = np.empty(size, np.int64)
    onward[np.argsort(before, kind="stable")] = np.arange(size)
    counts = np.cumsum(np.bincount(text))
    # Whether a suffix is told apart from the one before it; ends of parts all differ.
    apart = np.zeros(size + 1, bool)
    apart[:counts[0] + 1], apart[counts] = True, True
    single = np.arange(counts[0])
    low, high = counts[:-1], counts[1:]
    low, high = low[high > low], high[high > low]
    for _ in range(1, least):
        if not len(single) and not len(low):
            break
        low, high = occurrences.extended(low, high)
        single = onward[single[before[single] > 0]]
        low, high = np.r_[low, single], np.r_[high, single + 1]
        new = ~apart[high]
        low, high = low[new], high[new]
        apart[high] = True
        one = high - low == 1
        single, low, high = low[one], low[~one], high[~one]
    same = np.flatnonzero(~apart)
    return np.union1d(order[same], order[same - 1])


def _compared(segments_: DataFrame, least: int, groups: int) -> DataFrame:
    """Repeated bytes of segments, found among all that share their leader."""

    def compared(table: pa.Table) -> pa.Table:
        texts = table["text"].combine_chunks()
        texts = texts.chunk(0) if isinstance(texts, pa.ChunkedArray) else texts
        parts = [np.frombuffer(t.as_buffer(), np.uint8) for t in texts]
        lengths = np.array([len(p) + 1 for p in parts])
        ends = np.cumsum(lengths)
        kinds = np.zeros(256, np.uint16)
        present = np.flatnonzero(np.bincount(np.concatenate(parts), minlength=256))
        kinds[present] = np.arange(1, len(present) + 1)
        text = np.zeros(ends[-1], np.uint16)
        text[np.delete(np.arange(ends[-1]), ends - 1)] = kinds[np.concatenate(parts)]
        found = repeated_starts(text, least)
        starts, stops = joined(found, found + least, ends)
        owner = np.searchsorted(ends, starts, "right")
        moved = table["start"].to_numpy()[owner] - (ends - lengths)[owner]
        return pa.table({"block": table["block"].combine_chunks().take(pa.array(owner)), "start": starts + moved, "stop": stops + moved})

    return segments_.groupBy(F.pmod("leader", F.lit(groups))).applyInArrow(compared, "block bigint, start bigint, stop bigint")


def without_repeats(docs: DataFrame, least: int = 400) -> DataFrame:
    """Each document's bytes without every passage of ``least`` bytes that also starts anywhere else.

    All occurrences go, also the first, and overlapping passages count. Returns
    ``doc_id``, ``n_bytes`` before, ``n_removed``, ``n_spans`` (stretches cut
    out) and the bytes ``kept``, which a cut may leave in the middle of a
    character. A null text is empty. Rows that repeat an id, or a whole row,
    are texts of their own.
    """
    folder = new_workspace(docs.sparkSession, "repeated-passages")
    blocks = text_blocks(docs, F.lit(None), f"{folder}/blocks")
    ranges = 1 + (blocks.agg(F.sum(F.element_at("ends", -1))).first()[0] or 0) // RANGE_BYTES
    marks = _marks(_listed(blocks, least, ranges)).groupBy("block").agg(F.collect_list(F.struct("range", "marks")).alias("marks"))
    found = publish(_sorted_out(blocks.join(marks, "block"), least, ranges), f"{folder}/segments")
    copied, similar = found.where("leader is null").select("block", "start", "stop"), found.where("text is not null")
    windows = found.where("second is not null")
    groups = 1 + (similar.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // TRANSFORM_BYTES
    again = windows.groupBy("leader", "second").count().where("count > 1").select("leader", "second")
    crowded = windows.join(again, ["leader", "second"], "left_semi").select("block", "start", "stop")
    spans = copied.union(_compared(similar, least, groups)).union(crowded).groupBy("block").agg(
        F.collect_list("start").alias("starts"), F.collect_list("stop").alias("stops"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                data, ends = block_text(batch, row)
                starts, stops = (np.array(batch.column(c)[row].as_py() or [], np.int64) for c in ("starts", "stops"))
                starts, stops = joined(starts, stops, ends)
                change = np.zeros(len(data) + 1, np.int8)
                change[starts] += 1
                change[stops] -= 1
                kept = data[np.cumsum(change[:-1], dtype=np.int8) == 0]
                text = np.searchsorted(ends, starts, "right")
                removed = np.bincount(text, stops - starts, len(ends)).astype(np.int64)
                left = np.r_[0, np.cumsum(np.diff(ends, prepend=0) - removed)]
                for first in range(0, len(ends), 1024):
                    some = slice(first, first + 1024)
                    yield pa.record_batch([
                        batch.column("ids")[row].values[some], pa.array(np.diff(ends, prepend=0)[some]), pa.array(removed[some]),
                        pa.array(np.bincount(text, minlength=len(ends))[some]),
                        pa.array([kept[a:b].tobytes() for a, b in zip(left[some], left[1:][some])], pa.binary()),
                    ], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return blocks.join(spans, "block", "left").select("ids", "ends", "data", "starts", "stops").mapInArrow(
        cut, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")

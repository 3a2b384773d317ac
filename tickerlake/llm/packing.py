"""Pack tokenised documents into training windows of several lengths.

Every partition packs its own documents. Windows have power-of-two lengths.
The longest waiting piece opens the shortest window that holds it, the longest
pieces that fit fill the gap, and one piece is cut to close it exactly. Long
windows thus take up short documents, short documents that are left share short
windows, and none is padded.
"""

from __future__ import annotations

import base64
import re
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Context lengths, and the tokens that one optimiser step takes from windows of one length.
CONTEXTS = (256, 512, 1024, 2048)
STEP_TOKENS = 65536
END_OF_DOCUMENT = 1
# Documents whose tokens a task holds at a time.
DOCUMENTS_AT_ONCE = 1000

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL_TOKENS = {"<|endoftext|>": 50256}
# White space as the split pattern knows it; Python's also takes in four separators.
LONG_RUN = re.compile(r"(?<![^\S\x1c-\x1f])[^\S\x1c-\x1f]{100000,}")

PIECES = (
    "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, "
    "sequence_id bigint, offset bigint, context bigint, step_id bigint"
)


class Encoder:
    """The byte-level BPE given by the content of a ``.tiktoken`` rank file."""

    def __init__(self, ranks: bytes):
        self.ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, ranks.splitlines())}
        self.words = tiktoken.Encoding(
            "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=self.ranks, special_tokens=SPECIAL_TOKENS)

    @cached_property
    def piece(self) -> tiktoken.Encoding:
        """Merges a whole text as one piece."""
        return tiktoken.Encoding("piece", pat_str="(?s).+", mergeable_ranks=self.ranks, special_tokens={})

    def encode(self, text: str | None) -> list[int]:
        """Tokens of a whole text; none for a null or empty one."""
        text = text or ""
        try:
            return self.words.encode(text, allowed_special="all")
        except ValueError:
            # The split pattern runs out of stack on about a million white-space characters in a row.
            return self._encode_around_runs(text)

    def _encode_around_runs(self, text: str) -> list[int]:
        ids, done = [], 0
        for run in LONG_RUN.finditer(text):
            # As in the split pattern, the last character of a run belongs to the word that follows.
            closed = run.end() == len(text) or text.startswith(tuple(SPECIAL_TOKENS), run.end())
            end = run.end() if closed else run.end() - 1
            ids += self.words.encode(text[done:run.start()], allowed_special="all")
            ids += self.piece.encode(text[run.start():end], disallowed_special=())
            done = end
        return ids + self.words.encode(text[done:], allowed_special="all")


@cache
def load_encoder(ranks: bytes) -> Encoder:
    return Encoder(ranks)


def read_ranks(path: str) -> bytes:
    """Content of a rank file on the driver; workers get it with their task."""
    with open(path, "rb") as file:
        return file.read()


class Packer:
    """Cuts and places the token runs it is given; holds less than the shortest context between calls."""

    def __init__(self, first_id: int, contexts: tuple[int, ...] = CONTEXTS):
        self.contexts, self.next_id, self.first_id = contexts, first_id, first_id
        self.waiting: list[tuple[int, int, int]] = []  # length, document, start
        self.total = 0
        self.opened = dict.fromkeys(contexts, 0)

    def add(self, document: int, length: int) -> Iterator[tuple]:
        """Take a document of ``length`` tokens; whole longest windows leave at once."""
        longest, start = self.contexts[-1], 0
        while length - start >= longest:
            yield self._window(longest), [(document, start, longest)]
            start += longest
        if start < length:
            insort(self.waiting, (length - start, document, start))
            self.total += length - start

    def pack(self, rest: bool = False) -> Iterator[tuple]:
        """Windows of the waiting pieces; with ``rest``, ever shorter ones until nothing waits."""
        while self.total >= (1 if rest else self.contexts[0]):
            size = self.contexts[bisect_left(self.contexts, self.waiting[-1][0])]
            while size > self.total:
                size //= 2
            yield self._window(size), list(self._fill(size))

    def _fill(self, gap: int) -> Iterator[tuple[int, int, int]]:
        self.total -= gap
        while gap:
            fits = bisect_right(self.waiting, gap, key=lambda piece: piece[0]) - 1
            length, document, start = self.waiting.pop(max(0, fits))
            if length > gap:
                insort(self.waiting, (length - gap, document, start + gap))
                length = gap
            gap -= length
            yield document, start, length

    def _window(self, size: int) -> tuple[int, int, int]:
        """Id, length and step of a new window; a step has windows of one length and equal tokens."""
        number = self.opened.get(size, 0)
        self.opened[size] = number + 1
        self.next_id += 1
        step = number // max(1, STEP_TOKENS // size) * 64 + size.bit_length()
        return self.next_id - 1, size, self.first_id + step


def pack_documents(docs: DataFrame, ranks: bytes) -> DataFrame:
    """Tokenise ``docs`` (``doc_id``, ``text``) and lay every token into exactly one window.

    Each row of the result is a piece of a document: its tokens (``ids``,
    little-endian unsigned 32-bit), where they start in the document, the
    document's tokens with the closing one, and the window (``sequence_id``),
    the place in it, its length and its step. A null or empty text is one
    closing token. Rows that repeat an id are packed one by one. The end of a
    partition is laid into shorter and shorter powers of two.
    """

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(ranks)
        packer = Packer(TaskContext.get().partitionId() << 33)
        held: dict[int, tuple[int | None, np.ndarray]] = {}
        number = 0
        parts = (batch.slice(i, DOCUMENTS_AT_ONCE) for batch in batches
                 for i in range(0, batch.num_rows, DOCUMENTS_AT_ONCE))
        for batch in parts:
            windows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encoder.encode(text.as_py())
                held[number] = doc_id, np.array([*ids, END_OF_DOCUMENT], "<u4")
                windows += packer.add(number, len(ids) + 1)
                number += 1
            windows += packer.pack()
            yield _rows(windows, held)
            held = {document: held[document] for _, document, _ in packer.waiting}
        yield _rows(list(packer.pack(rest=True)), held)

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text")).mapInArrow(packed, PIECES)


def _rows(windows: list[tuple], held: dict[int, tuple[int | None, np.ndarray]]) -> pa.RecordBatch:
    rows = []
    for (sequence, size, step), pieces in windows:
        offset = 0
        for document, start, length in pieces:
            doc_id, ids = held[document]
            rows.append((doc_id, start, length, ids[start:start + length].tobytes(), len(ids), sequence, offset, size, step))
            offset += length
    types = [pa.binary() if part.endswith("binary") else pa.int64() for part in PIECES.split(", ")]
    names = [part.split()[0] for part in PIECES.split(", ")]
    columns = zip(*rows) if rows else [[]] * len(types)
    return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names)

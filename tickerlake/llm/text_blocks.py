"""Texts packed into large compressed blocks, for work on bytes and words at numpy speed.

A block holds many whole texts one after the other. It is stored once, so that
later steps can refer to places in it, and stays compressed when it is shuffled.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlake.sources.tables import publish

BLOCK_BYTES = 1 << 23
BLOCK_SCHEMA = "block bigint, label string, ids array<bigint>, ends array<bigint>, data binary"


def text_blocks(docs: DataFrame, label: Column, path: str, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Store the texts of ``docs`` under ``path`` in blocks of about ``block_bytes``, or one longer text.

    Each block has texts of one ``label``, their ``ids`` and the ``ends`` of
    their UTF-8 bytes in ``data``. A null text is empty.
    """
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict = defaultdict(lambda: ([], []))
        sizes: dict = defaultdict(int)
        block = TaskContext.get().partitionId() << 32

        def full(labels: list) -> Iterator[pa.RecordBatch]:
            nonlocal block
            for name in labels:
                (ids, texts), _ = held.pop(name), sizes.pop(name)
                row = [block, name, ids, np.cumsum([len(t) for t in texts]), pa.compress(b"".join(texts), "zstd", asbytes=True)]
                types = (pa.int64(), pa.string(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary())
                yield pa.record_batch([pa.array([x], t) for x, t in zip(row, types)], ["block", "label", "ids", "ends", "data"])
                block += 1

        for batch in batches:
            texts = batch.column("text").cast(pa.binary())
            for doc_id, name, text in zip(batch.column("doc_id").to_pylist(), batch.column("label").to_pylist(), texts):
                ids, kept = held[name]
                ids.append(doc_id)
                kept.append(text.as_py() or b"")
                sizes[name] += len(kept[-1])
                if sizes[name] >= block_bytes:
                    yield from full([name])
            if sum(sizes.values()) >= 4 * block_bytes:
                yield from full(list(held))
        yield from full(list(held))

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), label.cast("string").alias("label"), "text")
    return publish(rows.mapInArrow(packed, BLOCK_SCHEMA), path)


def block_text(batch: pa.RecordBatch, row: int) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of the block in a row, and where each of its texts ends."""
    ends = batch.column("ends")[row].values.to_numpy()
    data = pa.decompress(batch.column("data")[row].as_buffer(), int(ends[-1]), "zstd")
    return np.frombuffer(data, np.uint8), ends


def pack_numbers(numbers: np.ndarray) -> bytes:
    """Rising unsigned numbers in few bytes: their differences, byte by byte, compressed."""
    steps = np.diff(numbers, prepend=numbers.dtype.type(0))
    return pa.compress(steps.view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes(), "zstd", asbytes=True)


def unpack_numbers(packed: pa.Scalar, count: int, kind: type = np.uint64) -> np.ndarray:
    size = np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(packed.as_buffer(), count * size, "zstd"), np.uint8).reshape(size, count)
    return np.cumsum(np.ascontiguousarray(planes.T).view(kind).ravel(), dtype=kind)

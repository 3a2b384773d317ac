"""Exact search for the vectors with the highest inner products.

Each vector's distances to a set of pivots are computed once. They bound its
distance to a query from below, by the triangle inequality, and so its inner
product from above. Candidates are evaluated from the highest bound down, until
no bound that is left reaches the k-th best score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.llm.sampling import lowest_hashes

BLOCK_ROWS = 4096
QUERY_ROWS = 8192
AT_ONCE = 256


def finite_vectors(vectors: DataFrame) -> DataFrame:
    """Vectors without null, NaN or infinite components, one for each id: the greatest of those that repeat it."""
    whole = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return (
        vectors.select("id", F.col("vector").cast("array<double>")).where("id is not null and vector is not null")
        .where(whole).groupBy("id").agg(F.max("vector").alias("vector"))
    )


def matrix(column: pa.Array | list, width: int) -> np.ndarray:
    """Rows of numbers as a matrix; short rows are filled up with zeros."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    lengths = np.diff(column.offsets.to_numpy())
    values = column.flatten().to_numpy(zero_copy_only=False)
    if (lengths == width).all():
        return values.reshape(len(column), width)
    out = np.zeros((len(column), width))
    out[np.arange(width) < lengths[:, None]] = values
    return out


def choose_pivots(sample: np.ndarray, count: int) -> np.ndarray:
    """Vectors of the sample that lie far from each other, each the farthest from those before."""
    chosen, nearest = [0], np.full(len(sample), np.inf)
    while len(chosen) < min(count, len(sample)):
        nearest = np.minimum(nearest, np.linalg.norm(sample - sample[chosen[-1]], axis=1))
        chosen.append(int(nearest.argmax()))
    return sample[chosen]


def distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squares = (vectors**2).sum(1)[:, None] + (pivots**2).sum(1) - 2 * vectors @ pivots.T
    return np.sqrt(np.maximum(squares, 0))


class BestScores:
    """The k best (score, id) of each query of a block, ties to the smaller id."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, pivots: np.ndarray, k: int):
        self.ids, self.queries, self.k = ids, queries, k
        self.pivot_distances = distances(queries, pivots)
        self.found: list[list[tuple[float, int]]] = [[] for _ in ids]

    def search(self, ids: np.ndarray, vectors: np.ndarray, table: np.ndarray) -> None:
        squares = (vectors**2).sum(1)
        for i, query in enumerate(self.queries):
            best, square = self.found[i], query @ query
            apart = np.abs(table - self.pivot_distances[i]).max(1)
            # A little above the true bound, so that rounding cannot hide a score.
            bound = (square + squares - apart**2) / 2 + 1e-9 * (square + squares + 1)
            worst = -best[-1][0] if len(best) == self.k else -np.inf
            order = np.flatnonzero((bound >= worst) & (ids != self.ids[i]))
            order = order[np.argsort(-bound[order])]
            for first in range(0, len(order), AT_ONCE):
                if bound[order[first]] < worst:
                    break
                some = order[first:first + AT_ONCE]
                scores = vectors[some] @ query
                good = scores >= worst
                best = sorted([*best, *zip(-scores[good], ids[some][good])])[:self.k]
                worst = -best[-1][0] if len(best) == self.k else -np.inf
            self.found[i] = best

    def rows(self) -> pa.RecordBatch:
        rows = [(q, int(v), -s) for q, best in zip(self.ids.tolist(), self.found) for s, v in best]
        columns = list(zip(*rows)) or [[], [], []]
        types = (pa.int64(), pa.int64(), pa.float64())
        return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], ["query_id", "id", "score"])


def top_inner_products(
    vectors: DataFrame, queries: DataFrame, k: int = 5, pivots: int = 32, pivot_sample: int = 4096
) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query, or all if there are fewer.

    Both inputs hold ``id`` and ``vector``; rows that are not finite take no
    part, and a query never finds its own id. Short vectors count as filled up
    with zeros. Returns ``query_id``, ``rank`` from 1, ``id`` and ``score``,
    ties to the smaller id. Pivots come from at most ``pivot_sample`` vectors;
    they change the speed only. Queries and vectors meet in blocks of bounded
    size, and each task keeps the best of all blocks it sees.
    """
    spark = vectors.sparkSession
    vectors, queries = finite_vectors(vectors), finite_vectors(queries)
    width, count = vectors.union(queries).agg(F.max(F.size("vector")), F.count("*")).first()
    width = width or 0
    sample = lowest_hashes(vectors, ["id"], pivot_sample, count).select("vector").toArrow()["vector"]
    anchors = choose_pivots(matrix(sample, width), pivots) if len(sample) else np.zeros((1, width))

    def indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(first, BLOCK_ROWS)
                block = matrix(part.column("vector"), width)
                ids = part.column("id").to_numpy()
                columns = [[x.tobytes()] for x in (ids, block, distances(block, anchors))]
                yield pa.record_batch([pa.array([int(ids[0])]), *(pa.array(c, pa.binary()) for c in columns)],
                                      ["part", "ids", "block", "pivots"])

    groups = max(1, -(-queries.count() // QUERY_ROWS))
    # Copies of each query block, so that several tasks share the vectors for it.
    copies = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")) // groups)
    asked = (
        queries.groupBy(F.pmod(F.xxhash64("id"), F.lit(groups)).alias("group"))
        .agg(F.collect_list(F.struct("id", "vector")).alias("queries"))
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))
    )
    blocks = (
        vectors.select("id", "vector").mapInArrow(indexed, "part bigint, ids binary, block binary, pivots binary")
        .withColumn("part", F.pmod(F.xxhash64("part"), F.lit(copies)).cast("int"))
        .withColumn("group", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(groups - 1).cast("bigint"))))
    )

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, best = None, None
        for batch in batches:
            for row in range(batch.num_rows):
                if batch.column("group")[row].as_py() != group:
                    if best:
                        yield best.rows()
                    group, asked_here = batch.column("group")[row].as_py(), batch.column("queries")[row].values
                    best = BestScores(asked_here.field("id").to_numpy(), matrix(asked_here.field("vector"), width), anchors, k)
                ids, block, table = (batch.column(c)[row].as_buffer() for c in ("ids", "block", "pivots"))
                ids = np.frombuffer(ids, np.int64)
                best.search(ids, np.frombuffer(block).reshape(len(ids), width), np.frombuffer(table).reshape(len(ids), -1))
        if best:
            yield best.rows()

    # Spark does not count the copies in the size of the queries, and would broadcast them all through one process.
    found = blocks.join(asked.hint("merge"), ["group", "part"]).select("group", "queries", "ids", "block", "pivots").mapInArrow(
        searched, "query_id bigint, id bigint, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")

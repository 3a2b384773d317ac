"""Samples of bounded size, drawn by a hash."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# How many times the wanted rows are expected below the first cut.
MARGIN = 20


def lowest_hashes(rows: DataFrame, key: list[str], wanted: int, count: int, ties: tuple[str, ...] = ()) -> DataFrame:
    """The ``wanted`` rows with the lowest hash of ``key``, out of ``count`` rows or more.

    Rows with one key come in the order of ``ties``. The rows are put in order in one task. To keep its input small whatever the
    number of partitions, rows far above the expected cut are left out first.
    """
    count, hashed = max(count, 1), F.xxhash64(*key)
    cut = min(MARGIN * wanted, count) * (2**64 - 1) // count - 2**63
    return rows.where(hashed <= cut).orderBy(hashed, *key, *ties).limit(wanted)

"""Samples by hash are those of a full sort."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tickerlake.llm import sampling


@pytest.mark.parametrize("wanted", [0, 1, 40, 5000])
def test_lowest_hashes_equal_a_full_sort(spark, wanted):
    rows = spark.range(3000).withColumn("half", F.expr("if(id % 5 = 0, null, id div 2)"))
    found = sampling.lowest_hashes(rows, ["half", "id"], wanted, 3000).collect()
    assert found == rows.orderBy(F.xxhash64("half", "id")).limit(wanted).collect()
    assert sampling.lowest_hashes(rows.where("id < 0"), ["id"], wanted, 0).count() == 0

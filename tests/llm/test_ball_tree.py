"""Top-k search against all products."""

import random

from pyspark.sql import functions as F

from shelfcut.llm import ball_tree
from shelfcut.llm.ball_tree import integer_vector, top_products


def expected(rows, k=10):
    out = []
    for own, (q, a) in enumerate(rows):
        if q % 10 == 0:
            scored = sorted((-sum(x * y for x, y in zip(a, b)), i) for n, (i, b) in enumerate(rows) if n != own and len(b) == len(a))
            out += [(q, rank, i, -s) for rank, (s, i) in enumerate(scored[:k], 1)]
    return sorted(out)


def found(spark, rows):
    frame = spark.createDataFrame(rows, "id long, vector array<long>")
    return sorted(tuple(r) for r in top_products(frame, F.col("id") % 10 == 0).collect())


def test_equals_all_products(spark, monkeypatch):
    dice = random.Random(2)
    rows = [(i, [dice.randrange(-9, 9) for _ in range(5)]) for i in range(900)]
    rows += [(i, [3, 1, 4, 1, 5]) for i in range(900, 1300)] + [(2000 + i, [i, 10**9]) for i in range(12)]
    rows += [(i, [dice.randrange(-9, 9) for _ in range(5)]) for i in (10, 11, 11, 20)] + [rows[30], rows[31]]  # repeated ids and rows
    assert found(spark, rows) == expected(rows)
    monkeypatch.setattr(ball_tree, "SHARD_ROWS", 300)
    monkeypatch.setattr(ball_tree, "QUERY_BLOCK", 50)
    monkeypatch.setattr(ball_tree, "LEAF_ROWS", 16)
    assert found(spark, rows) == expected(rows)


def test_odd_vectors(spark):
    rows = [(1, None), (2, [1.0, None]), (3, [float("nan")]), (4, [float("inf")]), (None, [1.0]), (10, [0.5, -0.0001]), (11, [1.0, 2.0]), (11, [1.0, 2.0]), (12, [])]
    frame = spark.createDataFrame(rows, "id long, x array<float>").select("id", integer_vector(F.col("x")).alias("vector"))
    assert [tuple(r) for r in top_products(frame, F.col("id") == 10).collect()] == [(10, 1, 11, 512 * 1024 - 2048), (10, 2, 11, 512 * 1024 - 2048)]
    assert top_products(frame.where("false"), F.col("id") == 10).count() == 0

"""Hard negatives against a comparison of all rows."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from riverbed.llm.negatives import HardNegatives, mine_negatives


def plainly(rows, how, every):
    """All anchors against all rows, one pair at a time."""
    vectors, labels = {}, {}
    for i, vector, label in rows:
        if None not in (i, vector, label) and all(x is not None and abs(x) < 1e20 for x in vector):
            vectors[i], labels[i] = [math.floor(float(x) * how.scale) for x in vector], label
    out = []
    for a in (i for i in vectors if i % every == 0):
        scored = sorted((-sum(x * y for x, y in zip(vectors[a], v)), i) for i, v in vectors.items() if i != a)
        for minus, p in [s for s in scored if labels[s[1]] == labels[a]][:how.positives]:
            fits = [(n, i) for n, i in scored if labels[i] != labels[a]
                    and how.least_percent * -minus <= 100 * -n <= how.most_percent * -minus]
            out += [(a, p, k + 1, i, -minus, -n) for k, (n, i) in enumerate(fits[:how.negatives])]
    return sorted(out)


def random_rows(n, width, clusters, seed=3):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(clusters, width))
    at = rng.integers(0, clusters, n)
    vectors = (centres[at] + 0.5 * rng.normal(size=(n, width))) * rng.uniform(0.2, 2, (n, 1))
    return [(i, v, int((k + (i % 5 == 0)) % 4)) for i, (v, k) in enumerate(zip(vectors.astype("f4").tolist(), at))]


@pytest.mark.parametrize("how", [HardNegatives(), HardNegatives(bucket_rows=90, block_anchors=20, probe_rows=16),
                                 HardNegatives(positives=2, negatives=6, least_percent=10, most_percent=100, focus=1, probe_rows=8)])
def test_equals_all_pairs(spark, work, how):
    rows = random_rows(700, 12, 9)
    odd = [(1000, None, 1), (1010, [1.0] * 12, None), (None, [1.0] * 12, 1), (1020, [0.0] * 12, 1), (1030, [None] + [1.0] * 11, 2),
           (1040, [float("nan")] * 12, 2), (1050, [float("inf")] + [0.0] * 11, 3), (1060, [3e5] * 12, 3), (1070, rows[0][1], 2), (1080, [1e30] * 12, 2)]
    table = spark.createDataFrame(rows + odd + rows[:30], "vec_id bigint, embedding array<float>, label int")
    table = table.selectExpr("*", "'x' AS id", "1 AS bucket", "2 AS found", "3 AS score")
    found = mine_negatives(table, F.col("vec_id") % 10 == 0, how)
    assert sorted(map(tuple, found.collect())) == plainly(rows + odd, how, 10)


def test_empty_table_and_short_vectors(spark, work):
    table = spark.createDataFrame([(0, [1.0], 1), (1, [1.0, 9.0], 1), (2, [0.9, 5.0], 2), (3, [], 2)],
                                  "vec_id bigint, embedding array<double>, label int")
    assert mine_negatives(table.limit(0), F.col("vec_id") == 0).count() == 0
    assert [r.negative_id for r in mine_negatives(table, F.col("vec_id") == 0).collect()] == [2]

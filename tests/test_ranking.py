"""Exact quantiles equal those of the sorted values."""

import random

import pytest

from submetrics.operators import ranking
from tests.compare import spark_rows


@pytest.mark.parametrize("cells", [2, 1024])
def test_quantiles_equal_the_sorted_values(spark, monkeypatch, cells):
    monkeypatch.setattr(ranking, "CELLS", cells)
    draw = random.Random(1)
    # Made-up metrics: many ties, a wide range with negative values, missing values, one value only.
    rows = [(draw.choice([0, 0, 0, 1, 5]), draw.randint(-10**12, 10**15), draw.choice([None, 3, 4]), 7) for _ in range(501)]
    frame = spark.createDataFrame(rows, "ties long, wide long, missing long, same long")
    quantiles = (0, 0.1, 0.5, 0.85, 0.999, 1)
    expected = []
    for i, name in enumerate(frame.columns):
        ordered = sorted((row[i] for row in rows), key=lambda v: (v is not None, v or 0))
        expected += [(name, float(q), ordered[rank - 1]) for q, rank in ranking.quantile_ranks(len(rows), quantiles).items()]
    assert spark_rows(ranking.exact_quantiles(frame, frame.columns, quantiles)) == expected
    assert spark_rows(ranking.exact_quantiles(frame.limit(0), ["ties"], (0.5,))) == [("ties", 0.5, None)]

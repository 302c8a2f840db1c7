import math
import random

import pytest

from starmart.llm import hard_negatives as hn

SCHEMA = "vec_id int, embedding array<float>, label int, tree string, group int"


def plain(rows, every):
    """Every anchor against every row."""
    good = {}
    for i, v, label, *_ in rows:
        if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v):
            row = (label, [math.floor(x * 256) for x in v])
            good[i] = min(good.get(i, row), row)
    out = []
    for a, (label, vector) in good.items():
        if a % every:
            continue
        ranked = sorted((-sum(x * y for x, y in zip(vector, v, strict=False)), i) for i, (_, v) in good.items() if i != a)
        positives = [(i, -s) for s, i in ranked if good[i][0] == label][:5]
        for p, score in positives:
            fits = [(i, -s) for s, i in ranked if good[i][0] != label and 30 * score <= -100 * s <= 90 * score]
            out += [(a, p, n + 1, i, score, s) for n, (i, s) in enumerate(fits[:10])]
    return sorted(out)


def made_up_vectors(n, scale=1.0):
    rng = random.Random(5)
    centres = [[rng.gauss(0, 0.3) for _ in range(12)] for _ in range(4)]
    near = lambda c: [scale * round((x + rng.gauss(0, 0.2)) * 64) / 64 for x in c]
    rows = [(i, near(centres[rng.randrange(4)]), rng.randrange(3), "t", i) for i in range(n)]
    rows += [(n + i, rows[40][1], i % 3, None, None) for i in range(200)]  # many ties
    odd = [None, [], [0.5], [float("nan")] * 12, [float("inf")] + [0.0] * 11, [None] * 12, [0.0] * 12]
    return rows + [(2000 + 20 * i, v, 1, None, None) for i, v in enumerate(odd)] + [(2500, rows[1][1], None, None, None), rows[0]]


@pytest.mark.parametrize("scale", [1.0, 2.0**12, 2.0**21])
def test_matches_every_anchor_against_every_row(spark, monkeypatch, scale):
    monkeypatch.setattr(hn, "TREE_ROWS", 400)
    monkeypatch.setattr(hn, "GROUP_ANCHORS", 30)
    rows = made_up_vectors(700, scale)
    found = hn.hard_negatives(spark.createDataFrame(rows, SCHEMA), 20).collect()
    assert sorted(map(tuple, found)) == plain(rows, 20)


def test_no_rows(spark):
    assert hn.hard_negatives(spark.createDataFrame([], SCHEMA)).count() == 0

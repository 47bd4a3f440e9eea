"""Calibration, published samples, recent features and retraining on small rows."""

import datetime as dt
import math
import os
import random

import pytest

from sanaflow.operators.calibration import isotonic


def _least_squares(rows):
    """The non-falling shares by their closed form: over all starts, the greatest of the least means to any end."""
    scores = sorted({s for s, _ in rows})
    mean = lambda a, b: (lambda ys: sum(ys) / len(ys))([y for s, y in rows if a <= s <= b])
    return {s: max(min(mean(a, b) for b in scores if b >= s) for a in scores if a <= s) for s in scores}


@pytest.mark.parametrize("rows_per_task", [5, 1000])
def test_calibration_has_the_least_squared_error(spark, rows_per_task):
    draw = random.Random(3)
    runs = {g: [(draw.randrange(40) / 40, int(draw.random() < 0.2 + 0.1 * g)) for _ in range(90)] for g in range(3)}
    runs[7] = [(0.5, 1)]
    rows = [(g, s, y) for g, own in runs.items() for s, y in own] + [(0, math.nan, 1), (0, None, 1), (0, 0.3, None), (8, None, 0)]
    found = isotonic(spark.createDataFrame(rows, "run long, p double, y int"), "run", "y", "p", rows_per_task).collect()
    expected = {(g, s): share for g, own in runs.items() for s, share in _least_squares(own).items()}
    assert {(r.run, r.p): pytest.approx(r.calibrated) for r in found} == expected
    assert sum(r["rows"] for r in found) == 271 and len(found) == len(expected)
    assert isotonic(spark.createDataFrame([], "run long, p double, y int"), "run", "y", "p").count() == 0

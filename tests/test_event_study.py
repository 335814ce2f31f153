"""Monthly effects against a dense least-squares fit over single rows made up for the tests."""
import random
from datetime import datetime

import numpy as np
import pytest

from paylens.plans.event_study import pay_ratio_event_study_from

SCHEMA = "platform string, source_month string, PULocationID long, pickup_datetime timestamp_ntz, pay_ratio_2024b double"


def made_up(seed, platform="Vela", months=("2025-05", "2025-06", "2025-07", "2025-08")):
    draw = random.Random(seed)
    rows = []
    for _ in range(600):
        month, zone, hour = draw.choice(months), draw.randrange(12), draw.choice([0, 5, 9, 23])
        rows.append((platform, month, zone, datetime(2025, int(month[-2:]), 3, hour, 30), 1 + 0.01 * zone + 0.02 * hour + draw.gauss(0, 0.1)))
    return rows


def dense(rows, base):
    levels = [sorted({key(r) for r in rows}) for key in (lambda r: r[1], lambda r: r[2], lambda r: r[3].hour)]
    x = np.array([[float(v == level) for v, group in zip((r[1], r[2], r[3].hour), levels) for level in group] for r in rows])
    y = np.array([r[4] for r in rows])
    inverse = np.linalg.pinv(x.T @ x)
    beta = inverse @ x.T @ y
    scores = np.array([x[[r[2] == z for r in rows]].T @ (y - x @ beta)[[r[2] == z for r in rows]] for z in levels[1]])
    found = {}
    for k, month in enumerate(levels[0]):
        contrast = np.zeros(x.shape[1])
        contrast[k] += 1
        contrast[levels[0].index(base)] -= 1
        found[month] = (contrast @ beta, np.sqrt(contrast @ inverse @ (scores.T @ scores) @ inverse @ contrast))
    return found


def test_equals_a_dense_fit_and_ignores_shifts_of_a_zone(spark):
    rows = made_up(1)
    expected = dense(rows, "2025-07")
    for shifted in (rows, [(*r[:4], r[4] + 5.0 * (r[2] == 3)) for r in rows]):
        got = pay_ratio_event_study_from(spark.createDataFrame([*shifted, (*rows[0][:4], None)], SCHEMA)).collect()
        assert sum(r.n for r in got) == len(rows) and len(got) == 4
        for r in got:
            assert (r.effect, r.std_error) == (pytest.approx(expected[r.month][0], abs=1e-9), pytest.approx(expected[r.month][1], abs=1e-9))


def test_undetermined_effects_are_null(spark):
    rows = made_up(2, "Rook", ("2025-05", "2025-06"))  # no trips in the base month
    rows += [("Vela", "2025-07", 1, datetime(2025, 7, 1, 8), 1.0), ("Vela", "2025-08", 2, datetime(2025, 8, 1, 9), 2.0),
             ("Vela", "2025-09", 1, datetime(2025, 9, 1, 8), 1.5)]  # August shares neither zone nor hour with July
    got = {(r.platform, r.month): (r.effect, r.std_error) for r in pay_ratio_event_study_from(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got["Rook", "2025-05"] == got["Rook", "2025-06"] == got["Vela", "2025-08"] == (None, None)
    assert got["Vela", "2025-07"] == (0.0, 0.0)
    assert got["Vela", "2025-09"] == (pytest.approx(0.5), pytest.approx(0.0, abs=1e-9))

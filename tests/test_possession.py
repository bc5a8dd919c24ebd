"""Zone values and shot patterns against plain versions on made-up possessions."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from pitchlake.operators import possession

EVENTS = ("id string, match_id long, possession long, index long, type struct<name: string>, "
          "team struct<id: long>, possession_team struct<id: long>, location array<double>")


def event(i, match, held, index, kind, x, y, team=1):
    return (f"{i:05}", match, held, index, (kind,), (team,), (1,), None if x is None else [x, y])


@pytest.fixture(scope="module")
def played():
    """Random possessions; some end with a shot, some go on after it."""
    r = random.Random(4)
    rows = []
    for held in range(60):
        kinds = r.choices(["Pass", "Carry", "Dribble", "Shot"], [6, 3, 2, 1], k=r.randrange(1, 9))
        rows += [event(len(rows) + i, held % 3, held, i, k, r.uniform(0, 60), r.uniform(0, 20)) for i, k in enumerate(kinds)]
    return rows


def by_possession(rows):
    held = {}
    for r in {r[0]: r for r in rows}.values():
        held.setdefault((r[1], r[2]), []).append(r)
    return [sorted(v, key=lambda r: (r[3], r[0])) for v in held.values()]


def test_zone_values_solve_the_equations(spark, played):
    left_out = [event(90001, 0, 0, 3, None, 5.0, 5.0), event(90002, 0, 0, 3, "Shot", 5.0, 5.0, team=2),
                event(90003, 0, 0, 3, "Pass", None, None), event(90004, 0, 0, 3, "Pass", 120.5, 5.0)]
    corner = [event(90005, 9, 900, 1, "Pass", 120.0, 80.0), event(90006, 9, 900, 2, "Pass", 119.0, 79.0)]
    frame = spark.createDataFrame(played + played[:7] + left_out + corner, EVENTS)
    got = {(r["zone_x"], r["zone_y"]): (r["actions"], r["shots"], r["value"]) for r in possession.zone_values(frame).collect()}
    assert got.pop((11, 7)) == (2, 0, 0.0)  # no way leads from there to a shot
    moves = {}
    for events in by_possession(played):
        zones = [(int(e[7][0] // 10), int(e[7][1] // 10)) for e in events]
        for i, (e, z) in enumerate(zip(events, zones)):
            moves.setdefault(z, []).append("shot" if e[4][0] == "Shot" else zones[i + 1] if i + 1 < len(zones) else None)
    assert got.keys() == moves.keys()
    for z, led in moves.items():
        shots = led.count("shot")
        assert got[z][:2] == (len(led), shots)
        value = (shots + sum(got[t][2] for t in led if t not in ("shot", None))) / len(led)
        assert got[z][2] == pytest.approx(value, abs=1e-9)


def test_shot_patterns_equal_brute_force(spark, played):
    frame = spark.createDataFrame(played + played[:7], EVENTS).repartition(5)
    counts = {True: {}, False: {}}
    total = 0
    for events in by_possession(played):
        kinds = [e[4][0] for e in events]
        shot = "Shot" in kinds
        total += shot
        before = kinds[:kinds.index("Shot")] if shot else kinds
        for p in {c for n in range(1, 5) for c in combinations(before, n)}:
            counts[shot][p] = counts[shot].get(p, 0) + 1
    expected = {" > ".join(p): (n, counts[False].get(p, 0)) for p, n in counts[True].items() if 100 * n >= 5 * total}
    got = {r["pattern"]: (r["with_shot"], r["without_shot"])
           for r in possession.shot_patterns(possession.actions_before_shots(frame)).collect()}
    assert got == expected and len(got) > 20


def test_a_pattern_at_the_limit_is_kept(spark):
    # 7 of 140 possessions with a shot are exactly 5%
    rows = [(["Pass"] if i < 7 else [], True) for i in range(140)] + [(["Carry", "Pass"], False)]
    got = possession.shot_patterns(spark.createDataFrame(rows, "actions array<string>, shot boolean")).collect()
    assert [tuple(r) for r in got] == [("Pass", 7, 1)]


def test_no_events(spark):
    none = spark.createDataFrame([], EVENTS)
    assert possession.zone_values(none).isEmpty()
    assert possession.shot_patterns(possession.actions_before_shots(none)).isEmpty()


def test_lists_without_any_known_action():
    import pandas as pd
    assert possession._containing(pd.Series([[], ["x"]]), [("a",), ("a", "b")]).tolist() == [0, 0]
    assert np.array_equal(possession._containing(pd.Series([["a", "b"], ["b", "a"], []]), [("a",), ("a", "b"), ("b",)]), [2, 1, 2])

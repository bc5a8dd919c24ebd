"""What possession leads to: the worth of each zone of the pitch, and the actions that come before shots.

A possession is the events of one match and possession number by the team in
possession, in their order. It is bounded by the match, so each one fits a
row; nothing larger meets in one task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The pitch in the events' own units, and the side of a zone.
PITCH, ZONE = (120, 80), 10
SHOT = "Shot"


def possessions(events: DataFrame, **fields: Column) -> DataFrame:
    """One row per possession with its ``moves``: structs of type and ``fields`` in playing order.

    Events without a type name or of the other team are left out; copies of
    an event (same id) count once.
    """
    own = events.where(F.col("type.name").isNotNull() & (F.col("team.id") == F.col("possession_team.id")))
    move = F.struct("index", "id", F.col("type.name").alias("type"), *(c.alias(n) for n, c in fields.items()))
    return own.groupBy("match_id", "possession").agg(F.array_sort(F.collect_set(move)).alias("moves"))


def zone_moves(events: DataFrame) -> DataFrame:
    """How often play went from zone to zone: x, y, shot, to_x, to_y, n.

    Shots and the last events of possessions go nowhere (NULL).
    """
    x, y = F.get("location", F.lit(0)), F.get("location", F.lit(1))
    inside = events.where(x.between(0, PITCH[0]) & y.between(0, PITCH[1]))
    zone = lambda c, size: F.least(F.floor(c / ZONE), F.lit(size // ZONE - 1)).cast("int")
    played = possessions(inside, x=zone(x, PITCH[0]), y=zone(y, PITCH[1]))
    steps = F.transform("moves", lambda m, i: F.struct(
        m["x"].alias("x"), m["y"].alias("y"), (m["type"] == SHOT).alias("shot"),
        F.when(m["type"] != SHOT, F.get("moves", i + 1)).alias("then")))
    return (played.select(F.explode(steps).alias("s"))
            .groupBy("s.x", "s.y", "s.shot", F.col("s.then.x").alias("to_x"), F.col("s.then.y").alias("to_y"))
            .agg(F.count(F.lit(1)).alias("n")))


def zone_values(events: DataFrame) -> DataFrame:
    """The chance that possession in each zone leads to a shot, over all further moves.

    A zone's value is the share of its events that are shots plus the values
    of the zones that the others lead to. Only the counts between zones, at
    most the square of the number of zones, come to the driver, where the
    equations are solved at once. Every possession ends, so they have one
    solution.
    """
    moves = zone_moves(events).toPandas()
    rows = PITCH[1] // ZONE
    size = PITCH[0] // ZONE * rows
    at, n = (moves["x"] * rows + moves["y"]).to_numpy(int), moves["n"].to_numpy(float)
    shot, on = moves["shot"].to_numpy(bool), moves["to_x"].notna().to_numpy()
    actions, shots = np.bincount(at, n, size), np.bincount(at[shot], n[shot], size)
    leads = np.zeros((size, size))
    np.add.at(leads, (at[on], (moves["to_x"] * rows + moves["to_y"])[on].to_numpy(int)), n[on])
    useful = shots > 0
    while (more := useful | (leads[:, useful] > 0).any(axis=1)).sum() > useful.sum():
        useful = more
    values = np.zeros(size)
    values[useful] = np.linalg.solve((np.diag(actions) - leads)[np.ix_(useful, useful)], shots[useful])
    return events.sparkSession.createDataFrame(
        [(z // rows, z % rows, int(actions[z]), int(shots[z]), float(values[z])) for z in np.flatnonzero(actions).tolist()],
        "zone_x int, zone_y int, actions bigint, shots bigint, value double")


def actions_before_shots(events: DataFrame) -> DataFrame:
    """One row per possession: its action types before the first shot (all without one), and whether it has a shot."""
    types = possessions(events).select(F.col("moves.type").alias("types"))
    first = F.array_position("types", F.lit(SHOT))
    return types.select(F.when(first > 0, F.slice("types", F.lit(1), first.cast("int") - 1)).otherwise(F.col("types")).alias("actions"),
                        (first > 0).alias("shot"))


def _containing(actions: pd.Series, patterns: list[tuple[str, ...]]) -> np.ndarray:
    """How many of the action lists contain each pattern, gaps allowed.

    All lists are followed side by side: a pattern's earliest end in each list
    comes from that of the pattern without its last action. Patterns are sorted,
    so only those on the way to the present one are kept.
    """
    sizes = actions.map(len).to_numpy(int)
    ends = np.cumsum(sizes)
    codes, names = pd.factorize(np.concatenate([np.empty(0, object), *actions]))
    places = {name: np.flatnonzero(codes == i) for i, name in enumerate(names)}
    counts, way = np.zeros(len(patterns), np.int64), [((), (np.arange(len(sizes)), ends - sizes))]
    for i, pattern in enumerate(patterns):
        while way[-1][0] != pattern[:len(way[-1][0])]:
            way.pop()
        for size in range(len(way[-1][0]) + 1, len(pattern) + 1):
            held, start = way[-1][1]
            at = places.get(pattern[size - 1], np.empty(0, int))
            following = np.append(at, len(codes))[np.searchsorted(at, start)]
            found = following < ends[held]
            way.append((pattern[:size], (held[found], following[found] + 1)))
        counts[i] = len(way[-1][1][0])
    return counts


def shot_patterns(possessed: DataFrame, percent: int = 5, longest: int = 4) -> DataFrame:
    """Sequences of up to ``longest`` actions found in at least ``percent`` of the possessions with a shot.

    ``possessed`` comes from ``actions_before_shots``; it is read several
    times, so it should be stored. A possession contains a pattern if its
    actions occur in that order, with or without others between. Returns
    pattern, with_shot and without_shot, the numbers of possessions that
    contain it.
    """
    schema = "pattern string, with_shot bigint, without_shot bigint"
    shots = possessed.where("shot")
    least = -(-shots.count() * percent // 100)
    if not least:
        return possessed.sparkSession.createDataFrame([], schema)
    # The half keeps rounding from moving the limit, which Spark rounds up to whole possessions.
    mined = PrefixSpan(minSupport=(least - 0.5) / shots.count(), maxPatternLength=longest).findFrequentSequentialPatterns(
        shots.select(F.transform("actions", lambda a: F.array(a)).alias("sequence")))
    frequent = {tuple(r["p"]): r["freq"] for r in mined.select(F.flatten("sequence").alias("p"), "freq").collect()}
    patterns = sorted(frequent)

    def count(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(len(patterns), np.int64)
        for frame in frames:
            total += _containing(frame["actions"], patterns)
        yield pd.DataFrame({"at": np.arange(len(patterns)), "n": total})

    without = {r["at"]: r["n"] for r in possessed.where("not shot").select("actions").mapInPandas(count, "at int, n bigint")
               .groupBy("at").agg(F.sum("n").alias("n")).collect()}
    return possessed.sparkSession.createDataFrame(
        [(" > ".join(p), frequent[p], without.get(i, 0)) for i, p in enumerate(patterns)], schema)

"""Play within a match: who passes to whom, through whom, who scored when, and a sheet for each side.

Passes follow from the order of a team's own events, goals from the markup
that match records carry.
"""

from __future__ import annotations

import re
from xml.etree import ElementTree

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

#: Part of a player's score that its receivers get; the rest is spread evenly over the team.
HANDED_ON = 0.85
WHOLE_NUMBER = re.compile(r"\s*([+-]?[0-9]+)\s*")
GOALS = ArrayType(StructType([StructField("minute", IntegerType()),
                              StructField("team_id", LongType())]))


def _own_events(events: DataFrame, team: Column) -> DataFrame:
    """Each team's events (type, player) with its next one in the same period as ``following``.

    Copies of an event (same id) count once; events without a team are left
    out. One shuffle by match, period and team serves the removal of copies
    and the ordering.
    """
    side = ["match_id", "period", "team"]
    played = (
        events.where(team.isNotNull())
        .select("match_id", "period", team.alias("team"), "index", "id",
                F.col("type.name").alias("type"), F.col("player.name").alias("player"))
        .repartition(*side)
        .groupBy(*side, "index", "id")
        .agg(F.min(F.struct("type", "player")).alias("event"))
    )
    following = F.lead("event").over(Window.partitionBy(*side).orderBy("index", "id"))
    return played.withColumn("following", following)


#: A pass is completed when the team's next event is another player's ball receipt.
COMPLETED = ("event.type = 'Pass' AND following.type = 'Ball Receipt*' "
             "AND event.player != following.player")


def pass_network(events: DataFrame) -> DataFrame:
    """Completed passes between each two players of a team, per match; teams go by their names."""
    return (
        _own_events(events, F.col("team.name")).where(COMPLETED)
        .groupBy("match_id", "team", F.col("event.player").alias("passer"),
                 F.col("following.player").alias("receiver"))
        .agg(F.count(F.lit(1)).alias("passes"))
    )


def match_sheets(feed: DataFrame, events: DataFrame) -> DataFrame:
    """Two rows per match, side home and away: score, shots, passing, pressing and possession.

    Club and score come from the match's latest delivery. Possession is the
    side's part of all passes, NULL without any. Events are counted per match
    and team before they meet the matches.
    """
    latest = feed.groupBy("match_id").agg(
        F.max_by(F.struct("home_team", "away_team", "home_score", "away_score"), "last_updated").alias("v"))
    side = lambda s: F.struct(F.lit(s).alias("side"), F.col(f"v.{s}_team.{s}_team_id").alias("team_id"),
                              F.col(f"v.{s}_team.{s}_team_name").alias("team"), F.col(f"v.{s}_score").alias("goals"))
    sides = latest.select("match_id", F.inline(F.array(side("home"), side("away"))))
    kind = F.col("event.type")
    counts = {"shots": kind == "Shot", "passes": kind == "Pass", "completed": F.expr(COMPLETED), "pressures": kind == "Pressure"}
    acted = (_own_events(events, F.col("team.id")).groupBy("match_id", F.col("team").alias("team_id"))
             .agg(*(F.count_if(c).alias(n) for n, c in counts.items())))
    both = F.sum("passes").over(Window.partitionBy("match_id"))
    return (sides.join(acted, ["match_id", "team_id"], "left").na.fill(0, list(counts))
            .select("match_id", "side", "team_id", "team", "goals", *counts,
                    F.try_divide("passes", both).alias("possession")))


def _hub_scores(passes: pd.DataFrame) -> pd.DataFrame:
    """The fixed point of handing scores on along one team's passes."""
    codes, players = pd.factorize(pd.concat([passes["passer"], passes["receiver"]]))
    source, to = np.split(codes, 2)
    n, given = len(players), passes["passes"].to_numpy(float)
    out = np.bincount(source, given, n)
    share, idle = given / out[source], out == 0
    score, change = np.full(n, 1 / n), 1.0
    while change > 1e-12:  # each round shrinks the error by HANDED_ON
        received = np.bincount(to, share * score[source], n) + score[idle].sum() / n
        new = (1 - HANDED_ON) / n + HANDED_ON * received
        score, change = new, np.abs(new - score).sum()
    return pd.DataFrame({"team": passes["team"].iloc[0], "player": players, "score": score})


def pass_hubs(network: DataFrame) -> DataFrame:
    """How much of a team's passing runs through each player; a team's scores sum to 1.

    Passes are summed per pair before the shuffle, so a task holds one team's
    pairs of players however many matches it played.
    """
    pairs = network.groupBy("team", "passer", "receiver").agg(F.sum("passes").alias("passes"))
    return pairs.groupBy("team").applyInPandas(_hub_scores, "team string, player string, score double")


def _whole_number(element: ElementTree.Element | None, bits: int) -> int | None:
    found = None if element is None else WHOLE_NUMBER.fullmatch(element.text or "")
    value = int(found[1]) if found and len(found[1]) < 20 else None
    return value if value is not None and abs(value) < 2 ** (bits - 1) else None


def _goals(markup: str | None) -> list[dict] | None:
    """The goals of one document in its order; None when it is not readable goal markup."""
    try:
        root = ElementTree.fromstring(markup or "")
    except (ElementTree.ParseError, ValueError):
        return None
    if root.tag != "goal":
        return None
    return [{"minute": _whole_number(v.find("elapsed"), 32),
             "team_id": _whole_number(v.find("team"), 64)} for v in root.findall("value")]


@F.pandas_udf(GOALS)
def parse_goals(markup: pd.Series) -> pd.Series:
    """Goal markup as an array of (minute, team_id); NULL when it cannot be read.

    Python parses it because Spark's XML functions either fail the job on
    broken markup or accept any root element.
    """
    return markup.map(_goals)


def _parsed(fixtures: DataFrame) -> DataFrame:
    return fixtures.where(F.col("goal").isNotNull()).withColumn("goals", parse_goals("goal"))


def goal_events(fixtures: DataFrame) -> DataFrame:
    """One row per goal of a match record: its place in the markup, minute and side."""
    goals = _parsed(fixtures).select(
        "id", "match_api_id", "home_team_api_id", "away_team_api_id",
        F.posexplode("goals").alias("pos", "scored"))
    team = F.col("scored.team_id")
    return goals.select(
        "id", "match_api_id", (F.col("pos") + 1).alias("goal_no"),
        F.col("scored.minute").alias("minute"), team.alias("team_id"),
        F.when(team == F.col("home_team_api_id"), "home")
        .when(team == F.col("away_team_api_id"), "away").alias("side"))


def unreadable_goals(fixtures: DataFrame) -> DataFrame:
    """The match records whose goal markup cannot be read, with that markup."""
    return _parsed(fixtures).where(F.col("goals").isNull()).select("id", "goal")


# Reference SQL (DuckDB) over the raw tables.
PASS_NETWORK_SQL = """
WITH played AS (
    SELECT DISTINCT match_id, period, team.name AS team, "index", id, type.name AS type,
           player.name AS player
    FROM match_events WHERE team.name IS NOT NULL
), ordered AS (
    SELECT *, lead(type) OVER w AS next_type, lead(player) OVER w AS next_player
    FROM played WINDOW w AS (PARTITION BY match_id, period, team ORDER BY "index", id)
)
SELECT match_id, team, player AS passer, next_player AS receiver, count(*) AS passes
FROM ordered
WHERE type = 'Pass' AND next_type = 'Ball Receipt*' AND player <> next_player
GROUP BY ALL
"""

MATCH_SHEETS_SQL = """
WITH latest AS (
    SELECT match_id, home_team, away_team, home_score, away_score FROM match_feed
    QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY last_updated DESC) = 1
), sides AS (
    SELECT match_id, 'home' AS side, home_team.home_team_id AS team_id,
           home_team.home_team_name AS team, home_score AS goals FROM latest
    UNION ALL SELECT match_id, 'away', away_team.away_team_id, away_team.away_team_name, away_score FROM latest
), played AS (
    SELECT DISTINCT match_id, period, team.id AS team_id, "index", id, type.name AS type, player.name AS player
    FROM match_events
), ordered AS (
    SELECT *, lead(type) OVER w AS next_type, lead(player) OVER w AS next_player
    FROM played WINDOW w AS (PARTITION BY match_id, period, team_id ORDER BY "index", id)
), acted AS (
    SELECT match_id, team_id, count_if(type = 'Shot') AS shots, count_if(type = 'Pass') AS passes,
           count_if(type = 'Pass' AND next_type = 'Ball Receipt*' AND player <> next_player) AS completed,
           count_if(type = 'Pressure') AS pressures
    FROM ordered GROUP BY ALL
)
SELECT match_id, side, team_id, team, goals, coalesce(shots, 0) AS shots, coalesce(passes, 0) AS passes,
       coalesce(completed, 0) AS completed, coalesce(pressures, 0) AS pressures,
       passes / nullif(sum(passes) OVER (PARTITION BY match_id), 0) AS possession
FROM sides LEFT JOIN acted USING (match_id, team_id)
"""

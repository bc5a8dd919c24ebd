"""Gold statistics: league seasons, home teams, event types and players.

Each statistic is one hash aggregation. Spark aggregates partially inside
each scan task before the shuffle, so a club or event type holding a large
share of all rows costs one partial row per task, not a hot reducer. Names
are looked up after aggregating, joining the small aggregate to the
dimension; Spark broadcasts whichever side its size estimate allows and
falls back to a sort-merge join otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchlake.functions.aggregates import mean_parts, round_mean_of_parts, rounded_mean
from pitchlake.operators.cleaning import CLEAN_FIXTURES_SQL, FLATTEN_EVENTS_SQL
from pitchlake.operators.sqltext import with_views

INTEGER = 0  # scale for means of whole numbers


def league_season_stats(fixtures: DataFrame, leagues: DataFrame,
                        countries: DataFrame) -> DataFrame:
    """Per (season, league, country): matches, rounded mean goals, goal sum, names."""
    agg = fixtures.groupBy("season", "league_id", "country_id").agg(
        F.count(F.lit(1)).alias("matches"),
        rounded_mean("total_goals", INTEGER).alias("avg_goals"),
        rounded_mean("home_team_goal", INTEGER).alias("avg_home_goals"),
        rounded_mean("away_team_goal", INTEGER).alias("avg_away_goals"),
        F.sum("total_goals").cast("bigint").alias("total_goals"),
    )
    return with_league_names(agg, leagues, countries)


def with_league_names(agg: DataFrame, leagues: DataFrame, countries: DataFrame) -> DataFrame:
    """League statistics with the names of their leagues and countries."""
    league_names = leagues.select(F.col("id").alias("league_id"), F.col("name").alias("league"))
    country_names = countries.select(F.col("id").alias("country_id"),
                                     F.col("name").alias("country"))
    return (
        agg.join(league_names, "league_id", "left")
        .join(country_names, "country_id", "left")
        .select("country_id", "league_id", "season", "matches", "avg_goals",
                "avg_home_goals", "avg_away_goals", "total_goals", "league", "country")
    )


LEAGUE_SEASON_ORDER = ("season", "league", "league_id", "country_id")


def team_names(teams: DataFrame) -> DataFrame:
    """One name per club key: the long name of its lowest row id, spaces kept."""
    return teams.groupBy("team_api_id").agg(
        F.min_by("team_long_name", "id").alias("team")
    )


def team_home_stats(fixtures: DataFrame, teams: DataFrame) -> DataFrame:
    """Per home club: home matches, rounded mean and total goals scored and conceded."""
    agg = fixtures.groupBy(F.col("home_team_api_id").alias("team_id")).agg(
        F.count(F.lit(1)).alias("home_matches"),
        rounded_mean("home_team_goal", INTEGER).alias("avg_scored"),
        rounded_mean("away_team_goal", INTEGER).alias("avg_conceded"),
        F.sum("home_team_goal").cast("bigint").alias("total_scored"),
        F.sum("away_team_goal").cast("bigint").alias("total_conceded"),
    )
    return _with_team_names(agg, teams)


def _with_team_names(agg: DataFrame, teams: DataFrame) -> DataFrame:
    names = team_names(teams).withColumnRenamed("team_api_id", "team_id")
    return agg.join(names, "team_id", "left").select(
        "team_id", "home_matches", "avg_scored", "avg_conceded", "total_scored",
        "total_conceded", "team")


TEAM_HOME_ORDER = ("-total_scored", "team_id")


def event_type_stats(events: DataFrame) -> DataFrame:
    """Per (event_type, team): events, with or without a player, and rounded mean duration."""
    return events.groupBy("event_type", "team").agg(
        F.count(F.lit(1)).alias("events"),
        rounded_mean("duration").alias("avg_duration"),
    )


EVENT_TYPE_ORDER = ("-events", "event_type", "team")


def player_stats(events: DataFrame) -> DataFrame:
    """Per (player, team): actions and rounded mean duration; namesakes in a team merge."""
    return events.filter(F.col("player").isNotNull()).groupBy("player", "team").agg(
        F.count(F.lit(1)).alias("actions"),
        rounded_mean("duration").alias("avg_duration"),
    )


PLAYER_ORDER = ("-actions", "player", "team")


def player_event_stats(events: DataFrame) -> DataFrame:
    """Per (player, team, event_type): events and rounded mean duration."""
    return (
        events.filter(F.col("player").isNotNull() & F.col("event_type").isNotNull())
        .groupBy("player", "team", "event_type")
        .agg(F.count(F.lit(1)).alias("events"), rounded_mean("duration").alias("avg_duration"))
    )


PLAYER_EVENT_ORDER = ("-events", "player", "team", "event_type")


def fixture_groups(fixtures: DataFrame) -> DataFrame:
    """Fixtures counted per (season, league, country, home club) with exact goal sums.

    League season and home-team statistics both roll up from it, so a lake
    run scans and shuffles the fixtures once.
    """
    return fixtures.groupBy("season", "league_id", "country_id", "home_team_api_id").agg(
        F.count(F.lit(1)).alias("matches"),
        F.sum("total_goals").alias("goals"), F.count("total_goals").alias("n_goals"),
        F.sum("home_team_goal").alias("home_goals"), F.count("home_team_goal").alias("n_home"),
        F.sum("away_team_goal").alias("away_goals"), F.count("away_team_goal").alias("n_away"))


def _goal_sums(groups: DataFrame, keys) -> DataFrame:
    return groups.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in (
        "matches", "goals", "n_goals", "home_goals", "n_home", "away_goals", "n_away")])


def _mean(total: str, n: str):
    return round_mean_of_parts(F.col(total), F.col(n), INTEGER)


def league_season_stats_from_groups(groups: DataFrame, leagues: DataFrame,
                                    countries: DataFrame) -> DataFrame:
    """``league_season_stats`` rolled up from ``fixture_groups``."""
    sums = _goal_sums(groups, ["season", "league_id", "country_id"])
    agg = sums.select(
        "season", "league_id", "country_id", F.col("matches").cast("bigint").alias("matches"),
        _mean("goals", "n_goals").alias("avg_goals"),
        _mean("home_goals", "n_home").alias("avg_home_goals"),
        _mean("away_goals", "n_away").alias("avg_away_goals"),
        F.col("goals").cast("bigint").alias("total_goals"))
    return with_league_names(agg, leagues, countries)


def team_home_stats_from_groups(groups: DataFrame, teams: DataFrame) -> DataFrame:
    """``team_home_stats`` rolled up from ``fixture_groups``."""
    sums = _goal_sums(groups, ["home_team_api_id"])
    agg = sums.select(
        F.col("home_team_api_id").alias("team_id"),
        F.col("matches").cast("bigint").alias("home_matches"),
        _mean("home_goals", "n_home").alias("avg_scored"),
        _mean("away_goals", "n_away").alias("avg_conceded"),
        F.col("home_goals").cast("bigint").alias("total_scored"),
        F.col("away_goals").cast("bigint").alias("total_conceded"))
    return _with_team_names(agg, teams)


def event_groups(events: DataFrame) -> DataFrame:
    """Events counted at the finest grain the event statistics need.

    One row per (player, team, event_type), events without a player
    included, holding the row count and the exact duration sum and count.
    The three event statistics roll up from it, so a lake run scans and
    shuffles the event table once instead of three times.
    """
    units, timed = mean_parts("duration")
    return events.groupBy("player", "team", "event_type").agg(
        F.count(F.lit(1)).alias("rows"), units.alias("units"), timed.alias("timed"))


def _roll_up(groups: DataFrame, keys: list[str], count_name: str) -> DataFrame:
    agg = groups.groupBy(*keys).agg(
        F.sum("rows").alias(count_name), F.sum("units").alias("units"),
        F.sum("timed").alias("timed"))
    return agg.select(*keys, F.col(count_name).cast("bigint").alias(count_name),
                      round_mean_of_parts(F.col("units"), F.col("timed")).alias("avg_duration"))


def event_type_stats_from_groups(groups: DataFrame) -> DataFrame:
    """``event_type_stats`` rolled up from ``event_groups``."""
    return _roll_up(groups, ["event_type", "team"], "events")


def player_stats_from_groups(groups: DataFrame) -> DataFrame:
    """``player_stats`` rolled up from ``event_groups``."""
    return _roll_up(groups.filter(F.col("player").isNotNull()), ["player", "team"], "actions")


def player_event_stats_from_groups(groups: DataFrame) -> DataFrame:
    """``player_event_stats`` read off ``event_groups``."""
    return groups.filter(F.col("player").isNotNull() & F.col("event_type").isNotNull()).select(
        "player", "team", "event_type", F.col("rows").cast("bigint").alias("events"),
        round_mean_of_parts(F.col("units"), F.col("timed")).alias("avg_duration"))


def outcome_shares(fixtures: DataFrame) -> DataFrame:
    """Per (season, league): matches and the shares of home wins, draws and away wins."""
    n = F.count(F.lit(1))
    return fixtures.groupBy("season", "league_id").agg(
        n.alias("matches"),
        (F.count_if(F.col("outcome") == "home") / n).alias("home_share"),
        (F.count_if(F.col("outcome") == "draw") / n).alias("draw_share"),
        (F.count_if(F.col("outcome") == "away") / n).alias("away_share"),
    )


def club_results(fixtures: DataFrame) -> DataFrame:
    """Each fixture seen from both clubs: one row per (match, club) with goals for and against.

    A generator in the scan's stage, so it adds no shuffle; the statistics
    that follow aggregate partially before theirs.
    """
    def side(team: str, scored: str, conceded: str):
        return F.struct(F.col(team).alias("team_id"), F.col(scored).alias("goals_for"),
                        F.col(conceded).alias("goals_against"))
    return fixtures.select(
        "season", "league_id",
        F.explode(F.array(side("home_team_api_id", "home_team_goal", "away_team_goal"),
                          side("away_team_api_id", "away_team_goal", "home_team_goal")))
        .alias("r")).select("season", "league_id", "r.*")


def team_match_stats(fixtures: DataFrame, teams: DataFrame) -> DataFrame:
    """Per club over home and away matches: results, goals and rounded mean goals."""
    res = club_results(fixtures)
    gf, ga = F.col("goals_for"), F.col("goals_against")
    agg = res.groupBy("team_id").agg(
        F.count(F.lit(1)).alias("matches"),
        F.count_if(gf > ga).alias("wins"), F.count_if(gf == ga).alias("draws"),
        F.count_if(gf < ga).alias("losses"),
        F.sum(gf).cast("bigint").alias("goals_for"),
        F.sum(ga).cast("bigint").alias("goals_against"),
        rounded_mean("goals_for", INTEGER).alias("avg_scored"),
        rounded_mean("goals_against", INTEGER).alias("avg_conceded"),
    )
    names = team_names(teams).withColumnRenamed("team_api_id", "team_id")
    return agg.join(names, "team_id", "left").select(
        "team_id", "matches", "wins", "draws", "losses", "goals_for", "goals_against",
        "avg_scored", "avg_conceded", "team")


def league_standings(fixtures: DataFrame) -> DataFrame:
    """Per season, league and club: the league table with 3 points a win and 1 a draw.

    Clubs are ranked within their season and league by points, then goal
    difference, then goals scored, then club id. The ranking window sees one
    league season's clubs at a time.
    """
    return rank_clubs(club_points(fixtures))


def club_points(fixtures: DataFrame) -> DataFrame:
    """Results and goals of each club per season and league."""
    res = club_results(fixtures)
    gf, ga = F.col("goals_for"), F.col("goals_against")
    return res.groupBy("season", "league_id", "team_id").agg(
        F.count(F.lit(1)).alias("played"),
        F.count_if(gf > ga).alias("won"), F.count_if(gf == ga).alias("drawn"),
        F.count_if(gf < ga).alias("lost"),
        F.sum(gf).cast("bigint").alias("goals_for"),
        F.sum(ga).cast("bigint").alias("goals_against"),
    )


def rank_clubs(points: DataFrame) -> DataFrame:
    """``club_points`` as league tables, with points, goal difference and position."""
    table = points.withColumns({
        "goal_difference": F.col("goals_for") - F.col("goals_against"),
        "points": F.col("won") * 3 + F.col("drawn"),
    })
    order = Window.partitionBy("season", "league_id").orderBy(
        F.desc("points"), F.desc("goal_difference"), F.desc("goals_for"), F.asc("team_id"))
    return table.withColumn("position", F.row_number().over(order).cast("int")).select(
        "season", "league_id", "position", "team_id", "played", "won", "drawn", "lost",
        "goals_for", "goals_against", "goal_difference", "points")


# Reference SQL (DuckDB). ``silver_fixtures`` and ``silver_events`` are
# supplied as CTEs by the callers from the cleaning SQL.

def duck_int_mean(c: str) -> str:
    """DuckDB text of the exact half-up rounded mean of an integer column."""
    return (f"CASE WHEN count({c}) = 0 THEN NULL ELSE "
            f"((200 * sum({c})::HUGEINT + count({c})) // (2 * count({c})))::DOUBLE / 100 END")


def duck_double_mean(c: str) -> str:
    """DuckDB text of the exact half-up rounded mean of a six-decimal double column."""
    units = f"sum(CAST(CAST({c} AS DECIMAL(38,9)) * 1000000000 AS HUGEINT))"
    n = f"(count({c})::HUGEINT * 1000000000)"
    return (f"CASE WHEN count({c}) = 0 THEN NULL ELSE "
            f"((200 * {units} + {n}) // (2 * {n}))::DOUBLE / 100 END")


LEAGUE_SEASON_STATS_SQL_BODY = f"""
SELECT s.country_id, s.league_id, s.season, s.matches, s.avg_goals, s.avg_home_goals,
       s.avg_away_goals, s.total_goals, l.name AS league, c.name AS country
FROM (SELECT season, league_id, country_id, count(*) AS matches,
             {duck_int_mean('total_goals')} AS avg_goals,
             {duck_int_mean('home_team_goal')} AS avg_home_goals,
             {duck_int_mean('away_team_goal')} AS avg_away_goals,
             sum(total_goals)::BIGINT AS total_goals
      FROM silver_fixtures GROUP BY season, league_id, country_id) s
LEFT JOIN leagues l ON l.id = s.league_id
LEFT JOIN countries c ON c.id = s.country_id
"""

TEAM_HOME_STATS_SQL_BODY = f"""
SELECT s.team_id, s.home_matches, s.avg_scored, s.avg_conceded, s.total_scored,
       s.total_conceded, t.team
FROM (SELECT home_team_api_id AS team_id, count(*) AS home_matches,
             {duck_int_mean('home_team_goal')} AS avg_scored,
             {duck_int_mean('away_team_goal')} AS avg_conceded,
             sum(home_team_goal)::BIGINT AS total_scored,
             sum(away_team_goal)::BIGINT AS total_conceded
      FROM silver_fixtures GROUP BY home_team_api_id) s
LEFT JOIN (SELECT team_api_id, arg_min(team_long_name, id) AS team
           FROM teams GROUP BY team_api_id) t ON t.team_api_id = s.team_id
"""

EVENT_TYPE_STATS_SQL_BODY = f"""
SELECT event_type, team, count(*) AS events, {duck_double_mean('duration')} AS avg_duration
FROM silver_events GROUP BY event_type, team
"""

PLAYER_STATS_SQL_BODY = f"""
SELECT player, team, count(*) AS actions, {duck_double_mean('duration')} AS avg_duration
FROM silver_events WHERE player IS NOT NULL GROUP BY player, team
"""

PLAYER_EVENT_STATS_SQL_BODY = f"""
SELECT player, team, event_type, count(*) AS events,
       {duck_double_mean('duration')} AS avg_duration
FROM silver_events WHERE player IS NOT NULL AND event_type IS NOT NULL
GROUP BY player, team, event_type
"""

OUTCOME_SHARES_SQL_BODY = """
SELECT season, league_id, count(*) AS matches,
       count_if(outcome = 'home') / count(*) AS home_share,
       count_if(outcome = 'draw') / count(*) AS draw_share,
       count_if(outcome = 'away') / count(*) AS away_share
FROM silver_fixtures GROUP BY season, league_id
"""

FIXTURES_VIEW = ("silver_fixtures", CLEAN_FIXTURES_SQL)
EVENTS_VIEW = ("silver_events", FLATTEN_EVENTS_SQL)

LEAGUE_SEASON_STATS_SQL = with_views(LEAGUE_SEASON_STATS_SQL_BODY, FIXTURES_VIEW)
TEAM_HOME_STATS_SQL = with_views(TEAM_HOME_STATS_SQL_BODY, FIXTURES_VIEW)
EVENT_TYPE_STATS_SQL = with_views(EVENT_TYPE_STATS_SQL_BODY, EVENTS_VIEW)
PLAYER_STATS_SQL = with_views(PLAYER_STATS_SQL_BODY, EVENTS_VIEW)
PLAYER_EVENT_STATS_SQL = with_views(PLAYER_EVENT_STATS_SQL_BODY, EVENTS_VIEW)
OUTCOME_SHARES_SQL = with_views(OUTCOME_SHARES_SQL_BODY, FIXTURES_VIEW)
WRITE_FIXTURES_PARTITIONED_SQL = with_views(
    "SELECT year, month, count(*)::BIGINT AS rows FROM silver_fixtures GROUP BY year, month",
    FIXTURES_VIEW)

CLUB_RESULTS_SQL_BODY = """
SELECT season, league_id, home_team_api_id AS team_id, home_team_goal AS goals_for,
       away_team_goal AS goals_against FROM silver_fixtures
UNION ALL
SELECT season, league_id, away_team_api_id, away_team_goal, home_team_goal FROM silver_fixtures
"""

TEAM_MATCH_STATS_SQL = with_views(f"""
SELECT s.*, t.team FROM (
  SELECT team_id, count(*) AS matches, count_if(goals_for > goals_against) AS wins,
         count_if(goals_for = goals_against) AS draws, count_if(goals_for < goals_against) AS losses,
         sum(goals_for)::BIGINT AS goals_for, sum(goals_against)::BIGINT AS goals_against,
         {duck_int_mean('goals_for')} AS avg_scored, {duck_int_mean('goals_against')} AS avg_conceded
  FROM club_results GROUP BY team_id) s
LEFT JOIN (SELECT team_api_id, arg_min(team_long_name, id) AS team FROM teams
           GROUP BY team_api_id) t ON t.team_api_id = s.team_id
""", FIXTURES_VIEW, ("club_results", CLUB_RESULTS_SQL_BODY))

LEAGUE_STANDINGS_SQL = with_views("""
SELECT season, league_id,
       row_number() OVER (PARTITION BY season, league_id
                          ORDER BY points DESC, goal_difference DESC, goals_for DESC,
                                   team_id)::INTEGER AS position,
       team_id, played, won, drawn, lost, goals_for, goals_against, goal_difference, points
FROM (SELECT season, league_id, team_id, count(*) AS played,
             count_if(goals_for > goals_against) AS won,
             count_if(goals_for = goals_against) AS drawn,
             count_if(goals_for < goals_against) AS lost,
             sum(goals_for)::BIGINT AS goals_for, sum(goals_against)::BIGINT AS goals_against,
             (sum(goals_for) - sum(goals_against))::BIGINT AS goal_difference,
             count_if(goals_for > goals_against) * 3 + count_if(goals_for = goals_against)
               AS points
      FROM club_results GROUP BY season, league_id, team_id)
""", FIXTURES_VIEW, ("club_results", CLUB_RESULTS_SQL_BODY))

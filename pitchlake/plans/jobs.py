"""Runnable jobs, each taking a session and the folder of source tables.

Jobs that publish a table write it under a fresh run folder in the shared
checkpoint folder (``pitchlake.session.run_root``) and return the table as
read back, so the caller's action reads committed files instead of
re-running the plan. Report jobs return the lazy DataFrame. Inputs that
several passes read (clustering, lookups of the same statistic) are first
written once, which also cuts their lineage.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlake.functions.aggregates import sort_columns
from pitchlake.operators import (
    cleaning, clubs, clustering, forecast, interest, possession, press, quality, reports, similarity, stats, tactics,
    topics, upsert,
)
from pitchlake.plans.inputs import SourceFolder
from pitchlake.plans.lake import LAYERS, LakeRun
from pitchlake.schemas import SILVER_FIXTURES
from pitchlake.session import run_root
from pitchlake.sources.lake import read_table, table_path, write_table

log = logging.getLogger(__name__)


class Job:
    """A source folder, plus a run folder for the tables this job writes."""

    def __init__(self, spark: SparkSession, tables_dir: str, name: str):
        self.spark = spark
        self.src = SourceFolder(spark, tables_dir)
        self.name = name
        self._root: str | None = None

    @property
    def root(self) -> str:
        if self._root is None:
            self._root = run_root(self.spark, self.name)
        return self._root

    def publish(self, df: DataFrame, layer: str, table: str, order=None,
                partition_by: tuple[str, ...] = (), schema=None) -> DataFrame:
        """Write ``df`` as ``layer/table`` and return it read back (``schema`` types partitions)."""
        path = table_path(self.root, layer, table)
        write_table(df, path, partition_by)
        out = read_table(self.spark, path, schema).select(*df.columns)
        return out.orderBy(*sort_columns(order)) if order else out

    def stage(self, df: DataFrame, table: str) -> DataFrame:
        """Write an intermediate once and read it back for the passes that follow."""
        return self.publish(df, "work", table)

    # -- shared inputs --------------------------------------------------------
    def fixtures(self) -> DataFrame:
        return cleaning.clean_fixtures(self.src.table("league_matches"))

    def events(self) -> DataFrame:
        return cleaning.flatten_events(self.src.table("match_events"))

    def topic(self) -> DataFrame:
        return cleaning.topic_news(self.src.articles())

    def league_stats(self) -> DataFrame:
        return stats.league_season_stats(self.fixtures(), self.src.table("leagues"),
                                         self.src.table("countries"))

    def team_stats(self) -> DataFrame:
        return stats.team_home_stats(self.fixtures(), self.src.table("teams"))

    def player_stats(self) -> DataFrame:
        return stats.player_stats(self.events())

    def mentions(self) -> DataFrame:
        return press.press_mentions(self.topic(), self.src.table("press_aliases"))

    def word_counts(self) -> DataFrame:
        return press.word_frequencies(press.news_articles(self.topic()),
                                      self.src.table("stop_words"))


# -- silver -------------------------------------------------------------------

def clean_fixtures_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver fixtures, written partitioned by year and month."""
    j = Job(spark, tables_dir, "clean_fixtures")
    return j.publish(j.fixtures(), "silver", "fixtures", partition_by=("year", "month"),
                     schema=SILVER_FIXTURES)


def flatten_matches_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver matches: the match feed flattened, every delivery kept."""
    j = Job(spark, tables_dir, "flatten_matches")
    return j.publish(cleaning.flatten_matches(j.src.table("match_feed")), "silver", "matches")


def flatten_matches_null_outcome_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flattened match feed with a NULL outcome where a score is missing."""
    feed = SourceFolder(spark, tables_dir).table("match_feed")
    return cleaning.flatten_matches(feed, null_outcome_when_missing=True)


def flatten_events_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver events: flattened names, events without a type name dropped."""
    j = Job(spark, tables_dir, "flatten_events")
    return j.publish(j.events(), "silver", "events")


def clean_news_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Press articles with title and body, whitespace normalized."""
    return cleaning.clean_news(SourceFolder(spark, tables_dir).articles())


def topic_news_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver news: cleaned articles on one of the club or league keywords."""
    j = Job(spark, tables_dir, "topic_news")
    return j.publish(j.topic(), "silver", "news")


def silver_rejects_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows that silver cleaning drops, by source and reason."""
    src = SourceFolder(spark, tables_dir)
    return cleaning.silver_rejects(src.table("league_matches"), src.table("match_events"),
                                   src.articles())


def key_checks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completeness and uniqueness of the source key columns."""
    src = SourceFolder(spark, tables_dir)
    return quality.key_checks(
        (t, c, src.table(t).select(c)) for t, c in quality.KEY_CHECK_COLUMNS)


# -- gold statistics ------------------------------------------------------------

def league_season_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per season and league: matches, rounded mean goals, goal sum and names."""
    j = Job(spark, tables_dir, "league_season_stats")
    return j.publish(j.league_stats(), "gold", "league_season_stats",
                     order=stats.LEAGUE_SEASON_ORDER)


def team_home_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per club, over home matches only: counts, rounded means and totals."""
    j = Job(spark, tables_dir, "team_home_stats")
    return j.publish(j.team_stats(), "gold", "team_home_stats", order=stats.TEAM_HOME_ORDER)


def event_type_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event type and team: events and rounded mean duration."""
    j = Job(spark, tables_dir, "event_type_stats")
    return j.publish(stats.event_type_stats(j.events()), "gold", "event_type_stats",
                     order=stats.EVENT_TYPE_ORDER)


def player_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per player and team: actions and rounded mean duration."""
    j = Job(spark, tables_dir, "player_stats")
    return j.publish(j.player_stats(), "gold", "player_stats", order=stats.PLAYER_ORDER)


def player_event_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per player, team and event type: events and rounded mean duration."""
    j = Job(spark, tables_dir, "player_event_stats")
    return j.publish(stats.player_event_stats(j.events()), "gold", "player_event_stats",
                     order=stats.PLAYER_EVENT_ORDER)


def outcome_shares_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per season and league: shares of home wins, draws and away wins."""
    return stats.outcome_shares(Job(spark, tables_dir, "outcome_shares").fixtures())


def team_match_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per club over home and away matches: results, goals and rounded means."""
    j = Job(spark, tables_dir, "team_match_stats")
    return stats.team_match_stats(j.fixtures(), j.src.table("teams"))


def league_standings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """League tables: points, goal difference and position of each club per season."""
    return stats.league_standings(Job(spark, tables_dir, "league_standings").fixtures())


# -- press ----------------------------------------------------------------------

def press_mentions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per alias, topic articles mentioning it, ignoring case; one corpus pass."""
    return Job(spark, tables_dir, "press_mentions").mentions()


def press_mentions_whole_words_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per alias, topic articles mentioning it as a whole word."""
    j = Job(spark, tables_dir, "press_mentions_whole_words")
    return press.press_mentions_whole_words(j.topic(), j.src.table("press_aliases"))


def player_press_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Players linked to every alias in their name, with activity and mentions."""
    j = Job(spark, tables_dir, "player_press")
    return j.publish(press.player_press(j.player_stats(), j.mentions()), "gold", "player_press")


def player_press_folded_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Players linked to aliases ignoring case and accents."""
    j = Job(spark, tables_dir, "player_press_folded")
    return press.player_press_folded(j.player_stats(), j.mentions())


def news_articles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five-column gold news table."""
    j = Job(spark, tables_dir, "news_articles")
    return j.publish(press.news_articles(j.topic()), "gold", "news_articles")


def word_frequencies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Press word occurrences after cleaning, stop words and the length test."""
    j = Job(spark, tables_dir, "word_frequencies")
    return j.publish(j.word_counts(), "gold", "word_frequencies", order=press.WORD_ORDER)


def distinct_words_approx_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch estimate of the number of distinct press words."""
    j = Job(spark, tables_dir, "distinct_words_approx")
    return press.distinct_words_approx(press.news_articles(j.topic()),
                                       j.src.table("stop_words"))


def top_words_approx_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty most frequent press words with estimated counts."""
    j = Job(spark, tables_dir, "top_words_approx")
    return press.top_words_approx(press.news_articles(j.topic()), j.src.table("stop_words"))


def press_topics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The themes of the topic articles: typical words and share of each."""
    j = Job(spark, tables_dir, "press_topics")
    return topics.press_topics(j.stage(topics.article_words(j.topic()), "article_words"), j.src.table("stop_words"))


# -- reports --------------------------------------------------------------------

def goals_trend_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matches, goals and goals per match by season."""
    j = Job(spark, tables_dir, "goals_trend")
    return reports.goals_trend(j.league_stats()).orderBy("season")


def country_distribution_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matches, goals and share of all goals by country."""
    j = Job(spark, tables_dir, "country_distribution")
    return reports.country_distribution(j.stage(j.league_stats(), "league_season_stats"))


def team_ranking_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ten clubs by home goals scored."""
    return reports.team_ranking(Job(spark, tables_dir, "team_ranking").team_stats())


def player_ranking_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ten players by actions."""
    return reports.player_ranking(Job(spark, tables_dir, "player_ranking").player_stats())


def top_words_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty most frequent press words."""
    return reports.top_words(Job(spark, tables_dir, "top_words").word_counts())


# -- clustering -----------------------------------------------------------------

def _team_points(j: Job) -> DataFrame:
    staged = j.stage(j.team_stats(), "team_home_stats")
    return clustering.standardize(staged, clustering.TEAM_FEATURES)


def team_feature_scaling_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Team clustering features as z-scores (sample standard deviation)."""
    pts = _team_points(Job(spark, tables_dir, "team_feature_scaling"))
    return pts.select("team_id", "z_avg_scored", "z_avg_conceded", "z_home_matches")


def player_feature_scaling_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Player clustering features as z-scores, players without a duration left out."""
    j = Job(spark, tables_dir, "player_feature_scaling")
    staged = j.stage(clustering.clusterable_players(j.player_stats()), "player_stats")
    return clustering.standardize(staged, clustering.PLAYER_FEATURES).select(
        "player", "team", "z_actions", "z_avg_duration")


TEAM_COORDS = ["z_avg_scored", "z_avg_conceded", "z_home_matches"]


def assign_nearest_centre_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each team's nearest of three given centres in standardized space."""
    pts = _team_points(Job(spark, tables_dir, "assign_nearest_centre"))
    return clustering.assign_nearest(pts, TEAM_COORDS, clustering.GIVEN_TEAM_CENTRES).select(
        "team_id", "cluster", "distance")


def assigned_silhouette_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silhouette of the nearest-given-centre team labelling."""
    j = Job(spark, tables_dir, "assigned_silhouette")
    pts = j.stage(clustering.assign_nearest(_team_points(j), TEAM_COORDS,
                                            clustering.GIVEN_TEAM_CENTRES), "assigned")
    return clustering.silhouette(pts, TEAM_COORDS)


def team_kmeans_from_start_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lloyd k-means on team z-scores from the three given start centres."""
    j = Job(spark, tables_dir, "team_kmeans_from_start")
    pts = j.stage(_team_points(j), "team_points")
    res = clustering.lloyd(pts, TEAM_COORDS, clustering.GIVEN_TEAM_CENTRES, max_rounds=20)
    centre = F.array(*[F.array(*[F.lit(v) for v in c]) for c in res.centres])[F.col("cluster")]
    return res.labelled.select(
        "team_id", "cluster",
        centre[0].alias("c_avg_scored"), centre[1].alias("c_avg_conceded"),
        centre[2].alias("c_home_matches"))


def _team_fit(j: Job) -> clustering.Clustering:
    return clustering.team_clustering(j.stage(j.team_stats(), "team_home_stats"))


def _player_fit(j: Job) -> clustering.Clustering:
    return clustering.player_clustering(j.stage(j.player_stats(), "player_stats"))


def _report_silhouette(fit: clustering.Clustering, what: str) -> None:
    row = clustering.silhouette(fit.labelled, fit.coords).first()
    log.info("%s silhouette %s over %s clusters", what, row["silhouette"], row["clusters"])


def team_clusters_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clubs in three k-means performance clusters (0 scores most), written to gold.

    The model's silhouette is logged.
    """
    j = Job(spark, tables_dir, "team_clusters")
    fit = _team_fit(j)
    _report_silhouette(fit, "team clusters")
    return j.publish(fit.labelled.select(*clustering.TEAM_CLUSTER_COLUMNS), "gold",
                     "team_clusters")


def player_clusters_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Players in three k-means activity clusters (0 most active), written to gold.

    The model's silhouette is logged.
    """
    j = Job(spark, tables_dir, "player_clusters")
    fit = _player_fit(j)
    _report_silhouette(fit, "player clusters")
    return j.publish(fit.labelled.select(*clustering.PLAYER_CLUSTER_COLUMNS), "gold",
                     "player_clusters")


def team_cluster_centres_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Team cluster centres in standardized space, with member counts."""
    j = Job(spark, tables_dir, "team_cluster_centres")
    fit = _team_fit(j)
    return clustering.cluster_centres(fit, "teams").orderBy("cluster")


def player_cluster_centres_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Player cluster centres in standardized space, with member counts."""
    j = Job(spark, tables_dir, "player_cluster_centres")
    return clustering.cluster_centres(_player_fit(j), "players").orderBy("cluster")


def team_cluster_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size and mean raw scoring and conceding per team cluster."""
    j = Job(spark, tables_dir, "team_cluster_profile")
    labelled = j.stage(_team_fit(j).labelled.select(*clustering.TEAM_CLUSTER_COLUMNS),
                       "team_clusters")
    return clustering.cluster_profile(labelled, "teams", {
        "mean_avg_scored": "avg_scored", "mean_avg_conceded": "avg_conceded"}).orderBy("cluster")


def player_cluster_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size and mean raw actions and duration per player cluster."""
    j = Job(spark, tables_dir, "player_cluster_profile")
    labelled = j.stage(_player_fit(j).labelled.select(*clustering.PLAYER_CLUSTER_COLUMNS),
                       "player_clusters")
    return clustering.cluster_profile(labelled, "players", {
        "mean_actions": "actions", "mean_avg_duration": "avg_duration"}).orderBy("cluster")


def team_silhouette_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silhouette of the learned team clustering."""
    j = Job(spark, tables_dir, "team_silhouette")
    fit = _team_fit(j)
    return clustering.silhouette(j.stage(fit.labelled, "team_points"), fit.coords)


def player_silhouette_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silhouette of the learned player clustering."""
    j = Job(spark, tables_dir, "player_silhouette")
    fit = _player_fit(j)
    return clustering.silhouette(j.stage(fit.labelled, "player_points"), fit.coords)


def team_cluster_shares_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of clubs per team cluster, named top, middle and weak."""
    j = Job(spark, tables_dir, "team_cluster_shares")
    labelled = j.stage(_team_fit(j).labelled.select("team_id", "cluster"), "team_clusters")
    return reports.cluster_shares(labelled, clustering.TEAM_TIERS, "teams").orderBy("cluster")


def player_cluster_shares_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of players per player cluster, named high, middle and low."""
    j = Job(spark, tables_dir, "player_cluster_shares")
    labelled = j.stage(_player_fit(j).labelled.select("player", "team", "cluster"),
                       "player_clusters")
    return reports.cluster_shares(labelled, clustering.PLAYER_TIERS, "players").orderBy(
        "cluster")


# -- play within a match ---------------------------------------------------------------

def pass_network_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed passes between each two players of a team, per match."""
    return tactics.pass_network(SourceFolder(spark, tables_dir).table("match_events"))


def goal_events_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per goal; records with unreadable markup are set aside as a table."""
    j = Job(spark, tables_dir, "goal_events")
    fixtures = j.src.table("league_matches")
    j.publish(tactics.unreadable_goals(fixtures), "silver", "unreadable_goals")
    return tactics.goal_events(fixtures)


def pass_hubs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each team's passing runs through each of its players."""
    return tactics.pass_hubs(pass_network_job(spark, tables_dir))


def match_sheets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per match and side: score, shots, passing, pressing and possession."""
    src = SourceFolder(spark, tables_dir)
    return tactics.match_sheets(src.table("match_feed"), src.table("match_events"))


def zone_values_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chance that possession in each zone of the pitch leads to a shot."""
    return possession.zone_values(SourceFolder(spark, tables_dir).table("match_events"))


def shot_patterns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sequences of actions that often come before a shot, and how often they come without one."""
    j = Job(spark, tables_dir, "shot_patterns")
    return possession.shot_patterns(j.stage(possession.actions_before_shots(j.src.table("match_events")), "possessions"))


def similar_players_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every player, the five others with the most similar mix of actions."""
    j = Job(spark, tables_dir, "similar_players")
    mixes = similarity.action_mixes(stats.player_event_stats(j.events()))
    return similarity.similar_players(j.stage(mixes, "action_mixes"))


# -- across sources ----------------------------------------------------------------------

def club_dossier_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per club: matches, goals, events, shots and the articles that name it."""
    j = Job(spark, tables_dir, "club_dossier")
    return clubs.club_dossier(j.src.table("teams"), j.fixtures(), j.src.table("match_events"), j.topic())


def press_echo_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per match, the articles that name its clubs until their next matches."""
    j = Job(spark, tables_dir, "press_echo")
    return interest.press_echo(j.fixtures(), j.src.table("teams"), j.topic())


def press_bursts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods in which the press used a word far more often than usual."""
    j = Job(spark, tables_dir, "press_bursts")
    news = j.stage(press.news_articles(j.topic()).select("content", "publish_time"), "news")
    return interest.press_bursts(*interest.words_by_day(news, j.src.table("stop_words")))


def match_forecast_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chances of each outcome for the latest season's matches; their quality is logged."""
    j = Job(spark, tables_dir, "match_forecast")
    made = j.stage(forecast.match_forecast(j.fixtures()), "forecasts")
    row = forecast.forecast_quality(made).first()
    log.info("%s forecasts: loss %s, plain shares %s", row["matches"], row["loss"], row["plain_loss"])
    return made.drop("plain")


def dashboard_export_job(spark: SparkSession, tables_dir: str, destination: str | None = None) -> DataFrame:
    """Write the dashboard's tables to ``<destination>/<page>/<view>``; rows per view.

    An earlier export there is replaced view by view and nothing else is
    touched. Without a destination the tables go to the job's own folder.
    Statistics that several views read are computed once.
    """
    j = Job(spark, tables_dir, "dashboard_export")
    leagues, teams, players = (j.stage(df, name) for df, name in (
        (j.league_stats(), "league_season_stats"), (j.team_stats(), "team_home_stats"),
        (j.player_stats(), "player_stats")))
    views = {
        ("leagues", "goals_trend"): reports.goals_trend(leagues),
        ("leagues", "team_ranking"): reports.team_ranking(teams),
        ("leagues", "team_clusters"): clustering.team_clusters(teams),
        ("leagues", "country_distribution"): reports.country_distribution(leagues),
        ("tactics", "event_type_stats"): stats.event_type_stats(j.events()),
        ("tactics", "player_ranking"): reports.player_ranking(players),
        ("tactics", "player_clusters"): clustering.player_clusters(players),
        ("press", "top_words"): reports.top_words(j.word_counts()),
    }
    root = destination or j.root
    rows = [(page, view, write_table(df, table_path(root, page, view))) for (page, view), df in views.items()]
    return spark.createDataFrame(rows, "page string, view string, rows bigint")


# -- feed merge and partitioned fixtures ---------------------------------------------

def match_feed_upsert_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current matches table after merging every feed delivery."""
    j = Job(spark, tables_dir, "match_feed_upsert")
    merged = upsert.merge_deliveries(None, j.src.table("match_feed"))
    return j.publish(merged, "silver", "matches_current")


def write_fixtures_partitioned_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver fixtures laid out by year and month; rows per folder written."""
    j = Job(spark, tables_dir, "write_fixtures_partitioned")
    table = j.publish(j.fixtures(), "silver", "fixtures", partition_by=("year", "month"),
                      schema=SILVER_FIXTURES)
    return table.groupBy("year", "month").agg(F.count(F.lit(1)).alias("rows"))


# -- lake runs --------------------------------------------------------------------------

def _lake(spark: SparkSession, tables_dir: str, name: str) -> LakeRun:
    return LakeRun(spark, SourceFolder(spark, tables_dir).inputs(), run_root(spark, name))


def _build(spark: SparkSession, tables_dir: str, name: str, tables) -> DataFrame:
    """Build the given lake tables and what they read, each once; rows per given table."""
    lake = _lake(spark, tables_dir, name)
    lake.run(lake.select(tables))
    return spark.createDataFrame([(t[1], lake.counts[t]) for t in tables],
                                 "table string, rows bigint")


def bronze_ingest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the seven sources as bronze tables; rows written per table."""
    return _build(spark, tables_dir, "bronze_ingest", LAYERS["bronze"])


def silver_refresh_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land four sources, then build the silver tables from them; rows per silver table."""
    return _build(spark, tables_dir, "silver_refresh", LAYERS["silver"])


def gold_refresh_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the eight gold tables and the tables they read; rows per gold table."""
    return _build(spark, tables_dir, "gold_refresh", LAYERS["gold"])


def model_refresh_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster teams and players from gold and count words; rows per written table."""
    return _build(spark, tables_dir, "model_refresh",
                  LAYERS["clusters"] + (("gold", "word_frequencies"),))


def lake_full_run_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All 21 bronze, silver and gold tables in dependency order."""
    lake = _lake(spark, tables_dir, "lake_full_run")
    return lake.run(lake.all_steps())

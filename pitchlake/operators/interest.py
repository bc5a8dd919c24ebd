"""Press interest over time: what each match set off, and when a word was suddenly everywhere."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchlake.functions.matches import parse_match_date
from pitchlake.functions.text import word_tokens
from pitchlake.operators.press import MIN_WORD_LENGTH, TOPIC_VIEW, alias_pairs
from pitchlake.operators.sqltext import with_views
from pitchlake.operators.stats import FIXTURES_VIEW, team_names

#: Times the usual odds of a word that a burst is evidence for.
RAISED = 4
BURSTS = "array<struct<first_day: date, last_day: date, articles: bigint, score: double>>"


def press_echo(fixtures: DataFrame, teams: DataFrame, news: DataFrame) -> DataFrame:
    """Per match, the articles that name its clubs from that day until the club's next match.

    An article falls to the latest match of each club that it names, of several
    on one day to the one with the greatest id. Articles are counted per club
    name and day before they meet the matches, so a club's window holds days
    and matches, however many articles name it. Articles without a day or from
    before a club's first match are left out.
    """
    clubs = team_names(teams).select(F.col("team_api_id").alias("team_id"), F.trim("team").alias("alias")).where("alias != ''")
    dated = news.select("content", parse_match_date(F.col("publish_time")).alias("day")).where("day is not null")
    named = (alias_pairs(dated, clubs.select("alias").distinct()).groupBy("alias", "day")
             .agg(F.count(F.lit(1)).alias("articles")).join(clubs, "alias"))
    sides = fixtures.select("id", "date", F.explode(F.array_distinct(F.array("home_team_api_id", "away_team_api_id"))).alias("team_id"))
    # On one day matches come first, since NULL ids sort last.
    line = (sides.select("team_id", F.col("date").alias("day"), "id", F.lit(0).alias("articles"))
            .unionByName(named.select("team_id", "day", F.lit(None).cast("bigint").alias("id"), "articles")))
    latest = F.last("id", ignorenulls=True).over(
        Window.partitionBy("team_id").orderBy("day", F.asc_nulls_last("id")).rowsBetween(Window.unboundedPreceding, 0))
    echo = (line.withColumn("match", latest).where("articles > 0 and match is not null")
            .groupBy("match", "team_id").agg(F.sum("articles").alias("articles")))
    counted = fixtures.select("id", "date", "home_team_api_id", "away_team_api_id")
    for side in ("home", "away"):
        own = echo.select(F.col("match").alias("id"), F.col("team_id").alias(f"{side}_team_api_id"),
                          F.col("articles").alias(f"{side}_articles"))
        counted = counted.join(own, ["id", f"{side}_team_api_id"], "left")
    return counted.select("id", "date", *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("home_articles", "away_articles")))


def _better(a: tuple, b: tuple) -> tuple:
    """The path (score, days, periods) with the greater score; of equal ones, that with fewer days."""
    if abs(a[0] - b[0]) < 5e-10:
        return a if a[1] <= b[1] else b
    return a if a[0] > b[0] else b


def word_bursts(days: list[int], counts: list[int], share: float, before: list[int]) -> list[tuple]:
    """The periods (first, last, articles, score) with the greatest sum of scores for one word.

    ``days`` are the places of the days with the word among all days with
    articles, ``counts`` its articles there, and ``before[d]`` all articles before
    day ``d``. A period begins and ends on days with the word, so only those are
    gone through: after each, the best way that has just left or never entered a
    period, and the best that is still within one.
    """
    gain, cost, enter = math.log(RAISED), math.log1p((RAISED - 1) * share), math.log(len(before) - 1)
    out, within, last = (0.0, 0, None), (-math.inf, 0, None), None
    for d, m in zip(days, counts, strict=True):
        value = m * gain - (before[d + 1] - before[d]) * cost
        fresh = (out[0] - enter + value, out[1] + 1, (out[2], d, d, m, value - enter))
        if last is not None:
            earlier, first, _, held, score = within[2]
            value -= (before[d] - before[last + 1]) * cost
            stay = (within[0] + value, within[1] + d - last, (earlier, first, d, held + m, score + value))
            fresh = _better(fresh, stay)
        within, last = fresh, d
        out = _better(out, within)
    found, path = [], out[2]
    while path:
        path, *period = path
        found.append(tuple(period))
    return found[::-1]


def words_by_day(news: DataFrame, stop_words: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Articles per day (day, articles), and per word and day (word, day, articles); each article counts once per word."""
    dated = news.select("content", parse_match_date(F.col("publish_time")).alias("day")).where("content is not null and day is not null")
    words = (dated.select("day", F.explode(F.array_distinct(word_tokens(F.col("content")))).alias("word"))
             .where(F.length("word") >= MIN_WORD_LENGTH).groupBy("word", "day").agg(F.count(F.lit(1)).alias("articles")))
    return (dated.groupBy("day").agg(F.count(F.lit(1)).alias("articles")),
            words.join(stop_words.select("word"), "word", "left_anti"))


def press_bursts(days: DataFrame, words: DataFrame) -> DataFrame:
    """Periods in which a word was in far more articles than usual: word, first_day, last_day, articles, score.

    Both inputs come from ``words_by_day``. The days, one row for each date of
    the calendar, go to every task; a word's counts by day make one row. Words in
    too few articles for any period to score above 0 are left out first.
    """
    calendar = days.orderBy("day").collect()
    schema = "word string, first_day date, last_day date, articles bigint, score double"
    if not calendar:
        return days.sparkSession.createDataFrame([], schema)
    dates, before = [r["day"] for r in calendar], [0]
    for r in calendar:
        before.append(before[-1] + r["articles"])

    @F.pandas_udf(BURSTS)
    def bursts(found: pd.Series) -> pd.Series:
        def one(rows) -> list[dict]:
            at, n = [r["at"] for r in rows], [r["articles"] for r in rows]
            return [{"first_day": dates[first], "last_day": dates[last], "articles": held, "score": score}
                    for first, last, held, score in word_bursts(at, n, sum(n) / before[-1], before)]
        return found.map(one)

    places = days.sparkSession.createDataFrame([(day, i) for i, day in enumerate(dates)], "day date, at int")
    counted = (words.join(F.broadcast(places), "day").groupBy("word")
               .agg(F.sum("articles").alias("n"), F.array_sort(F.collect_list(F.struct("at", "articles"))).alias("found"))
               .where(F.col("n") * math.log(RAISED) > math.log(len(calendar))))
    return counted.select("word", F.inline(bursts("found")))


# Reference SQL (DuckDB) over the raw tables.
PRESS_ECHO_SQL = with_views("""
, clubs AS (
    SELECT team_api_id AS team_id, trim(first(team_long_name ORDER BY id)) AS team FROM teams GROUP BY team_api_id
), sides AS (
    SELECT id, date, home_team_api_id AS team_id FROM silver_fixtures
    UNION SELECT id, date, away_team_api_id FROM silver_fixtures
), named AS (
    SELECT c.team_id, try_cast(left(n.publish_time, 10) AS DATE) AS day
    FROM topic_news n JOIN clubs c ON c.team <> '' AND contains(lower(n.content), lower(c.team))
), echo AS (
    SELECT team_id, (SELECT max_by(s.id, (s.date, s.id)) FROM sides s
                     WHERE s.team_id = named.team_id AND s.date <= named.day) AS id
    FROM named
)
SELECT f.id, f.date,
       (SELECT count(*) FROM echo e WHERE e.id = f.id AND e.team_id = f.home_team_api_id) AS home_articles,
       (SELECT count(*) FROM echo e WHERE e.id = f.id AND e.team_id = f.away_team_api_id) AS away_articles
FROM silver_fixtures f
""", FIXTURES_VIEW, TOPIC_VIEW)

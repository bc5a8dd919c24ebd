"""Small hand-computed cases for cleaning, statistics and press operators."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from pitchlake.operators import cleaning, press, stats
from pitchlake.schemas import ARTICLES, MATCH_DATABASE

D = dt.date


@pytest.fixture(scope="module")
def fixtures(spark):
    rows = [
        (1, 1, 10, "2010/2011", 1, "2010-08-28 00:00:00", 101, 7, 8, 2, 0),
        (2, 1, 10, "2010/2011", 2, "2011-01-15 00:00:00", 102, 8, 7, 1, 1),
        (3, 1, 10, "2010/2011", 3, "2011-03-05 00:00:00", 103, 7, 9, 0, 3),
        (4, 1, 10, "2010/2011", 4, "2011-04-02 00:00:00", 104, 9, 7, None, 1),
        (5, 1, 10, "2010/2011", 5, None, 105, 9, 8, 1, 0),
        (6, 2, 99, "2011/2012", 1, "2011-09-01 00:00:00", 106, 6, 7, 4, 1),
        (7, 1, 10, "2010/2011", 6, "", 107, 8, 9, 2, 2),
    ]
    full = [r + (None, None, None, None) for r in rows]
    return spark.createDataFrame(full, MATCH_DATABASE)


def test_clean_fixtures_rows(fixtures):
    got = {r["id"]: r for r in cleaning.clean_fixtures(fixtures).collect()}
    assert sorted(got) == [1, 2, 3, 6]
    assert (got[1]["outcome"], got[1]["total_goals"], got[1]["year"], got[1]["month"]) == \
        ("home", 2, 2010, 8)
    assert got[1]["date"] == D(2010, 8, 28)
    assert (got[2]["outcome"], got[2]["total_goals"]) == ("draw", 2)
    assert (got[3]["outcome"], got[3]["total_goals"]) == ("away", 3)
    assert (got[6]["outcome"], got[6]["total_goals"]) == ("home", 5)


def test_league_and_team_stats(spark, fixtures):
    leagues = spark.createDataFrame([(10, 1, "Liga")], "id long, country_id long, name string")
    countries = spark.createDataFrame([(1, "Spain")], "id long, name string")
    teams = spark.createDataFrame([(1, 7, None, " Reds ", "RED"), (2, 8, None, "Blues", "BLU"),
                                   (3, 9, None, "Greens", "GRE")],
                                  "id long, team_api_id long, team_fifa_api_id long, "
                                  "team_long_name string, team_short_name string")
    fx = cleaning.clean_fixtures(fixtures)
    league = {r["league_id"]: r for r in stats.league_season_stats(fx, leagues, countries).collect()}
    assert tuple(league[10])[3:] == (3, 2.33, 1.0, 1.33, 7, "Liga", "Spain")
    assert tuple(league[99])[3:] == (1, 5.0, 4.0, 1.0, 5, None, None)
    team = {r["team_id"]: tuple(r)[1:] for r in stats.team_home_stats(fx, teams).collect()}
    assert team == {6: (1, 4.0, 1.0, 4, 1, None), 7: (2, 1.0, 1.5, 2, 3, " Reds "),
                    8: (1, 1.0, 1.0, 1, 1, "Blues")}


@pytest.fixture(scope="module")
def events(spark):
    raw = [
        ("e1", "Pass", "Reds", "Ana Alba", 1.0), ("e2", "Pass", "Reds", "Ana Alba", 1.5),
        ("e3", "Shot", "Reds", "Ana Alba", None), ("e4", "Pass", "Blues", "Kim de Jong", None),
        ("e5", "Pass", "Blues", "Pedri Alba", 2.0), ("e6", "Half Start", "Reds", None, 0.0),
        ("e7", None, "Reds", "Ana Alba", 9.0),
    ]
    rows = []
    for i, (eid, etype, team, player, dur) in enumerate(raw):
        rows.append((eid, i, 1, "00:00:01.000", 0, i, (1, etype) if etype else None, 1,
                     (1, team), (1, "Regular Play"), (1, team),
                     (2, player) if player else None, None, [1.0, 2.0], dur, None, 42))
    from pitchlake.schemas import MATCH_EVENTS
    return cleaning.flatten_events(spark.createDataFrame(rows, MATCH_EVENTS))


def test_event_and_player_stats(events):
    assert events.count() == 6
    et = {(r[0], r[1]): (r[2], r[3]) for r in stats.event_type_stats(events).collect()}
    assert et == {("Pass", "Reds"): (2, 1.25), ("Pass", "Blues"): (2, 2.0),
                  ("Shot", "Reds"): (1, None), ("Half Start", "Reds"): (1, 0.0)}
    ps = {r[0]: (r[2], r[3]) for r in stats.player_stats(events).collect()}
    assert ps == {"Ana Alba": (3, 1.25), "Kim de Jong": (1, None), "Pedri Alba": (1, 2.0)}
    pe = {(r[0], r[2]): (r[3], r[4]) for r in stats.player_event_stats(events).collect()}
    assert pe[("Ana Alba", "Pass")] == (2, 1.25) and pe[("Ana Alba", "Shot")] == (1, None)


@pytest.fixture(scope="module")
def news(spark):
    rows = [
        ("touchline", " Derby ", "Real\n  Madrid won; Alba said: well-played, Alba!", "A", "t"),
        ("touchline", "B", "Atlético won", "A", "t"),
        ("pitchside", None, "Barcelona", "A", "t"),
        ("pitchside", "Barcelona", "No club here", None, None),
        ("pitchside", "E", "Valencia sign Albania's de Jong from Atlético", None, "t"),
    ]
    return spark.createDataFrame(rows, ARTICLES)


def test_topic_news(news):
    kept = cleaning.topic_news(news).collect()
    assert [r["title"] for r in kept] == ["Derby", "E"]
    assert kept[0]["content"] == "Real Madrid won; Alba said: well-played, Alba!"


def test_press_mentions_and_links(spark, news, events):
    topic = cleaning.topic_news(news)
    aliases = spark.createDataFrame([("Alba",), ("De Jong",), ("Pedri",)], "alias string")
    mentions = press.press_mentions(topic, aliases)
    assert dict(mentions.collect()) == {"Alba": 2, "De Jong": 1, "Pedri": 0}
    players = stats.player_stats(events)
    links = sorted((r["player"], r["mentions"])
                   for r in press.player_press(players, mentions).collect())
    assert links == [("Ana Alba", 2), ("Pedri Alba", 0), ("Pedri Alba", 2)]
    folded = sorted((r["player"], r["mentions"])
                    for r in press.player_press_folded(players, mentions).collect())
    assert ("Kim de Jong", 1) in folded


def test_whole_word_mentions(spark):
    rows = [("s", "t", "Sevilla: Alb. and alb’s goal", None, None),
            ("s", "t", "albania and albion, sevilla", None, None),
            ("s", "t", "Sevilla: Di Sal scored", None, None)]
    news = cleaning.topic_news(spark.createDataFrame(rows, ARTICLES))
    aliases = spark.createDataFrame([("Alb",), ("Di Sal",), ("Sal",)], "alias string")
    got = dict(press.press_mentions_whole_words(news, aliases).collect())
    assert got == {"Alb": 1, "Di Sal": 1, "Sal": 1}


def test_word_frequencies(spark, news):
    topic = cleaning.topic_news(news)
    stops = spark.createDataFrame([(w,) for w in ("the", "said", "from", "will")], "word string")
    got = dict(press.word_frequencies(press.news_articles(topic), stops).collect())
    assert got == {"alba": 2, "real": 1, "madrid": 1, "wellplayed": 1, "valencia": 1,
                   "sign": 1, "albanias": 1, "jong": 1, "atltico": 1}


def test_event_rollups_equal_direct_aggregates(spark, odd):
    from pitchlake.plans.inputs import SourceFolder
    events = cleaning.flatten_events(SourceFolder(spark, odd).table("match_events"))
    groups = stats.event_groups(events)
    pairs = [(stats.event_type_stats(events), stats.event_type_stats_from_groups(groups)),
             (stats.player_stats(events), stats.player_stats_from_groups(groups)),
             (stats.player_event_stats(events), stats.player_event_stats_from_groups(groups))]
    for direct, rolled in pairs:
        assert rolled.columns == direct.columns
        assert sorted(map(tuple, rolled.collect()), key=str) == \
            sorted(map(tuple, direct.collect()), key=str)


def test_fixture_rollups_equal_direct_aggregates(spark, odd):
    from pitchlake.plans.inputs import SourceFolder
    src = SourceFolder(spark, odd)
    fx = cleaning.clean_fixtures(src.table("league_matches"))
    groups = stats.fixture_groups(fx)
    pairs = [
        (stats.league_season_stats(fx, src.table("leagues"), src.table("countries")),
         stats.league_season_stats_from_groups(groups, src.table("leagues"),
                                               src.table("countries"))),
        (stats.team_home_stats(fx, src.table("teams")),
         stats.team_home_stats_from_groups(groups, src.table("teams"))),
    ]
    for direct, rolled in pairs:
        assert rolled.columns == direct.columns
        assert [f.dataType for f in rolled.schema] == [f.dataType for f in direct.schema]
        assert sorted(map(tuple, rolled.collect()), key=str) == \
            sorted(map(tuple, direct.collect()), key=str)


@pytest.mark.parametrize("most", [8 << 20, 0])
def test_gram_join_handles_short_and_empty_needles(spark, monkeypatch, most):
    from pitchlake.operators.press import _contains_pairs
    monkeypatch.setattr(press, "BROADCAST", most)  # few needles, or too many to send to every task
    # made-up texts and needles, including repeated rows and needles of every length
    texts = ["abcde", "xyz", "", "ab", "abcde", None]
    needles = ["a", "cd", "bcd", "zz", "", "xyz", "abcdef"]
    hay = spark.createDataFrame([(t,) for t in texts], "t string")
    ndl = spark.createDataFrame([(n,) for n in needles], "n string")
    expected = Counter((t, n) for t in texts for n in needles if t is not None and n in t)
    assert Counter(tuple(r) for r in _contains_pairs(hay, "t", ndl, "n").collect()) == expected


def test_needles_with_a_common_word_meet_only_texts_that_hold_them(spark):
    from pitchlake.operators.press import _contains_pairs
    from tests.conftest import plan_text
    # made-up club names that share their longest word, one of them twice in a text
    needles = [f"sporting {i} fc" for i in range(300)]
    texts = ["sporting", "at sporting 7 fc, then sporting 7 fc again", "xsporting 12 fcs and sporting 299 fc", "sporting 7 f"]
    hay = spark.createDataFrame([(t,) for t in texts], "t string")
    ndl = spark.createDataFrame([(n,) for n in needles], "n string")
    pairs = _contains_pairs(hay, "t", ndl, "n")
    assert Counter(tuple(r) for r in pairs.collect()) == Counter((t, n) for t in texts for n in needles if n in t)
    assert "BroadcastHashJoin [_start" in plan_text(pairs, "simple")  # by whole beginnings, not by a shared word

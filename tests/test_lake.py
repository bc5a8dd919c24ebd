"""Lake runs: dependency order, replacement on rerun, resume after a stop."""

from __future__ import annotations

import glob
import os
import tempfile
from collections import Counter

import pytest

from pitchlake.plans.inputs import LakeInputs, SourceFolder
from pitchlake.plans.lake import (
    BRONZE, GOLD, LAYERS, MODEL, SILVER, LakeRun, LakeStopped, refresh_layer, run_lake,
)
from pitchlake.sources.lake import read_table


def _tables(spark, root, names):
    out = {}
    for layer, name in names:
        df = read_table(spark, f"{root}/{layer}/{name}")
        if name.endswith("clusters"):
            df = df.drop("cluster")
        out[(layer, name)] = Counter(tuple(str(v) for v in r) for r in df.collect())
    return out


ALL = ([("bronze", n) for n in BRONZE] + [("silver", n) for n in SILVER] +
       [("gold", n) for n in GOLD + MODEL])


@pytest.fixture(scope="module")
def uninterrupted(spark, odd):
    inputs = SourceFolder(spark, odd).inputs()
    root = tempfile.mkdtemp(prefix="pitchlake-lake-")
    first = {(r[0], r[1]): r[2] for r in run_lake(spark, inputs, root).collect()}
    assert sorted(first) == sorted(ALL)
    again = {(r[0], r[1]): r[2] for r in run_lake(spark, inputs, root).collect()}
    assert again == first
    return inputs, root, first


@pytest.mark.parametrize("stop_at", [("bronze", "events"), ("silver", "events"),
                                     ("gold", "news_articles"), ("gold", "player_press")])
def test_stop_and_resume(spark, uninterrupted, stop_at):
    inputs, clean_root, first = uninterrupted
    root = tempfile.mkdtemp(prefix="pitchlake-lake-")

    def stop(layer, name, rows):
        if (layer, name) == stop_at:
            raise LakeStopped("stop for the test")

    stopped = LakeRun(spark, inputs, root, on_written=stop)
    with pytest.raises(LakeStopped):
        stopped.run(stopped.all_steps())
    # a write cut short: files, even a commit file, but no progress marker
    unfinished = [st for wave in stopped.all_steps() for st in wave
                  if stopped.finished_rows(st) is None]
    if unfinished:
        spark.range(5).write.mode("overwrite").parquet(
            f"{root}/{unfinished[0].layer}/{unfinished[0].name}")
    resumed = LakeRun(spark, inputs, root, resume=True)
    counts = {(r[0], r[1]): r[2] for r in resumed.run(resumed.all_steps()).collect()}
    assert counts == first
    assert _tables(spark, root, ALL) == _tables(spark, clean_root, ALL)


def test_bronze_equals_its_sources(spark, uninterrupted):
    inputs, root, _ = uninterrupted
    for name in BRONZE:
        source, copy = inputs.open(name), read_table(spark, f"{root}/bronze/{name}")
        assert copy.columns == source.columns
        assert copy.exceptAll(source).isEmpty() and source.exceptAll(copy).isEmpty()


@pytest.mark.parametrize("layer,sources", [
    ("silver", {"fixtures", "matches", "events", "news"}),
    ("gold", {"fixtures", "teams", "leagues", "countries", "events", "news", "aliases",
              "stop_words"}),
    ("clusters", {"fixtures", "teams", "events"}),
])
def test_opens_only_the_sources_it_needs(spark, odd, layer, sources):
    opened = set()
    folder = SourceFolder(spark, odd).inputs()
    inputs = LakeInputs(lambda name: opened.add(name) or folder.open(name))
    lake = LakeRun(spark, inputs, tempfile.mkdtemp(prefix="pitchlake-lake-"))
    lake.run(lake.select(LAYERS[layer]))
    assert opened == sources


def _modified(root, keys):
    return {path: os.stat(path).st_mtime_ns for layer, name in keys
            for path in glob.glob(f"{root}/{layer}/{name}/**", recursive=True)}


def test_refresh_one_layer(spark, odd):
    inputs = SourceFolder(spark, odd).inputs()
    root = tempfile.mkdtemp(prefix="pitchlake-lake-")
    first = {(r[0], r[1]): r[2] for r in run_lake(spark, inputs, root).collect()}
    read_table(spark, f"{root}/bronze/news").write.mode("append").parquet(f"{root}/bronze/news")
    first["bronze", "news"] *= 2
    for layer, doubled in [("silver", ("silver", "news")), ("gold", ("gold", "news_articles")),
                           ("clusters", None)]:
        others = [key for name, keys in LAYERS.items() if name != layer for key in keys]
        before = _modified(root, others)
        if doubled:
            first[doubled] *= 2
        for _ in range(2):  # a second refresh changes nothing
            report = refresh_layer(spark, root, layer, inputs if layer == "gold" else None)
            got = report.collect()
            assert {(r[0], r[1]): r[2] for r in got} == first
            assert {(r[0], r[1]) for r in got if r["refreshed"]} == set(LAYERS[layer])
        assert _modified(root, others) == before
    with pytest.raises(ValueError, match="stop_words|aliases"):
        refresh_layer(spark, root, "gold")


def test_lake_from_raw_formats(spark):
    import json
    import sqlite3

    from pitchlake.plans.inputs import names_frame, raw_inputs

    # made-up raw sources in the shapes the readers receive
    raw = tempfile.mkdtemp(prefix="pitchlake-raw-")
    db = os.path.join(raw, "database.sqlite")
    with sqlite3.connect(db) as con:
        con.execute('CREATE TABLE "Match" (id INTEGER, country_id INTEGER, league_id INTEGER, '
                    'season TEXT, stage INTEGER, date TEXT, match_api_id INTEGER, '
                    'home_team_api_id INTEGER, away_team_api_id INTEGER, home_team_goal INTEGER, '
                    'away_team_goal INTEGER, B365H REAL, B365D REAL, B365A REAL, goal TEXT, '
                    'extra TEXT)')
        con.executemany('INSERT INTO "Match" VALUES (?,?,?,?,?,?,?,?,?,?,?,?,?,?,?,?)', [
            (1, 1, 10, "2010/2011", 1, "2010-08-28 00:00:00", 101, 7, 8, 2, 0, 1.5, 3.0, 5.0,
             None, "x"),
            (2, 1, 10, "2010/2011", 2, "", 102, 8, 7, 1, 1, None, None, None, "<goal/>", "y"),
            (3, 1, 10, "2010/2011", 3, "2011-03-05", 103, 7, 9, 0, 3, None, None, None, None, None),
        ])
        con.execute('CREATE TABLE "Team" (id INTEGER, team_api_id INTEGER, team_fifa_api_id '
                    'INTEGER, team_long_name TEXT, team_short_name TEXT)')
        con.executemany('INSERT INTO "Team" VALUES (?,?,?,?,?)',
                        [(1, 7, None, "Reds", "RED"), (2, 8, 80, "Blues", "BLU")])
        con.execute('CREATE TABLE "League" (id INTEGER, country_id INTEGER, name TEXT)')
        con.execute('INSERT INTO "League" VALUES (10, 1, "Liga")')
        con.execute('CREATE TABLE "Country" (id INTEGER, name TEXT)')
        con.execute('INSERT INTO "Country" VALUES (1, "Spain")')
    with open(os.path.join(raw, "matches.json"), "w") as out:
        json.dump([{"match_id": 5, "home_score": 1, "away_score": 0,
                    "home_team": {"home_team_name": "Reds"}, "last_updated": "2021"}], out)
    os.makedirs(os.path.join(raw, "events"))
    with open(os.path.join(raw, "events", "5.json"), "w") as out:
        json.dump([{"id": "a", "index": 1, "type": {"name": "Pass"}, "team": {"name": "Reds"},
                    "player": {"name": "Ana Alba"}, "duration": 1.5},
                   {"id": "b", "index": 2, "type": {"name": "Shot"}, "team": {"name": "Reds"}}],
                  out)
    with open(os.path.join(raw, "news.csv"), "w", newline="") as out:
        out.write('title,content,author,source,publish-time\n'
                  '"Derby","Real\nMadrid: Alba scored",,"touchline","2021-01-01 10:00:00"\n')
    inputs = raw_inputs(spark, db, os.path.join(raw, "matches.json"), os.path.join(raw, "events"),
                        os.path.join(raw, "news.csv"), names_frame(spark, ["Alba"], "alias"),
                        names_frame(spark, ["said"], "word"), num_partitions=2)
    counts = {(r[0], r[1]): r[2] for r in run_lake(spark, inputs, raw + "/lake").collect()}
    assert counts[("bronze", "fixtures")] == 3 and counts[("silver", "fixtures")] == 2
    assert counts[("silver", "events")] == 2 and counts[("gold", "player_stats")] == 1
    assert counts[("gold", "player_press")] == 1 and counts[("silver", "news")] == 1
    bronze = read_table(spark, raw + "/lake/bronze/fixtures")
    assert bronze.columns[-1] == "extra" and bronze.columns.count("b365h") == 1
    assert [r["b365h"] for r in bronze.orderBy("id").collect()] == [1.5, None, None]
    news = read_table(spark, raw + "/lake/bronze/news").first()
    assert news["publish_time"] == "2021-01-01 10:00:00"
    assert sorted(r["extra"] for r in bronze.collect() if r["extra"]) == ["x", "y"]

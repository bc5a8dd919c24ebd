"""A lake built delivery by delivery holds the tables of one full run."""

from __future__ import annotations

import tempfile
from collections import Counter

import pytest

from pitchlake.plans.deliveries import DeliveredLake
from pitchlake.plans.inputs import LakeInputs, SourceFolder, names_frame
from pitchlake.plans.lake import BRONZE, LAYERS, LakeStopped, run_lake
from pitchlake.sources.lake import read_table

ALL = [key for keys in LAYERS.values() for key in keys]


def content(df, name) -> Counter:
    columns = sorted(c for c in df.columns if not (name.endswith("clusters") and c == "cluster"))
    return Counter(tuple(str(r[c]) for c in columns) for r in df.collect())


@pytest.fixture(scope="module")
def whole(spark, odd):
    inputs = SourceFolder(spark, odd).inputs()
    root = tempfile.mkdtemp(prefix="pitchlake-whole-")
    counts = {(r[0], r[1]): r[2] for r in run_lake(spark, inputs, root).collect()}
    return inputs, {key: content(read_table(spark, f"{root}/{key[0]}/{key[1]}"), key[1]) for key in ALL}, counts


def tables(lake) -> dict:
    return {key: content(lake.table(*key), key[1]) for key in ALL}


def divide(inputs, weights, seed) -> list[dict]:
    parts = {name: inputs.open(name).randomSplit(weights, seed=seed) for name in BRONZE}
    return [{name: part[i] for name, part in parts.items()} for i in range(len(weights))]


def test_any_division_and_order_gives_the_tables_of_one_run(spark, whole):
    inputs, expected, counts = whole
    lake = DeliveredLake(spark, tempfile.mkdtemp(prefix="pitchlake-deliveries-"), inputs)
    events, rest = {"events": inputs.open("events")}, {n: inputs.open(n) for n in BRONZE if n not in ("events", "teams")}
    lake.add("events/only", events)
    lake.add("names last", rest)
    got = lake.add("names", {"teams": inputs.open("teams")})
    assert {(r[0], r[1]): r[2] for r in got.collect()} == counts
    assert tables(lake) == expected
    before = lake.record()
    lake.add("events/only", events)  # it is there already
    assert lake.record() == before


def test_a_stopped_delivery_is_finished(spark, whole):
    inputs, expected, counts = whole
    first, second = divide(inputs, [1.0, 1.0], seed=3)
    root, stop_at, written = tempfile.mkdtemp(prefix="pitchlake-deliveries-"), None, []

    def watch(layer, name, rows):
        written.append((layer, name))
        if (layer, name) == stop_at:
            raise LakeStopped("stop for the test")

    lake = DeliveredLake(spark, root, inputs, on_written=watch)
    lake.add("first", first)
    held = lake.record()
    for stop_at in [("bronze", "news"), ("silver", "fixtures"), ("_work", "event_groups"), ("gold", "player_press")]:
        with pytest.raises(LakeStopped):
            lake.add("second", second)
        assert lake.record() == held  # readers see nothing of it
    stop_at = None
    assert {(r[0], r[1]): r[2] for r in lake.add("second", second).collect()} == counts
    assert tables(lake) == expected


def test_an_alias_that_comes_later_is_counted_in_all_articles(spark, odd):
    folder = SourceFolder(spark, odd).inputs()
    names = [r[0] for r in folder.open("aliases").orderBy("alias").collect()]
    given = names[:4]
    inputs = LakeInputs(lambda n: names_frame(spark, given, "alias") if n == "aliases" else folder.open(n))
    lake = DeliveredLake(spark, tempfile.mkdtemp(prefix="pitchlake-deliveries-"), inputs)
    one, two = folder.open("news").randomSplit([1.0, 1.0], seed=1)
    lake.add("one", {"news": one})
    given = names
    lake.add("two", {"news": two})
    from pitchlake.operators import cleaning, press
    expected = press.press_mentions(cleaning.topic_news(folder.open("news")), folder.open("aliases"))
    assert content(lake.table("_work", "alias_counts"), "") == content(expected, "")


def test_unknown_sources_are_refused(spark, whole):
    with pytest.raises(ValueError, match="no such sources"):
        DeliveredLake(spark, tempfile.mkdtemp(prefix="pitchlake-deliveries-"), whole[0]).add("x", {"odds": None})

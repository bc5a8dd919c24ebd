"""Press topics recover themes planted in made-up articles."""

from __future__ import annotations

import random

import pytest

from pitchlake.operators import topics
from pitchlake.plans.inputs import names_frame

THEMES = {
    "transfer": "contract agent signing window clause salary medical bidding".split(),
    "injury": "hamstring surgery recovery doctor ankle scan muscle rehab".split(),
    "stadium": "seats roof architect tickets concrete planning council stands".split(),
}


def test_planted_themes_are_found(spark):
    r = random.Random(6)
    rows = []
    for i in range(300):
        own = THEMES[list(THEMES)[0 if i % 6 < 3 else 1 if i % 6 < 5 else 2]]
        rows.append((" ".join(r.choices(own, k=25) + ["football", "said", "club"] * 3),))
    news = spark.createDataFrame([*rows, (None,), ("",)], "content string").coalesce(1)
    found = topics.press_topics(topics.article_words(news).cache(), names_frame(spark, ["said"], "word"), topics=3, words=6).collect()
    by_topic = {}
    for x in found:
        by_topic.setdefault(x["topic"], []).append(x)
    themes = [next(name for name, words in THEMES.items() if by_topic[t][0]["word"] in words) for t in range(3)]
    assert themes == ["transfer", "injury", "stadium"]  # by their share of the articles
    for t, name in enumerate(themes):
        assert {x["word"] for x in by_topic[t]} <= set(THEMES[name])
    assert sum(by_topic[t][0]["share"] for t in range(3)) == pytest.approx(1)


def test_no_articles(spark):
    assert topics.press_topics(topics.article_words(spark.createDataFrame([], "content string")), names_frame(spark, ["a"], "word")).isEmpty()

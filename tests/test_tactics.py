"""Passes between players and goals from match markup."""

from __future__ import annotations

import numpy as np

from pitchlake.operators import tactics

FIXTURES = ("id long, match_api_id long, home_team_api_id long, away_team_api_id long, "
            "goal string")
EVENTS = ("id string, match_id long, period long, index long, team struct<name: string>, "
          "type struct<name: string>, player struct<name: string>")


def test_goal_markup(spark):
    # made-up markup: readable, odd but readable, and broken on purpose
    markup = {
        1: "<goal><value><elapsed>8</elapsed><team>7</team></value>"
           "<value><team> 9 </team><type>n</type><elapsed>\n90 </elapsed></value></goal>",
        2: "<goal><value><elapsed>half</elapsed></value><value><team>5</team></value></goal>",
        3: "<goal/>",
        4: "<goal><value><elapsed>8</elapsed>",
        5: "<goals><value><elapsed>8</elapsed></value></goals>",
        6: "",
        7: None,
        8: "<goal><other><value><elapsed>1</elapsed></value></other></goal>",
        9: "<goal><value><elapsed>99999999999</elapsed><team>7</team></value></goal>",
    }
    fixtures = spark.createDataFrame([(i, 100 + i, 7, 9, m) for i, m in markup.items()], FIXTURES)
    goals = sorted(tuple(r) for r in tactics.goal_events(fixtures).collect())
    assert goals == [
        (1, 101, 1, 8, 7, "home"), (1, 101, 2, 90, 9, "away"),
        (2, 102, 1, None, None, None), (2, 102, 2, None, 5, None),
        (9, 109, 1, None, 7, "home"),
    ]
    aside = {r["id"]: r["goal"] for r in tactics.unreadable_goals(fixtures).collect()}
    assert aside == {i: markup[i] for i in (4, 5, 6)}


def test_passes_follow_the_teams_own_events(spark):
    rows = [
        ("a", 1, 1, 1, "Reds", "Pass", "Ana"), ("b", 1, 1, 2, "Blues", "Pressure", "Bo"),
        ("c", 1, 1, 3, "Reds", "Ball Receipt*", "Cleo"),       # the other team may act between
        ("c", 1, 1, 3, "Reds", "Ball Receipt*", "Cleo"),       # a copy
        ("d", 1, 1, 4, "Reds", "Pass", "Cleo"), ("e", 1, 1, 5, "Reds", None, None),
        ("f", 1, 1, 6, "Reds", "Ball Receipt*", "Ana"),        # an own event came between
        ("g", 1, 1, 7, "Reds", "Pass", "Ana"),
        ("h", 1, 2, 8, "Reds", "Ball Receipt*", "Cleo"),       # another period
        ("i", 1, 2, 9, "Reds", "Pass", "Ana"), ("j", 1, 2, 10, "Reds", "Ball Receipt*", "Ana"),
        ("k", 1, 2, 11, None, "Pass", "Ana"),
    ]
    events = spark.createDataFrame(
        [(i, m, p, n, (t,), (k,), (who,)) for i, m, p, n, t, k, who in rows], EVENTS)
    assert [tuple(r) for r in tactics.pass_network(events).collect()] == [
        (1, "Reds", "Ana", "Cleo", 1)]
    assert tactics.pass_network(events.limit(0)).count() == 0


def test_pass_hubs_solve_the_equations(spark):
    rows = [(1, "Reds", "Ana", "Cleo", 2), (2, "Reds", "Ana", "Cleo", 1), (1, "Reds", "Cleo", "Ana", 1),
            (1, "Reds", "Cleo", "Dee", 3),                         # Dee passes to nobody
            (1, "Blues", "Ana", "Bo", 5)]
    network = spark.createDataFrame(rows, "match_id long, team string, passer string, receiver string, passes long")
    got = {(r["team"], r["player"]): r["score"] for r in tactics.pass_hubs(network).collect()}
    handed = np.array([[0, 1, 0], [1 / 4, 0, 3 / 4], [1 / 3] * 3])  # from Ana, Cleo, Dee
    reds = np.linalg.solve(np.eye(3) - 0.85 * handed.T, np.full(3, 0.05))
    np.testing.assert_allclose([got["Reds", p] for p in ("Ana", "Cleo", "Dee")], reds, rtol=1e-9)
    assert got["Blues", "Bo"] > got["Blues", "Ana"] and len(got) == 5
    assert tactics.pass_hubs(network.limit(0)).count() == 0

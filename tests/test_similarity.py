"""Similar players against comparing every player with every other."""

from __future__ import annotations

import numpy as np
import pytest

from pitchlake.operators import similarity

SCHEMA = "player string, team string, event_type string, events bigint"


def check(rows, found, k: int) -> float:
    """Share of found rows as similar as the true k-th other; every row must name another and be exact."""
    counts: dict = {}
    for player, team, kind, n in rows:
        counts.setdefault((player, team), {})[kind] = n
    names, kinds = list(counts), sorted({r[2] for r in rows})
    m = np.array([[counts[p].get(t, 0) for t in kinds] for p in names], float)
    cosine = m @ m.T / np.outer(np.linalg.norm(m, axis=1), np.linalg.norm(m, axis=1))
    np.fill_diagonal(cosine, -1)
    at, most = {p: i for i, p in enumerate(names)}, min(k, len(names) - 1)
    least = -np.sort(-cosine, axis=1)[:, most - 1] if most else []
    own: dict = {}
    for r in found:
        own.setdefault((r.player, r.team), []).append(r)
        assert r.similarity == pytest.approx(cosine[at[r.player, r.team], at[r.other_player, r.other_team]], abs=1e-12)
    assert set(own) == (set(names) if most else set())
    for r in own.values():
        r.sort(key=lambda x: x["rank"])
        assert [x["rank"] for x in r] == list(range(1, most + 1))
        assert len({(x.other_player, x.other_team) for x in r}) == most
        assert all(a.similarity >= b.similarity for a, b in zip(r, r[1:]))
    return sum(r.similarity >= least[at[r.player, r.team]] - 1e-9 for r in found) / max(1, len(found))


def made_up(players: int, kinds: int, seed: int) -> list[tuple]:
    """Players of a few styles; a third share one mix, some only at other amounts."""
    r = np.random.default_rng(seed)
    styles = r.dirichlet(np.full(kinds, 0.5), 8)
    rows = []
    for i in range(players):
        n = r.multinomial(r.integers(1, 600), r.dirichlet(40 * styles[i % 8] + 0.01)) if i % 3 else np.eye(kinds, dtype=int)[0] * (i + 1)
        rows += [(f"p{i // 2}", None if i % 11 == 0 and i % 2 else f"t{i % 2}", f"k{j}", int(x)) for j, x in enumerate(n) if x]
    return rows


@pytest.mark.parametrize("players", [1, 3, 7, 700])
def test_one_leaf_is_exact(spark, players):
    rows = made_up(players, 12, players)
    mixes = similarity.action_mixes(spark.createDataFrame(rows, SCHEMA)).cache()
    assert players == 1 or check(rows, similarity.similar_players(mixes).collect(), 5) == 1
    assert players > 1 or similarity.similar_players(mixes).isEmpty()


def test_many_leaves_find_nine_of_ten(spark):
    rows = made_up(5000, 30, 8)
    mixes = similarity.action_mixes(spark.createDataFrame(rows, SCHEMA)).cache()
    assert check(rows, similarity.similar_players(mixes, leaf=256).collect(), 5) >= 0.9


def test_no_players(spark):
    assert similarity.similar_players(similarity.action_mixes(spark.createDataFrame([], SCHEMA)).cache()).isEmpty()

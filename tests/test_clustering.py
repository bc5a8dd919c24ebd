"""Clustering: scaling, assignment, silhouette against brute force, k-means invariants."""

from __future__ import annotations

import itertools
import random

import pytest

from pitchlake.operators import clustering
from pitchlake.plans import jobs


def brute_silhouette(points, labels):
    """Silhouette with squared Euclidean distance over all pairs."""
    clusters = sorted(set(labels))
    if len(clusters) < 2:
        return None
    def d2(a, b):
        return sum((x - y) ** 2 for x, y in zip(a, b))
    total = 0.0
    for i, p in enumerate(points):
        own = [q for j, q in enumerate(points) if labels[j] == labels[i] and j != i]
        if not own:
            continue
        a = sum(d2(p, q) for q in own) / len(own)
        b = min(sum(d2(p, q) for j, q in enumerate(points) if labels[j] == c) /
                labels.count(c) for c in clusters if c != labels[i])
        top = max(a, b)
        total += 0.0 if top == 0 else (b - a) / top
    return total / len(points)


def test_standardize_small(spark):
    df = spark.createDataFrame([(1, 5), (2, 5), (3, 5)], "a int, b int")
    got = sorted((r["z_a"], r["z_b"]) for r in clustering.standardize(df, ["a", "b"]).collect())
    assert got == [(-1.0, 0.0), (0.0, 0.0), (1.0, 0.0)]
    one = spark.createDataFrame([(4, 2)], "a int, b int")
    assert clustering.standardize(one, ["a", "b"]).select("z_a", "z_b").first() == (0.0, 0.0)


def test_silhouette_small(spark):
    df = spark.createDataFrame([(0.0, 0), (1.0, 0), (10.0, 1)], "x double, cluster int")
    row = clustering.silhouette(df, ["x"]).first()
    assert row["clusters"] == 2
    assert row["silhouette"] == pytest.approx((99 / 100 + 80 / 81 + 0) / 3)
    single = spark.createDataFrame([(0.0, 0), (1.0, 0)], "x double, cluster int")
    assert clustering.silhouette(single, ["x"]).first()["silhouette"] is None


def test_silhouette_matches_brute_force(spark):
    rnd = random.Random(5)
    pts = [(rnd.gauss(c, 1), rnd.gauss(-c, 2)) for c in (0, 3, 6) for _ in range(15)]
    labels = [rnd.randrange(3) for _ in pts]
    df = spark.createDataFrame([(x, y, c) for (x, y), c in zip(pts, labels)],
                               "x double, y double, cluster int")
    got = clustering.silhouette(df, ["x", "y"]).first()["silhouette"]
    assert got == pytest.approx(brute_silhouette(pts, labels), abs=1e-9)


def test_assign_nearest_lowest_index_on_ties(spark):
    df = spark.createDataFrame([(0.5, 0.0), (3.0, 0.0)], "x double, y double")
    got = clustering.assign_nearest(df, ["x", "y"], [(0.0, 0.0), (1.0, 0.0), (3.0, 0.0)])
    assert [(r["cluster"], r["distance"]) for r in got.collect()] == [(0, 0.5), (2, 0.0)]


def _blobs(spark, partitions):
    rnd = random.Random(3)
    rows = []
    for cx, cy in ((0, 0), (10, 0), (0, 10)):
        for i in range(30):
            rows.append((f"p{cx}-{cy}-{i}", cx + rnd.uniform(-1, 1), cy + rnd.uniform(-1, 1)))
    return spark.createDataFrame(rows, "name string, a double, b double").repartition(partitions)


def test_blobs_recovered_and_partition_independent(spark):
    fits = []
    for parts in (1, 5):
        fit = clustering.fit_clusters(_blobs(spark, parts), ["name"], ["a", "b"], "a", k=3, seed=42)
        fits.append({r["name"]: r["cluster"] for r in fit.labelled.collect()})
    assert fits[0] == fits[1]
    groups = {}
    for name, c in fits[0].items():
        groups.setdefault(name.rsplit("-", 1)[0], set()).add(c)
    assert all(len(v) == 1 for v in groups.values())
    assert len({next(iter(v)) for v in groups.values()}) == 3
    # cluster 0 has the largest mean of the ranking feature
    assert next(iter(groups["p10-0"])) == 0


def _nearest_own_mean(rows, coords):
    """Every row is at least as close to its own cluster's mean as to any other's."""
    means = {}
    for c in {r["cluster"] for r in rows}:
        members = [r for r in rows if r["cluster"] == c]
        means[c] = [sum(r[x] for r in members) / len(members) for x in coords]
    for r in rows:
        d = {c: sum((r[x] - m[i]) ** 2 for i, x in enumerate(coords)) for c, m in means.items()}
        assert d[r["cluster"]] <= min(d.values()) + 1e-9
    return means


def test_team_clusters_invariants(spark, sf001):
    j = jobs.Job(spark, sf001, "test_team_clusters")
    fit = clustering.team_clustering(j.stage(j.team_stats(), "team_home_stats"))
    rows = fit.labelled.collect()
    assert len({r["team_id"] for r in rows}) == len(rows)
    assert {r["cluster"] for r in rows} == {0, 1, 2}
    _nearest_own_mean(rows, fit.coords)
    scored = {}
    for r in rows:
        scored.setdefault(r["cluster"], []).append(r["avg_scored"])
    means = [sum(v) / len(v) for _, v in sorted(scored.items())]
    assert means == sorted(means, reverse=True)
    sil = clustering.silhouette(fit.labelled, fit.coords).first()["silhouette"]
    labels = [r["cluster"] for r in rows]
    assert sil == pytest.approx(
        brute_silhouette([tuple(r[c] for c in fit.coords) for r in rows], labels), abs=1e-9)


def test_kmeans_from_start_is_lloyd(spark, sf001):
    got = jobs.team_kmeans_from_start_job(spark, sf001).collect()
    pts = {r["team_id"]: r for r in jobs.team_feature_scaling_job(spark, sf001).collect()}
    coords = ["z_avg_scored", "z_avg_conceded", "z_home_matches"]
    centres = [list(c) for c in clustering.GIVEN_TEAM_CENTRES]
    prev = None
    for _ in range(20):
        assign = {}
        for tid, r in pts.items():
            d = [sum((r[x] - c[i]) ** 2 for i, x in enumerate(coords)) for c in centres]
            assign[tid] = d.index(min(d))
        for k in range(3):
            members = [pts[t] for t, c in assign.items() if c == k]
            if members:
                centres[k] = [sum(m[x] for m in members) / len(members) for x in coords]
        if assign == prev:
            break
        prev = assign
    for r in got:
        assert r["cluster"] == assign[r["team_id"]]
        c = centres[r["cluster"]]
        assert (r["c_avg_scored"], r["c_avg_conceded"], r["c_home_matches"]) == pytest.approx(c)


def test_player_clusters_and_shares(spark, odd):
    clusters = jobs.player_clusters_job(spark, odd).collect()
    players = [r for r in jobs.player_stats_job(spark, odd).collect()
               if r["avg_duration"] is not None]
    assert len(clusters) == len(players)
    shares = jobs.player_cluster_shares_job(spark, odd).collect()
    assert sum(r["share"] for r in shares) == pytest.approx(1.0)
    assert [r["tier"] for r in shares] == ["high", "middle", "low"][:len(shares)]
    profile = jobs.player_cluster_profile_job(spark, odd).collect()
    means = [r["mean_actions"] for r in profile]
    assert means == sorted(means, reverse=True)
    assert list(itertools.accumulate(r["players"] for r in profile))[-1] == len(players)


def _brute_lloyd(points, centres, max_rounds):
    centres = [list(c) for c in centres]
    prev = None
    for _ in range(max_rounds):
        assign = []
        for p in points:
            d = [sum((a - b) ** 2 for a, b in zip(p, c)) for c in centres]
            assign.append(d.index(min(d)))
        for k in range(len(centres)):
            members = [p for p, c in zip(points, assign) if c == k]
            if members:
                centres[k] = [sum(m[i] for m in members) / len(members) for i in range(len(p))]
        if assign == prev:
            break
        prev = assign
    return assign, centres


@pytest.mark.parametrize("max_rounds", [1, 2, 3, 20])
def test_lloyd_round_limit(spark, max_rounds):
    rnd = random.Random(9)
    pts = [(rnd.uniform(0, 10), rnd.uniform(0, 10)) for _ in range(60)]
    start = [(0.0, 0.0), (1.0, 1.0), (9.0, 9.0)]
    df = spark.createDataFrame([(i, x, y) for i, (x, y) in enumerate(pts)],
                               "i int, x double, y double")
    res = clustering.lloyd(df, ["x", "y"], start, max_rounds=max_rounds)
    assign, centres = _brute_lloyd(pts, start, max_rounds)
    got = {r["i"]: r["cluster"] for r in res.labelled.collect()}
    assert [got[i] for i in range(len(pts))] == assign
    for c, e in zip(res.centres, centres):
        assert c == pytest.approx(e)


def test_rows_between_two_centres_do_not_keep_it_going(spark):
    third = 0.1 + 0.2  # sums of these depend on their order
    rows = [(i, x) for i, x in enumerate([-third] * 50 + [0.0] * 51 + [third] * 50 + [-0.1] * 7 + [0.1] * 7)]
    df = spark.createDataFrame(rows, "i int, x double").repartition(7)
    for start in ([(-third,), (third,)], [(third,), (-third,)], [(-third,), (0.0,), (third,)]):
        res = clustering.lloyd(df, ["x"], start, max_rounds=None, reseed_empty=True)
        assert res.rounds < 10
        labels = {r["i"]: r["cluster"] for r in res.labelled.collect()}
        for i, x in rows:
            assert abs(x - res.centres[labels[i]][0]) <= min(abs(x - c[0]) for c in res.centres) + 1e-9


@pytest.mark.parametrize("n", [0, 1, 2, 3])
def test_few_points(spark, n):
    rows = [(f"p{i}", float(i), 0.0) for i in range(n)]
    df = spark.createDataFrame(rows, "name string, a double, b double")
    fit = clustering.fit_clusters(df, ["name"], ["a", "b"], "a", k=3)
    got = fit.labelled.collect()
    assert len(got) == n
    if n:
        assert sorted(r["cluster"] for r in got) == list(range(n)) if n > 1 else [0]


def test_silhouette_job_matches_returned_labels(spark, sf001):
    labels = {r["team_id"]: r["cluster"] for r in jobs.team_clusters_job(spark, sf001).collect()}
    z = jobs.team_feature_scaling_job(spark, sf001).collect()
    coords = ["z_avg_scored", "z_avg_conceded", "z_home_matches"]
    pts = [tuple(r[c] for c in coords) for r in z]
    expected = brute_silhouette(pts, [labels[r["team_id"]] for r in z])
    got = jobs.team_silhouette_job(spark, sf001).first()
    assert got["clusters"] == len(set(labels.values()))
    assert got["silhouette"] == pytest.approx(expected, abs=1e-9)
    centres = {r["cluster"]: r for r in jobs.team_cluster_centres_job(spark, sf001).collect()}
    assert sum(r["teams"] for r in centres.values()) == len(labels)

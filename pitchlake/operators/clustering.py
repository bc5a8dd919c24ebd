"""Clustering of teams and players: z-scores, k-means, silhouette and profiles.

Only model parameters reach the Python driver: feature means and standard
deviations, k centres, and k per-cluster moments. Distances are built from
those as column expressions, so scoring every row is a projection inside
whole-stage code generation and the silhouette needs no pairwise join:
the mean squared distance from x to cluster C is
``|x|^2 + mean_C(|y|^2) - 2 x . mean_C(y)``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchlake.functions.aggregates import scaled_units
from pitchlake.operators.sqltext import with_views
from pitchlake.operators.stats import (
    EVENTS_VIEW, FIXTURES_VIEW, PLAYER_STATS_SQL_BODY, TEAM_HOME_STATS_SQL_BODY,
)

TEAM_FEATURES = ("avg_scored", "avg_conceded", "home_matches")
PLAYER_FEATURES = ("actions", "avg_duration")
TEAM_TIERS = ("top", "middle", "weak")
PLAYER_TIERS = ("high", "middle", "low")
# Rows in a partition of the layout for fitting, which depends on the rows alone.
FIT_ROWS = 200_000
# Share of a total distance that the order of adding it up may change.
ROUNDING = 1e-12
# Decimals of a feature that the moments keep; the features are counts and two-decimal means.
FEATURE_SCALE = 6


def standardize(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add ``z_<f> = (f - mean) / s`` for each feature, s the sample standard deviation.

    A feature with s = 0, or with a single row, scores 0 everywhere. The
    moments come from exact decimal sums, so they are the same for any order
    and partitioning of the rows.
    """
    return _standardize(df, features, "z_")[0]


def _standardize(df: DataFrame, features: Sequence[str], prefix: str) -> tuple[DataFrame, int]:
    """The standardized rows and their number."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    for f in features:
        units = scaled_units(f, FEATURE_SCALE)
        aggs += [F.count(units).alias(f"n_{f}"), F.sum(units).alias(f"sum_{f}"), F.sum(units * units).alias(f"squares_{f}")]
    moments = df.agg(*aggs).first()
    cols = {}
    for f in features:
        n, unit = moments[f"n_{f}"], 10 ** FEATURE_SCALE
        total, squares = (Fraction(moments[f"{k}_{f}"] or 0) for k in ("sum", "squares"))
        mean = float(total / (n * unit)) if n else 0.0
        sd = math.sqrt((squares - total * total / n) / ((n - 1) * unit * unit)) if n > 1 else 0.0
        if sd == 0.0:
            cols[f"{prefix}{f}"] = F.lit(0.0)
        else:
            cols[f"{prefix}{f}"] = (F.col(f).cast("double") - F.lit(mean)) / F.lit(sd)
    return df.withColumns(cols), moments["rows"]


def _sq_dist(coords: Sequence[str], centre: Sequence[float]) -> Column:
    terms = [(F.col(c) - F.lit(float(v))) * (F.col(c) - F.lit(float(v)))
             for c, v in zip(coords, centre)]
    out = terms[0]
    for t in terms[1:]:
        out = out + t
    return out


def nearest(coords: Sequence[str], centres: Sequence[Sequence[float]]) -> Column:
    """Struct (d2, cluster): squared distance to the nearest centre, lowest index on ties."""
    return F.array_min(F.array(*[
        F.struct(_sq_dist(coords, c).alias("d2"), F.lit(i).alias("cluster"))
        for i, c in enumerate(centres)]))


def assign_nearest(df: DataFrame, coords: Sequence[str],
                   centres: Sequence[Sequence[float]]) -> DataFrame:
    """Add ``cluster`` (nearest centre) and ``distance`` (Euclidean) columns."""
    best = nearest(coords, centres)
    return df.withColumns({
        "cluster": best["cluster"].cast("int"),
        "distance": F.sqrt(best["d2"]),
    })


@dataclass
class LloydResult:
    """Outcome of Lloyd rounds: labelled rows, final centres, rounds run."""
    labelled: DataFrame          # input rows plus ``cluster``
    centres: list[list[float]]   # final centre coordinates by cluster index
    rounds: int
    nearest_to: list[list[float]]  # the centres that the rows were assigned by
    used: list[int]              # clusters with rows


def _round_stats(df: DataFrame, coords, prev, cur):
    """One pass: per new cluster, size, coordinate means and total distance; rows whose cluster moved."""
    best = nearest(coords, cur)
    a_cur = best["cluster"]
    changed = (nearest(coords, prev)["cluster"] != a_cur) if prev is not None else F.lit(True)
    rows = (df.select(a_cur.alias("c"), best["d2"].alias("d2"), changed.alias("moved"), *coords)
            .groupBy("c").agg(F.count(F.lit(1)).alias("n"),
                              F.count_if("moved").alias("moved"), F.sum("d2").alias("distance"),
                              *[F.avg(x).alias(x) for x in coords])
            .collect())
    return {r["c"]: r for r in rows}


def lloyd(df: DataFrame, coords: Sequence[str], start: Sequence[Sequence[float]],
          max_rounds: int | None = 20, reseed_empty: bool = False) -> LloydResult:
    """Lloyd's k-means from ``start`` until the assignment stops changing.

    Each round assigns every row to its nearest centre (squared Euclidean,
    lowest index on ties) and moves each centre to its rows' mean; a centre
    with no rows stays, unless ``reseed_empty`` moves it onto the row
    farthest from its own centre. Stops after a round whose assignment equals
    the previous one, or after ``max_rounds`` unless that is None. One aggregation job per round.

    Each round lowers the rows' total distance to their centres. Once it no
    longer falls, rows only move between centres they are equally far from, and
    it stops too. As there are finitely many assignments, it always ends.
    """
    centres = [list(map(float, c)) for c in start]
    prev = None
    rounds = 0
    means = None
    least = math.inf
    while max_rounds is None or rounds < max_rounds:
        stats = _round_stats(df, coords, prev, centres)
        rounds += 1
        moved = sum(r["moved"] for r in stats.values())
        means = [[float(stats[i][x]) for x in coords] if i in stats else list(centres[i])
                 for i in range(len(centres))]
        distance = sum(r["distance"] for r in stats.values())
        if prev is not None and (moved == 0 or distance >= least * (1 - ROUNDING)):
            labelled_by = centres
            break
        least = distance
        if reseed_empty and len(stats) < len(centres):
            means = _reseed(df, coords, means, stats)
        prev, centres = centres, means
    else:
        # the round limit ended the loop: the last round assigned by the
        # previous centres and moved them to ``centres``
        labelled_by, means = (prev if prev is not None else centres), centres
    labelled = df.withColumn("cluster", nearest(coords, labelled_by)["cluster"].cast("int"))
    return LloydResult(labelled, means, rounds, labelled_by, sorted(stats))


def _reseed(df, coords, centres, stats):
    """Move each empty centre onto the row farthest from its nearest centre."""
    for i in range(len(centres)):
        if i in stats:
            continue
        far = (df.select(*coords, nearest(coords, centres)["d2"].alias("_d2"))
               .orderBy(F.desc("_d2"), *coords).first())
        if far is not None and far["_d2"] > 0:
            centres[i] = [float(far[x]) for x in coords]
    return centres


def silhouette(df: DataFrame, coords: Sequence[str], cluster: str = "cluster") -> DataFrame:
    """One row: mean silhouette (squared Euclidean) and the number of non-empty clusters.

    For x in cluster A: a = mean squared distance to A's other members,
    b = the smallest mean squared distance to another non-empty cluster,
    s = (b - a) / max(a, b); s = 0 when x is alone in A or max(a, b) = 0.
    NULL with fewer than two clusters.
    """
    sq = None
    for c in coords:
        t = F.col(c) * F.col(c)
        sq = t if sq is None else sq + t
    stats = (df.groupBy(cluster)
             .agg(F.count(F.lit(1)).alias("n"), F.avg(sq).alias("q"),
                  *[F.avg(c).alias(f"m_{c}") for c in coords])
             .collect())
    spark = df.sparkSession
    if len(stats) < 2:
        return spark.createDataFrame([(None, len(stats))], "silhouette double, clusters int")
    x2 = sq
    dist = {}
    for r in stats:
        dot = None
        for c in coords:
            t = F.col(c) * F.lit(float(r[f"m_{c}"]))
            dot = t if dot is None else dot + t
        dist[r[cluster]] = (x2 + F.lit(float(r["q"])) - F.lit(2.0) * dot, int(r["n"]))
    own = F.col(cluster)
    a = None
    b = None
    n_own = None
    for cid, (d, n) in dist.items():
        scaled = d * F.lit(n / (n - 1)) if n > 1 else F.lit(0.0)
        a = F.when(own == cid, scaled) if a is None else a.when(own == cid, scaled)
        n_own = F.when(own == cid, F.lit(n)) if n_own is None else n_own.when(own == cid, F.lit(n))
        other = F.when(own != cid, d)
        b = other if b is None else F.least(b, other)
    top = F.greatest(a, b)
    s = F.when((n_own == 1) | (top == 0), F.lit(0.0)).otherwise((b - a) / top)
    return df.select(s.alias("s")).agg(F.avg("s").alias("silhouette")).select(
        "silhouette", F.lit(len(stats)).cast("int").alias("clusters"))


@dataclass
class Clustering:
    """A fitted clustering: labelled rows with z-coordinates, coordinate names, centres."""
    labelled: DataFrame          # input rows, z-coordinates and ``cluster``
    coords: list[str]
    centres: list[list[float]]   # in standardized space, by cluster number


def fit_clusters(df: DataFrame, keys: Sequence[str], features: Sequence[str], rank_by: str,
                 k: int = 3, seed: int = 42) -> Clustering:
    """k-means on standardized ``features``, clusters numbered by descending mean ``rank_by``.

    MLlib's k-means (k-means|| start, ``seed``) runs on a layout fixed by
    hashing ``keys`` into as many partitions as the number of rows asks for
    and sorting within them, so the fit does not depend on the input's
    partitioning. Lloyd rounds then continue
    from MLlib's centres until no row changes cluster, so every row ends
    nearest its own cluster's mean; an emptied cluster is re-seeded. With at
    most k distinct points each point is a cluster of its own.
    """
    coords = [f"z_{f}" for f in features]
    scaled, rows = _standardize(df, features, "z_")
    partitions = -(-max(1, rows) // FIT_ROWS)
    points = scaled.select(*keys, *coords).repartition(partitions, *keys).sortWithinPartitions(*keys).persist()
    try:
        few = points.select(*coords).distinct().limit(k + 1).collect()
        if not few:
            return Clustering(scaled.withColumn("cluster", F.lit(None).cast("int")), coords, [])
        if len(few) <= k:
            # at most k distinct points: each is its own cluster, the exact optimum
            start = [[float(r[c]) for c in coords] for r in sorted(few, key=tuple)]
        else:
            vec = VectorAssembler(inputCols=coords, outputCol="_features").transform(points)
            model = KMeans(featuresCol="_features", predictionCol="_p", k=k, seed=seed, maxIter=1000, tol=0.0).fit(vec)
            start = [list(map(float, c)) for c in model.clusterCenters()]
            while len(start) < k:
                start.append(list(start[-1]))
        result = lloyd(points, coords, start, max_rounds=None, reseed_empty=len(few) > k)
        # Standardizing keeps the order of means.
        measure = features.index(rank_by)
        order = sorted(result.used, key=lambda c: (-result.centres[c][measure], c))
        number = F.create_map(*[F.lit(x) for new, old in enumerate(order) for x in (old, new)])
        # From the rows as they came: labelling them needs neither the layout nor its cache.
        own = nearest(coords, result.nearest_to)["cluster"]
        return Clustering(scaled.withColumn("cluster", number[own].cast("int")), coords,
                          [result.centres[old] for old in order])
    finally:
        points.unpersist()


def cluster_centres(clustering: Clustering, count_name: str = "teams") -> DataFrame:
    """Per non-empty cluster: members and mean standardized coordinates."""
    return clustering.labelled.groupBy("cluster").agg(
        F.count(F.lit(1)).alias(count_name),
        *[F.avg(c).alias("c_" + c[2:]) for c in clustering.coords])


def cluster_profile(clusters: DataFrame, count_name: str,
                    measures: dict[str, str]) -> DataFrame:
    """Per cluster: size and unrounded means of raw measures, ordered by cluster."""
    return clusters.groupBy("cluster").agg(
        F.count(F.lit(1)).alias(count_name),
        *[F.avg(src).alias(name) for name, src in measures.items()])


TEAM_CLUSTER_COLUMNS = ["team_id", "cluster", "avg_scored", "avg_conceded", "home_matches", "team"]
PLAYER_CLUSTER_COLUMNS = ["player", "team", "cluster", "actions", "avg_duration"]


def team_clustering(team_stats: DataFrame, k: int = 3, seed: int = 42) -> Clustering:
    """Clubs clustered on standardized scoring, conceding and home matches."""
    return fit_clusters(team_stats, ["team_id"], TEAM_FEATURES, "avg_scored", k, seed)


def clusterable_players(player_stats: DataFrame) -> DataFrame:
    """Players with a mean duration; the others cannot be placed."""
    return player_stats.filter(F.col("avg_duration").isNotNull())


def player_clustering(player_stats: DataFrame, k: int = 3, seed: int = 42) -> Clustering:
    """Players with a mean duration clustered on standardized actions and duration."""
    return fit_clusters(clusterable_players(player_stats), ["player", "team"], PLAYER_FEATURES,
                        "actions", k, seed)


def team_clusters(team_stats: DataFrame, k: int = 3, seed: int = 42) -> DataFrame:
    """The gold team_clusters rows: club, cluster and its raw features."""
    return team_clustering(team_stats, k, seed).labelled.select(*TEAM_CLUSTER_COLUMNS)


def player_clusters(player_stats: DataFrame, k: int = 3, seed: int = 42) -> DataFrame:
    """The gold player_clusters rows: player, team, cluster and raw features."""
    return player_clustering(player_stats, k, seed).labelled.select(*PLAYER_CLUSTER_COLUMNS)


# Centres used to check the nearest-centre assignment, in the order
# (z_avg_scored, z_avg_conceded, z_home_matches).
GIVEN_TEAM_CENTRES = ((1.0, -1.0, 1.0), (0.0, 0.0, 0.0), (-1.0, 1.0, -1.0))

TEAM_FEATURE_SCALING_SQL_BODY = """
SELECT team_id,
  coalesce((avg_scored - avg(avg_scored) OVER ()) / nullif(stddev_samp(avg_scored) OVER (), 0), 0) AS z_avg_scored,
  coalesce((avg_conceded - avg(avg_conceded) OVER ()) / nullif(stddev_samp(avg_conceded) OVER (), 0), 0) AS z_avg_conceded,
  coalesce((home_matches - avg(home_matches) OVER ()) / nullif(stddev_samp(home_matches) OVER (), 0), 0) AS z_home_matches
FROM team_home_stats
"""

PLAYER_FEATURE_SCALING_SQL_BODY = """
SELECT player, team,
  coalesce((actions - avg(actions) OVER ()) / nullif(stddev_samp(actions) OVER (), 0), 0) AS z_actions,
  coalesce((avg_duration - avg(avg_duration) OVER ()) / nullif(stddev_samp(avg_duration) OVER (), 0), 0) AS z_avg_duration
FROM player_stats WHERE avg_duration IS NOT NULL
"""

ASSIGN_NEAREST_CENTRE_SQL_BODY = """
SELECT team_id,
  CASE WHEN d0 <= d1 AND d0 <= d2 THEN 0 WHEN d1 <= d2 THEN 1 ELSE 2 END AS cluster,
  sqrt(least(d0, d1, d2)) AS distance
FROM (SELECT team_id,
        (z_avg_scored - 1)^2 + (z_avg_conceded + 1)^2 + (z_home_matches - 1)^2 AS d0,
        z_avg_scored^2 + z_avg_conceded^2 + z_home_matches^2 AS d1,
        (z_avg_scored + 1)^2 + (z_avg_conceded - 1)^2 + (z_home_matches + 1)^2 AS d2
      FROM team_feature_scaling)
"""

_SILHOUETTE_POINTS_SQL = """
SELECT a.team_id, a.cluster, z.z_avg_scored AS x, z.z_avg_conceded AS y, z.z_home_matches AS w
FROM assign_nearest_centre a JOIN team_feature_scaling z USING (team_id)
"""

_SILHOUETTE_MEANS_SQL = """
SELECT p.team_id, p.cluster AS own, q.cluster AS other,
       avg((p.x - q.x)^2 + (p.y - q.y)^2 + (p.w - q.w)^2) AS md
FROM p JOIN p q ON p.team_id <> q.team_id
GROUP BY 1, 2, 3
"""

_SILHOUETTE_AB_SQL = """
SELECT p.team_id,
       max(CASE WHEN own = other THEN md END) AS a,
       min(CASE WHEN own <> other THEN md END) AS b
FROM p LEFT JOIN d USING (team_id) GROUP BY p.team_id
"""

ASSIGNED_SILHOUETTE_SQL_BODY = """
SELECT CASE WHEN (SELECT count(DISTINCT cluster) FROM p) < 2 THEN NULL
            ELSE avg(CASE WHEN a IS NULL OR greatest(a, b) = 0 THEN 0
                          ELSE (b - a) / greatest(a, b) END) END AS silhouette,
       (SELECT count(DISTINCT cluster) FROM p)::INT AS clusters
FROM s
"""

_TEAM_VIEWS = (FIXTURES_VIEW, ("team_home_stats", TEAM_HOME_STATS_SQL_BODY))
TEAM_FEATURE_SCALING_SQL = with_views(TEAM_FEATURE_SCALING_SQL_BODY, *_TEAM_VIEWS)
PLAYER_FEATURE_SCALING_SQL = with_views(PLAYER_FEATURE_SCALING_SQL_BODY, EVENTS_VIEW,
                                        ("player_stats", PLAYER_STATS_SQL_BODY))
_ASSIGN_VIEWS = _TEAM_VIEWS + (("team_feature_scaling", TEAM_FEATURE_SCALING_SQL_BODY),)
ASSIGN_NEAREST_CENTRE_SQL = with_views(ASSIGN_NEAREST_CENTRE_SQL_BODY, *_ASSIGN_VIEWS)
ASSIGNED_SILHOUETTE_SQL = with_views(
    ASSIGNED_SILHOUETTE_SQL_BODY, *_ASSIGN_VIEWS,
    ("assign_nearest_centre", ASSIGN_NEAREST_CENTRE_SQL_BODY), ("p", _SILHOUETTE_POINTS_SQL),
    ("d", _SILHOUETTE_MEANS_SQL), ("s", _SILHOUETTE_AB_SQL))


def _lloyd_sql(rounds: int = 20) -> str:
    """DuckDB text of Lloyd rounds from the given centres, unrolled.

    Once an assignment repeats, every later round repeats it too, so the
    state after ``rounds`` rounds equals the state where the rounds stop.
    """
    dims = ("z_avg_scored", "z_avg_conceded", "z_home_matches")
    k = len(GIVEN_TEAM_CENTRES)
    start = ", ".join(f"{v} AS c{i}_{d}" for i, c in enumerate(GIVEN_TEAM_CENTRES)
                      for d, v in zip(dims, c))
    views = [("r0", f"SELECT {start}")]
    for r in range(1, rounds + 1):
        dist = [" + ".join(f"(p.{d} - c.c{i}_{d})^2" for d in dims) for i in range(k)]
        assign = (f"CASE WHEN {dist[0]} <= {dist[1]} AND {dist[0]} <= {dist[2]} THEN 0 "
                  f"WHEN {dist[1]} <= {dist[2]} THEN 1 ELSE 2 END")
        views.append((f"a{r}", f"SELECT p.team_id, {', '.join('p.' + d for d in dims)}, "
                               f"{assign} AS cluster FROM team_feature_scaling p, r{r - 1} c"))
        means = ", ".join(
            f"coalesce((SELECT avg({d}) FROM a{r} WHERE cluster = {i}), "
            f"(SELECT c{i}_{d} FROM r{r - 1})) AS c{i}_{d}"
            for i in range(k) for d in dims)
        views.append((f"r{r}", f"SELECT {means}"))
    body = (f"SELECT a.team_id, a.cluster, "
            + ", ".join(f"CASE a.cluster " + " ".join(
                f"WHEN {i} THEN c.c{i}_{d}" for i in range(k)) + f" END AS c_{d[2:]}"
                for d in dims)
            + f" FROM a{rounds} a, r{rounds} c")
    return with_views(body, *_ASSIGN_VIEWS, *views)


TEAM_KMEANS_FROM_START_SQL = _lloyd_sql()

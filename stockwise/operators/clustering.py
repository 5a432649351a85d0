"""Demand segmentation: K-Means, quality indices, profiles and projection.

K-Means runs k-means++ seeding and Lloyd iterations for all restarts at
once, one distributed pass per step, and keeps the restart with the lowest
within-cluster sum of squares.  Tasks compute distances block by block as
matrix products; only centroids and per-cluster sums reach the driver.  PCA uses MLlib.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.feature import PCA, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockwise.functions import first_match, rint_round

# Functions of this module travel to executors with their code, so a cluster
# needs no installed copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _sqdist(cols: list[str], center) -> F.Column:
    expr = None
    for c, v in zip(cols, center):
        d = (F.col(c) - F.lit(float(v))) * (F.col(c) - F.lit(float(v)))
        expr = d if expr is None else expr + d
    return expr


def assign_nearest(df: DataFrame, cols: list[str], centers: np.ndarray) -> DataFrame:
    """Label of the nearest centre (ties to the lower index) and its distance."""
    opts = F.array(
        *[
            F.struct(_sqdist(cols, c).alias("d2"), F.lit(i).alias("cluster"))
            for i, c in enumerate(centers)
        ]
    )
    best = F.array_min(opts)
    return df.withColumns(
        {"cluster": best["cluster"].cast("int"), "distance": F.sqrt(best["d2"])}
    )


def _uniform(seed: int, restart: int, step: int) -> F.Column:
    """A per-row uniform number in (0, 1) from a hash of the item key."""
    h = F.xxhash64(F.col("item_id"), F.lit(seed), F.lit(restart), F.lit(step))
    return (F.pmod(h, F.lit(1 << 52)).cast("double") + F.lit(0.5)) / F.lit(float(1 << 52))


def _vec(cols: list[str]) -> F.Column:
    return F.array(*[F.col(c).cast("double") for c in cols])


def _dist2(x: F.Column, c: F.Column) -> F.Column:
    """Squared Euclidean distance of two equal-length arrays."""
    return F.aggregate(F.zip_with(x, c, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda s, v: s + v)


def _nearest(x: F.Column, centers: F.Column) -> F.Column:
    """Struct (d2, c) of the nearest centre in an array of centres (ties to the lower index)."""
    return F.array_min(
        F.transform(centers, lambda c, i: F.struct(_dist2(x, c).alias("d2"), i.alias("c")))
    )


def _lit_centres(centers: list[np.ndarray]) -> F.Column:
    """Per-restart centre lists as one constant nested array.

    Passed as one JSON text literal that the optimizer folds once, which
    keeps the plan small however many restarts, clusters and features.
    """
    text = json.dumps([[[float(v) for v in row] for row in c] for c in centers])
    return F.from_json(F.lit(text), "array<array<array<double>>>")


def _sqdist_matrix(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Squared distances of all rows of ``x`` to all rows of ``y``.

    One matrix product gives |x|^2 + |y|^2 - 2xy.  Pairs so close that
    rounding would show are then computed from their differences, so equal
    points are exactly 0 apart.
    """
    xx, yy = np.einsum("ij,ij->i", x, x), np.einsum("ij,ij->i", y, y)
    ones = np.ones((len(x), 1)), np.ones((len(y), 1))
    out = np.hstack([x, xx[:, None], ones[0]]) @ np.hstack([-2.0 * y, ones[1], yy[:, None]]).T
    i, j = np.divmod(np.flatnonzero(out < 1e-6 * (xx.max(initial=0.0) + yy.max(initial=0.0))), max(1, len(y)))
    if len(i):
        diff = x[i] - y[j]
        out[i, j] = np.einsum("ij,ij->i", diff, diff)
    return out


def _blocks(batches: Iterable[pa.RecordBatch], rows: int = 1024) -> Iterator[np.ndarray]:
    """The columns of Arrow batches as arrays small enough to stay in the processor's cache."""
    for batch in batches:
        values = np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])
        for start in range(0, len(values), rows):
            yield values[start : start + rows]


def _few_tasks(df: DataFrame) -> DataFrame:
    """At most one partition per core, so that little comes back from each of many short passes."""
    return df.coalesce(max(1, df.sparkSession.sparkContext.defaultParallelism))


def _farthest_drawn(chosen: np.ndarray, d: int):
    """Per task and restart, the row with the largest sampling key; ``chosen`` has the centres of each restart."""
    restarts, step = chosen.shape[:2]

    def draw(batches):
        best, rows = np.full(restarts, -np.inf), np.zeros((restarts, d))
        for block in _blocks(batches):
            x, key = block[:, :d], block[:, d:]
            if step:
                d2 = _sqdist_matrix(x, chosen.reshape(-1, d)).reshape(len(x), restarts, step).min(axis=2)
                key = np.divide(np.log(key), d2, out=np.full(d2.shape, -np.inf), where=d2 > 0)
            top = key.argmax(axis=0)
            high = key[top, np.arange(restarts)]
            better = high > best
            best[better], rows[better] = high[better], x[top[better]]
        found = np.flatnonzero(best > -np.inf)
        yield pa.RecordBatch.from_arrays(
            [pa.array(found, pa.int32()), pa.array(best[found]), pa.array(rows[found].tolist(), pa.list_(pa.float64()))],
            names=["r", "key", "x"],
        )

    return draw


def _seed_plus_plus(df: DataFrame, cols: list[str], k: int, restarts: int, seed: int) -> list[np.ndarray]:
    """k-means++ seeding for all restarts at once: one pass per centre.

    The first centre is drawn uniformly and each next one with probability
    proportional to the squared distance to the nearest chosen centre,
    using the exponential-key form of weighted sampling (the row with the
    largest ``log(u) / d2`` wins), so each task returns one row per restart.
    """
    chosen = np.empty((restarts, 0, len(cols)))
    for step in range(k):
        draws = df.select(
            *(F.col(c).cast("double") for c in cols), *(_uniform(seed, r, step).alias(f"_u{r}") for r in range(restarts))
        )
        picks = draws.mapInArrow(_farthest_drawn(chosen, len(cols)), "r int, key double, x array<double>").collect()
        best = {row.r: row.x for row in sorted(picks, key=lambda row: (row.key, row.x))}
        # A restart without a pick has a centre on every point: repeat its last one.
        added = [best[r] if r in best else chosen[r, -1] for r in range(restarts)]
        chosen = np.concatenate([chosen, np.array(added, dtype=float)[:, None]], axis=1)
    return list(chosen)


def _farthest(points: DataFrame, cols: list[str], centers: np.ndarray, n: int) -> list[list[float]]:
    """Up to ``n`` different points farthest from their nearest centre, none of which is a centre itself."""
    x = _vec(cols).alias("x")
    far = points.select(x).select("x", _nearest(F.col("x"), _lit_centres([centers])[0])["d2"].alias("d2")).filter("d2 > 0")
    return [list(row.x) for row in far.distinct().orderBy(F.desc("d2"), "x").limit(n).collect()]


def _cluster_sums(centers: list[np.ndarray]):
    """Per task: the number and sum of the rows nearest to each centre, and each run's sum of squared distances."""
    every = np.vstack(centers)
    d = every.shape[1]
    starts = np.cumsum([0, *map(len, centers)])

    def add_up(batches):
        total, inertia = np.zeros((len(every), d + 1)), np.zeros(len(centers))
        for x in _blocks(batches):
            d2 = _sqdist_matrix(every, x)
            member = np.empty(d2.shape, dtype=bool)
            for run, (a, b) in enumerate(zip(starts[:-1], starts[1:])):
                low = d2[a:b].min(axis=0)
                inertia[run] += low.sum()
                np.equal(d2[a:b], low, out=member[a:b])
                if np.count_nonzero(member[a:b]) != len(x):  # equally near centres: the first one counts
                    member[a:b] = np.arange(b - a)[:, None] == d2[a:b].argmin(axis=0)
            total += member.astype(float) @ np.hstack([np.ones((len(x), 1)), x])
        yield pa.RecordBatch.from_arrays(
            [pa.array([total.tobytes()], pa.binary()), pa.array([inertia.tobytes()], pa.binary())], names=["sums", "inertia"]
        )

    return add_up


def _lloyd_all(df: DataFrame, cols: list[str], centers: list[np.ndarray], max_iter: int):
    """Lloyd iterations for many runs together: one pass over the points per iteration.

    Each task adds up its points per run and cluster and returns only these
    sums.  A run that has converged is frozen and leaves the passes, so late
    iterations only carry the runs still moving.  A centre that lost all its
    points moves to a point far from every centre, so no cluster stays empty
    unless points are too few.
    """
    d = len(cols)
    centers = [c.copy() for c in centers]
    inertia: list[float | None] = [None] * len(centers)
    active = list(range(len(centers)))
    base = _few_tasks(df.select(*(F.col(c).cast("double") for c in cols))).persist()
    for _ in range(max_iter + 1):
        if not active:
            break
        parts = base.mapInArrow(_cluster_sums([centers[i] for i in active]), "sums binary, inertia binary").collect()
        sums = np.sum([np.frombuffer(row.sums).reshape(-1, d + 1) for row in parts], axis=0)
        within = np.sum([np.frombuffer(row.inertia) for row in parts], axis=0)
        still, start = [], 0
        for i, w in zip(active, within):
            n, total = np.split(sums[start : start + len(centers[i])], [1], axis=1)
            start += len(centers[i])
            moved = np.where(n > 0, total / np.maximum(n, 1), centers[i])
            empty = np.flatnonzero(n[:, 0] == 0)
            if len(empty):
                for c, point in zip(empty, _farthest(base, cols, centers[i], len(empty))):
                    moved[c] = point
            inertia[i] = float(w)
            # Sums may be combined in a different order between iterations, so
            # "unchanged" allows for the last bits of floating-point noise.
            if float(np.max(np.abs(moved - centers[i]))) > 1e-10:
                still.append(i)
            centers[i] = moved
        active = still
    base.unpersist()
    if active:
        raise RuntimeError(f"{len(active)} K-Means runs had not settled after {max_iter} rounds; raise max_iter")
    return centers, inertia


def fit_kmeans_many(
    df: DataFrame, cols: list[str], ks: list[int], restarts: int = 10, seed: int = 42,
    max_iter: int = 3000,
) -> dict[int, np.ndarray]:
    """Best-of-``restarts`` K-Means centroids for several k at once.

    k-means++ seeding draws centres one at a time from hash-based random
    numbers that depend only on the restart and the step, so the seeds for
    a smaller k are a prefix of those for the largest k: one seeding pass
    serves every k.  All (k, restart) runs then advance together, one
    distributed pass per Lloyd iteration, and MLlib's estimator
    (one start per job sequence, no restarts) is not needed.  Results do
    not depend on partitioning or row order, and the same k and seed give
    the same centroids whether fitted alone or in a sweep.  Each winner is
    a Lloyd fixed point; clusters are numbered by ascending centroid
    coordinate on the first column.
    """
    if not ks:
        return {}
    data = _few_tasks(df.select("item_id", *cols)).persist()
    seeds = _seed_plus_plus(data, cols, max(ks), restarts, seed)
    runs = [(k, r) for k in ks for r in range(restarts)]
    centers, inertia = _lloyd_all(data, cols, [seeds[r][:k] for k, r in runs], max_iter)
    data.unpersist()
    out = {}
    for k in ks:
        idx = [i for i, (kk, _) in enumerate(runs) if kk == k]
        best = min(idx, key=lambda i: inertia[i] if inertia[i] is not None else np.inf)
        winner = centers[best]
        out[k] = winner[np.lexsort(winner.T[::-1])]
    return out


def fit_kmeans(
    df: DataFrame, cols: list[str], k: int, restarts: int = 10, seed: int = 42,
    max_iter: int = 3000,
) -> np.ndarray:
    """Centroids of the best of ``restarts`` k-means++ / Lloyd runs for one k."""
    return fit_kmeans_many(df, cols, [k], restarts, seed, max_iter)[k]


def inertia_and_indices(labeled: DataFrame, cols: list[str], centers: np.ndarray) -> dict:
    """Inertia W, Calinski-Harabasz and Davies-Bouldin of a labelled partition."""
    k = len(centers)
    row = labeled.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("distance") * F.col("distance")).alias("w"),
        *[F.avg(c).alias(f"g_{i}") for i, c in enumerate(cols)],
    ).first()
    n = row["n"]
    g = np.array([row[f"g_{i}"] for i in range(len(cols))])
    per = {
        r["cluster"]: (r["size"], r["s"])
        for r in labeled.groupBy("cluster").agg(
            F.count(F.lit(1)).alias("size"), F.avg("distance").alias("s")
        ).collect()
    }
    sizes = np.array([per.get(i, (0, 0.0))[0] for i in range(k)], dtype=float)
    spread = np.array([per.get(i, (0, 0.0))[1] or 0.0 for i in range(k)], dtype=float)
    w = float(row["w"])
    b = float(np.sum(sizes * np.sum((centers - g) ** 2, axis=1)))
    ch = (b / (k - 1)) / (w / (n - k)) if k > 1 and n > k and w > 0 else None
    db_terms = []
    for i in range(k):
        best = 0.0
        for j in range(k):
            if i != j:
                sep = float(np.sqrt(np.sum((centers[i] - centers[j]) ** 2)))
                if sep > 0:
                    best = max(best, (spread[i] + spread[j]) / sep)
        db_terms.append(best)
    db = float(np.mean(db_terms)) if k > 1 else None
    return {"inertia": w, "calinski_harabasz": ch, "davies_bouldin": db, "n": n, "k": k}


_SIL_SCHEMA = "item_id string, labels string, other int, dist_sum double, members long"


def _tile_distances(cols: list[str], labels: list[str]):
    def fn(pdf: pd.DataFrame) -> pd.DataFrame:
        left = pdf[pdf["side"] == 0]
        right = pdf[pdf["side"] == 1]
        if left.empty or right.empty:
            return pd.DataFrame(columns=["item_id", "labels", "other", "dist_sum", "members"])
        found = [(name, other) for name in labels for other in np.unique(right[name])]
        member = np.column_stack([right[name] == other for name, other in found]).astype(float)
        lx, rx = left[cols].to_numpy(dtype=float), right[cols].to_numpy(dtype=float)
        sums = np.zeros((len(lx), len(found)))
        # Small blocks stay in the processor's cache.
        for s in range(0, len(lx), 128):
            for t in range(0, len(rx), 1024):
                d = _sqdist_matrix(lx[s : s + 128], rx[t : t + 1024])
                sums[s : s + 128] += np.sqrt(d, out=d) @ member[t : t + 1024]
        return pd.DataFrame(
            {
                "item_id": np.repeat(left["item_id"].to_numpy(), len(found)),
                "labels": np.tile([name for name, _ in found], len(lx)),
                "other": np.tile([other for _, other in found], len(lx)).astype("int32"),
                "dist_sum": sums.reshape(-1),
                "members": np.tile(member.sum(axis=0), len(lx)).astype("int64"),
            }
        )

    return fn


def silhouette(labeled: DataFrame, cols: list[str], sample: DataFrame | None = None,
               tile_rows: int = 100_000) -> DataFrame:
    """Mean Euclidean silhouette: ``s`` of every item, or of those in ``sample`` (an estimate)."""
    return silhouettes(labeled, cols, ["cluster"], sample, tile_rows).select("item_id", "s")


def silhouettes(labeled: DataFrame, cols: list[str], labels: list[str], sample: DataFrame | None = None,
                tile_rows: int = 100_000) -> DataFrame:
    """Euclidean silhouettes of the same points under several labellings, one column each.

    Distances are computed exactly, tile by tile, and once for all
    labellings: points are hashed into blocks, block pair (i, j) receives the
    "left" points of block i and the "right" points of block j, and each tile
    emits per left point and per right cluster only the sum of distances and
    the member count.  No pair is materialised as a row and no tile holds more
    than about ``tile_rows`` points per side.  Left blocks are smaller where
    that gives every core some.  With ``sample`` the left side is a subset of
    the items; otherwise every item is scored.
    """
    base = labeled.select("item_id", *labels, *cols)
    left = base if sample is None else base.join(sample.select("item_id"), "item_id", "left_semi")
    n_right = base.count()
    n_left = n_right if sample is None else left.count()
    b_right = max(1, int(np.ceil(n_right / tile_rows)))
    cores = labeled.sparkSession.sparkContext.defaultParallelism
    b_left = max(1, int(np.ceil(n_left / tile_rows)), min(3 * cores, n_left // 500))

    def blk(nb):
        return F.pmod(F.xxhash64("item_id"), F.lit(nb)).cast("int")

    lcopies = left.select(
        "*", F.lit(0).alias("side"), blk(b_left).alias("bi"),
        F.explode(F.sequence(F.lit(0), F.lit(b_right - 1))).alias("bj"),
    )
    rcopies = base.select(
        "*", F.lit(1).alias("side"), blk(b_right).alias("bj"),
        F.explode(F.sequence(F.lit(0), F.lit(b_left - 1))).alias("bi"),
    ).withColumn("item_id", F.lit(None).cast("string"))
    tiles = lcopies.unionByName(rcopies)
    sums = tiles.groupBy("bi", "bj").applyInPandas(_tile_distances(cols, labels), _SIL_SCHEMA)
    per = sums.groupBy("item_id", "labels", "other").agg(
        F.sum("dist_sum").alias("dist_sum"), F.sum("members").alias("members")
    )
    own = left.select(
        "item_id", F.inline(F.array(*(F.struct(F.lit(c).alias("labels"), F.col(c).alias("own")) for c in labels)))
    )
    j = per.join(own, ["item_id", "labels"])
    scored = j.groupBy("item_id", "labels").agg(
        F.max(
            F.when(
                (F.col("other") == F.col("own")) & (F.col("members") > 1),
                F.col("dist_sum") / (F.col("members") - 1),
            )
        ).alias("a"),
        F.max(F.when((F.col("other") == F.col("own")), F.col("members"))).alias("own_size"),
        F.min(F.when(F.col("other") != F.col("own"), F.col("dist_sum") / F.col("members"))).alias("b"),
    )
    s = (
        F.when((F.col("own_size") <= 1) | F.col("b").isNull(), F.lit(0.0))
        .when((F.col("a") == 0) & (F.col("b") == 0), F.lit(0.0))
        .otherwise((F.col("b") - F.col("a")) / F.greatest(F.col("a"), F.col("b")))
    )
    return scored.select("item_id", "labels", s.alias("s"))


def relative_profile(labeled: DataFrame, cols: list[str]) -> DataFrame:
    """Cluster mean per variable and its distance from the overall mean in deviations."""
    from stockwise.operators.profiling import to_long

    long = to_long(labeled, cols, ["cluster"])
    overall = long.groupBy("variable").agg(
        F.avg("value").alias("g_mean"), F.stddev_samp("value").alias("g_std")
    )
    per = long.groupBy("cluster", "variable").agg(
        rint_round(F.avg("value"), 2).alias("cluster_mean")
    )
    z = rint_round(
        F.when(F.col("g_std") != 0, (F.col("cluster_mean") - F.col("g_mean")) / F.col("g_std")), 2
    )
    out = per.join(F.broadcast(overall), "variable").withColumn("z", z)
    level = first_match(
        [
            (F.col("z") >= 1, "very_high"),
            (F.col("z") >= 0.5, "high"),
            (F.col("z") <= -1, "very_low"),
            (F.col("z") <= -0.5, "low"),
        ],
        "medium",
    )
    return out.select(F.col("cluster").cast("int"), "variable", "cluster_mean", "z", level.alias("level"))


def top_variables(profile: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` variables with the largest absolute z per cluster (NULL z last, then by name)."""
    w = Window.partitionBy("cluster").orderBy(
        F.desc_nulls_last(F.abs("z")), F.asc("variable")
    )
    return (
        profile.withColumn("position", F.row_number().over(w))
        .filter(F.col("position") <= n)
        .select("cluster", "position", "variable", "z")
    )


def pca_projection(scaled: DataFrame, cols: list[str], k: int = 3) -> DataFrame:
    """Scores on the first k principal components of the centred features.

    MLlib computes the covariance matrix distributed and decomposes the
    small d x d matrix; each component is signed so its largest-magnitude
    loading is positive, and scores are linear expressions of the
    centred columns.
    """
    means = scaled.agg(*[F.avg(c).alias(c) for c in cols]).first()
    centred = scaled.select(
        "item_id", *[(F.col(c) - F.lit(means[c])).alias(c) for c in cols]
    )
    vec = VectorAssembler(inputCols=cols, outputCol="features").transform(centred)
    model = PCA(k=k, inputCol="features", outputCol="pcs").fit(vec)
    pc = model.pc.toArray()
    explained = [float(v) for v in model.explainedVariance.toArray()]
    exprs = []
    for j in range(k):
        load = pc[:, j]
        sign = 1.0 if load[np.argmax(np.abs(load))] >= 0 else -1.0
        e = None
        for c, v in zip(cols, load):
            term = F.col(c) * F.lit(float(sign * v))
            e = term if e is None else e + term
        exprs.append(e.alias(f"pc{j + 1}"))
    return centred.select(
        "item_id", *exprs,
        *[F.lit(explained[j]).alias(f"explained_{j + 1}") for j in range(k)],
        F.lit(float(sum(explained))).alias(f"cumulative_{k}"),
    )

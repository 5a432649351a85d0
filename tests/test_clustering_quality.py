"""The K-Means sweep: valid partitions, and no worse than another implementation's best start."""

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from stockwise.operators import clustering as cl
from stockwise.operators.features import CLUSTER_FEATURES
from stockwise.plans import segmentation
from stockwise.plans.run import plan_run


def test_sweep_labels_are_nearest_centroids_of_a_good_fit(spark, sf_dir):
    scaled = plan_run(spark, sf_dir).scaled
    points = scaled.toPandas().set_index("item_id")[CLUSTER_FEATURES].astype(float)
    labels = segmentation.kmeans_sweep_labels(spark, sf_dir).toPandas()
    inertia = {}
    for k, part in labels.groupby("k"):
        part = part.set_index("item_id").loc[points.index]
        assert len(part) == len(points) and sorted(part.cluster.unique()) == list(range(k))
        centers = points.groupby(part.cluster).mean().to_numpy()
        distances = np.linalg.norm(points.to_numpy()[:, None] - centers, axis=2)
        np.testing.assert_allclose(distances.min(axis=1), part.distance, atol=1e-6)
        np.testing.assert_allclose(distances[np.arange(len(part)), part.cluster], part.distance, atol=1e-6)
        inertia[k] = (part.distance**2).sum()
    assert list(inertia) == list(range(2, 10)) and all(inertia[k] > inertia[k + 1] for k in range(2, 9))
    vectors = VectorAssembler(inputCols=CLUSTER_FEATURES, outputCol="features").transform(scaled).persist()
    best = min(KMeans(k=4, seed=seed, maxIter=100).fit(vectors).summary.trainingCost for seed in range(5))
    assert inertia[4] <= 1.02 * best


def test_distances_of_far_points_are_exact_where_points_nearly_meet():
    x = np.array([[1e6, 2e6], [1e6, 2e6 + 1e-3], [0.0, 0.0]])
    expected = ((x[:, None, :] - x[None, :, :]) ** 2).sum(axis=2)
    np.testing.assert_allclose(cl._sqdist_matrix(x, x), expected, rtol=1e-9)


def test_lloyd_passes_return_one_row_per_task(spark):
    points = spark.range(0, 4000, 1, 4).select(F.rand(1).alias("x"), F.rand(2).alias("y"))
    centers = [np.array([[0.2, 0.2], [0.8, 0.8]]), np.array([[0.1, 0.5], [0.5, 0.5], [0.9, 0.5]])]
    parts = points.mapInArrow(cl._cluster_sums(centers), "sums binary, inertia binary").collect()
    assert len(parts) == 4
    sums = sum(np.frombuffer(part.sums).reshape(5, 3) for part in parts)
    assert sums[:2, 0].sum() == sums[2:, 0].sum() == 4000
    x = np.array(points.collect())
    for run, (center, found) in enumerate(zip(centers, (sums[:2], sums[2:]))):
        d2 = ((x[:, None, :] - center) ** 2).sum(axis=2)
        near = d2.argmin(axis=1)
        np.testing.assert_allclose(found[:, 1:], [x[near == c].sum(axis=0) for c in range(len(center))])
        np.testing.assert_allclose(sum(np.frombuffer(part.inertia)[run] for part in parts), d2.min(axis=1).sum())


def test_silhouettes_of_several_labellings_match_each_alone(spark):
    points = spark.range(1200).select(
        F.col("id").cast("string").alias("item_id"), F.rand(1).alias("x"), F.rand(2).alias("y"),
    ).withColumns({"two": (F.col("x") > 0.5).cast("int"), "three": F.floor(F.col("y") * 3).cast("int")}).persist()
    found = cl.silhouettes(points, ["x", "y"], ["two", "three"], tile_rows=500)
    assert found.count() == 2400
    x = np.array(points.select("x", "y").orderBy("item_id").collect())
    distance = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(axis=2))
    for name in ("two", "three"):
        label = np.array([row[0] for row in points.select(name, "item_id").orderBy("item_id").collect()])
        means = np.stack([distance[:, label == c].sum(axis=1) for c in np.unique(label)], axis=1)
        size = np.array([(label == c).sum() for c in np.unique(label)])
        rows = np.arange(len(x))
        a = means[rows, label] / (size[label] - 1)
        others = means / size
        others[rows, label] = np.inf
        b = others.min(axis=1)
        got = [row.s for row in found.filter(F.col("labels") == name).orderBy("item_id").collect()]
        np.testing.assert_allclose(got, (b - a) / np.maximum(a, b), atol=1e-9)
    points.unpersist()

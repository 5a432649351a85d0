"""Demand segmentation jobs: clusters, their quality and descriptions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwise.functions import rint_round
from stockwise.operators import clustering as cl
from stockwise.operators import features as feat
from stockwise.plans.run import plan_run
from stockwise.sources import snapshots
from stockwise.sources.broadcast import bounded_broadcast

COLS = feat.CLUSTER_FEATURES


def _catalog(r) -> DataFrame:
    return bounded_broadcast(
        r.src.cluster_catalog.select(
            F.col("cluster").cast("int").alias("cluster"),
            "description",
            F.array_join("candidate_models", ", ").alias("candidate_models"),
            F.col("candidate_models").alias("model_list"),
        )
    )


def segments_with_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment labels and distances with the catalogue's description and candidate models."""
    r = plan_run(spark, data_dir)
    return r.segments.select("item_id", "cluster", "distance").join(_catalog(r), "cluster", "left")


def demand_segmentation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four demand segments of the eligible items, with description and candidate models.

    Also writes the preprocessing report, the centroids with the cluster
    profile, and the item master with segment columns.
    """
    from stockwise.plans import demand

    r = plan_run(spark, data_dir)
    as_of = r.cfg.as_of
    out = segments_with_catalog(spark, data_dir).select(
        "item_id", "cluster", "description", "candidate_models", "distance"
    )
    snapshots.write_snapshot(out, r.store("snapshots", "segments"), as_of)
    snapshots.write_snapshot(
        demand.preprocessing_report(spark, data_dir),
        r.store("snapshots", "preprocessing_report"), as_of,
    )
    centers = spark.createDataFrame(
        [(i, *[float(v) for v in c]) for i, c in enumerate(r.centers)],
        ", ".join(["cluster int", *[f"{c} double" for c in COLS]]),
    )
    snapshots.write_snapshot(centers, r.store("snapshots", "centroids"), as_of)
    snapshots.write_snapshot(
        cluster_relative_profile(spark, data_dir),
        r.store("snapshots", "cluster_profile"), as_of,
    )
    snapshots.write_snapshot(
        r.item_master.join(attach_segments(spark, data_dir), "item_id", "left"),
        r.store("snapshots", "item_master_segments"), as_of,
    )
    return snapshots.read_snapshot(spark, r.store("snapshots", "segments"), as_of).drop("as_of")


def kmeans_sweep_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every item for each k of the sweep, with the distance to its centroid.

    A k above the number of distinct items has no rows.
    """
    r = plan_run(spark, data_dir)
    none = r.segments.select(F.lit(0).alias("k"), "item_id", "cluster", "distance").limit(0)
    parts = (
        cl.assign_nearest(r.scaled, COLS, centers).select(F.lit(k).alias("k"), "item_id", "cluster", "distance")
        for k, centers in r.sweep_centers.items()
    )
    return reduce(DataFrame.unionByName, parts, none)


def kmeans_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality indices for k = 2..9; the labels of every k are kept as a snapshot."""
    r = plan_run(spark, data_dir)
    labels = r.store("snapshots", "kmeans_sweep_labels")
    snapshots.write_snapshot(kmeans_sweep_labels(spark, data_dir), labels, r.cfg.as_of)
    labeled = r.scaled
    for k, centers in r.sweep_centers.items():
        labeled = cl.assign_nearest(labeled, COLS, centers).withColumnsRenamed(
            {"cluster": f"cluster_{k}", "distance": f"distance_{k}"}
        )
    labeled = labeled.persist()
    by_label = cl.silhouettes(labeled, COLS, [f"cluster_{k}" for k in r.sweep_centers]) if r.sweep_centers else None
    means = {row.labels: row.s for row in by_label.groupBy("labels").agg(F.avg("s").alias("s")).collect()} if by_label else {}
    rows = []
    for k, centers in r.sweep_centers.items():
        one = labeled.select(*COLS, F.col(f"cluster_{k}").alias("cluster"), F.col(f"distance_{k}").alias("distance"))
        idx = cl.inertia_and_indices(one, COLS, centers)
        rows.append((k, idx["inertia"], means[f"cluster_{k}"], idx["calinski_harabasz"], idx["davies_bouldin"]))
    labeled.unpersist()
    df = spark.createDataFrame(
        rows, "k int, inertia double, silhouette double, calinski_harabasz double, davies_bouldin double"
    )
    from pyspark.sql import Window

    w = Window.orderBy(F.desc_nulls_last("silhouette"), F.asc("k"))
    return df.withColumn("rank", F.row_number().over(w))


def silhouette_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact mean Euclidean silhouette of the demand segments over all items."""
    r = plan_run(spark, data_dir)
    s = cl.silhouette(r.segments, COLS)
    return s.agg(
        F.count(F.lit(1)).alias("items"), F.avg("s").alias("silhouette")
    ).select(
        "items",
        F.lit(r.segments.select("cluster").distinct().count()).cast("long").alias("clusters"),
        "silhouette",
    )


def sampled_silhouette(spark: SparkSession, data_dir: str, sample_size: int = 2000) -> DataFrame:
    """Silhouette estimated from a hash sample of about ``sample_size`` items."""
    r = plan_run(spark, data_dir)
    seg = r.segments
    n = seg.count()
    frac = min(1.0, sample_size / max(1, n))
    # Deterministic hash sample: the same items are drawn in every run.
    sample = seg.filter(
        F.pmod(F.xxhash64("item_id"), F.lit(1_000_000)) < F.lit(int(frac * 1_000_000))
    ) if frac < 1.0 else seg
    s = cl.silhouette(seg, COLS, sample=None if frac >= 1.0 else sample)
    k = seg.select("cluster").distinct().count()
    return s.agg(F.avg("s").alias("silhouette")).select(
        F.lit(n).cast("long").alias("items"), F.lit(k).cast("long").alias("clusters"), "silhouette"
    )


def cluster_quality_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inertia, Calinski-Harabasz and Davies-Bouldin indices of the demand segments."""
    r = plan_run(spark, data_dir)
    idx = cl.inertia_and_indices(r.segments, COLS, r.centers)
    return spark.createDataFrame(
        [(idx["inertia"], idx["calinski_harabasz"], idx["davies_bouldin"])],
        "inertia double, calinski_harabasz double, davies_bouldin double",
    )


def cluster_relative_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each segment's feature means in standard deviations from the overall mean."""
    r = plan_run(spark, data_dir)
    unscaled = r.clustering_input.join(r.labels, "item_id")
    return cl.relative_profile(unscaled, COLS)


def cluster_top_variables(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five features that most distinguish each segment."""
    return cl.top_variables(cluster_relative_profile(spark, data_dir), 5)


def pca_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item scores on the first three principal components of the scaled features."""
    return cl.pca_projection(plan_run(spark, data_dir).scaled, COLS, 3)


def cluster_label_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items per segment with its description and candidate models."""
    r = plan_run(spark, data_dir)
    counts = r.labels.groupBy("cluster").agg(F.count(F.lit(1)).alias("items"))
    total = r.labels.count()
    return counts.join(_catalog(r), "cluster", "left").select(
        "cluster", "description", "candidate_models", "items",
        rint_round(F.lit(100.0) * F.col("items") / F.lit(float(total)), 2).alias("share_pct"),
    )


def attach_segments(spark: SparkSession, data_dir: str, reviewer: str = "planning",
                    review_date=None) -> DataFrame:
    """Item master with segment, demand type, candidate models and empty review columns."""
    r = plan_run(spark, data_dir)
    review_date = review_date or r.cfg.as_of
    seg = segments_with_catalog(spark, data_dir).select(
        "item_id", "cluster", F.col("description").alias("demand_type"), "candidate_models"
    )
    return r.item_master.select("item_id").join(seg, "item_id", "left").select(
        "item_id", "cluster", "demand_type", "candidate_models",
        F.lit(None).cast("string").alias("chosen_model"),
        F.lit(None).cast("string").alias("comment"),
        F.lit(reviewer).alias("reviewer"),
        F.lit(review_date).alias("review_date"),
    )

"""Exact percentiles against NumPy."""

import numpy as np

from stockwise.operators.quantiles import with_percentiles

QS = [0.0, 0.01, 0.25, 0.5, 0.9, 1.0]


def test_percentiles_equal_numpy(spark):
    rng = np.random.default_rng(5)
    groups = {
        "spread": rng.normal(size=3000), "ties": rng.integers(0, 4, 2500).astype(float), "one": np.array([7.5]),
        "hot": np.r_[np.zeros(4000), rng.random(50)], None: np.array([1.0, 2.0]),
    }
    rows = [(name, float(v)) for name, values in groups.items() for v in values]
    table = spark.createDataFrame([*rows, ("empty", None), ("one", None)], "name string, value double")
    found = with_percentiles(table.select("name").distinct(), table, ["name"], QS).collect()
    assert len(found) == 6
    for r in found:
        if r["name"] == "empty":
            assert r["_p"] is None
        else:
            np.testing.assert_allclose(r["_p"], np.quantile(groups[r["name"]], QS), rtol=1e-12, atol=1e-15)


def test_percentiles_do_not_depend_on_the_order_of_rows(spark):
    def reordered(frames):
        rng = np.random.default_rng()
        for frame in frames:
            yield frame.iloc[rng.permutation(len(frame))]

    settings = {
        "spark.sql.shuffle.partitions": 1, "spark.sql.exchange.reuse": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": 200_000,
    }
    before = {name: spark.conf.get(name) for name in settings}
    qs = [k / 40 for k in range(41)]
    values = np.arange(150_000) ** 2 % 1_000_003
    table = spark.range(len(values), numPartitions=1).selectExpr("'all' name", "double(id * id % 1000003) value")
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        rows = table.mapInPandas(reordered, table.schema)
        found = with_percentiles(table.select("name").distinct(), rows, ["name"], qs).first()["_p"]
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    np.testing.assert_allclose(np.array(found, float), np.quantile(values, qs), rtol=1e-12)

"""Day-by-day replay of the reorder rules against what was really sold.

Every item is independent, so Spark deals the items out and each task steps
through the days for a batch of items at once.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwise.functions import round9

_RESULT = (
    "item_id string, d double, reorder_point double, max_stock double, demand double, lost double, "
    "stockout_days int, orders int, mean_stock double"
)


def _replay(items: pd.DataFrame, n_days: int) -> pd.DataFrame:
    n = len(items)
    demand = np.zeros((n_days, n))
    for i, days in enumerate(items["sold"]):
        for sale in days if days is not None else ():
            demand[sale["day"], i] = sale["qty"]
    level, ceiling = items["reorder_point"].to_numpy(), items["max_stock"].to_numpy()
    lead = np.maximum(1, np.ceil(np.round(items["lead_days"].to_numpy(), 9))).astype(int)
    arriving = np.zeros((n_days, n))
    stock, coming = ceiling.copy(), np.zeros(n)
    lost, stock_sum = np.zeros(n), np.zeros(n)
    stockouts, orders = np.zeros(n, "int32"), np.zeros(n, "int32")
    for day in range(n_days):
        stock += arriving[day]
        coming -= arriving[day]
        missing = np.maximum(demand[day] - stock, 0.0)
        stock = np.maximum(stock - demand[day], 0.0)
        lost += missing
        stockouts += np.round(missing, 9) > 0
        position = stock + coming
        due = (np.round(position, 9) <= np.round(level, 9)) & (np.round(ceiling - position, 9) > 0)
        ordered = np.where(due, ceiling - position, 0.0)
        orders += due
        coming += ordered
        inside = np.flatnonzero(due & (day + lead < n_days))
        arriving[day + lead[inside], inside] += ordered[inside]
        stock_sum += stock
    return items[["item_id", "d", "reorder_point", "max_stock"]].assign(
        demand=demand.sum(axis=0), lost=lost, stockout_days=stockouts, orders=orders, mean_stock=stock_sum / n_days
    )


def replay_reorder_policy(policy: DataFrame, item_docs: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """What the reorder rules would have led to from ``first`` to ``last``.

    ``policy`` has ``item_id, d, lead_days, reorder_point, max_stock``.  An
    item starts with its maximum stock and nothing on order.  On each day
    orders arrive, demand is served as far as stock allows, and stock and open
    orders are filled up to the maximum once they are at the reorder point.
    Days with more returned than sold have no demand.
    """
    daily = (
        item_docs.filter(F.col("doc_date").between(F.lit(first), F.lit(last)))
        .groupBy("item_id", F.datediff("doc_date", F.lit(first)).alias("day")).agg(F.sum("qty").alias("qty"))
        .filter(round9("qty") > 0)
        .groupBy("item_id").agg(F.collect_list(F.struct("day", "qty")).alias("sold"))
    )
    n_days = (last - first).days + 1

    def replay(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield _replay(batch, n_days)

    columns = ["item_id", "d", "lead_days", "reorder_point", "max_stock"]
    return policy.select(*columns).join(daily, "item_id", "left").mapInPandas(replay, _RESULT)

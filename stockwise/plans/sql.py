"""Reference SQL (DuckDB dialect) restating what several jobs return.

Each constant reads the source tables registered as views under their
table names and states the job's result independently of the Spark
code.  Tests run both and compare.  Shared definitions (key cleaning,
the current header state, the signed sales ledger) are CTE fragments
that the statements include.
"""

from __future__ import annotations

AS_OF = "DATE '2026-07-31'"
HISTORY_START = "DATE '2024-01-01'"
WINDOW_START = "DATE '2024-07-31'"

# Trim any Unicode whitespace and upper-case.
_WS = r"'^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$'"


def _clean(col: str) -> str:
    return f"upper(regexp_replace({col}, {_WS}, '', 'g'))"


def _strip(col: str) -> str:
    return f"regexp_replace({col}, {_WS}, '', 'g')"


def _flag(col: str, value: str) -> str:
    return f"coalesce({_clean(col)} = '{value}', false)"


HEADER_STATE_CTE = f"""
hdr AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY doc_kind, doc_id
      ORDER BY updated_at DESC, {_flag('cancelled', 'Y')} DESC) AS rn
    FROM billing_headers) WHERE rn = 1
)"""

SALES_LEDGER_CTE = f"""{HEADER_STATE_CTE},
lines AS (SELECT DISTINCT * FROM billing_lines),
ledger AS (
  SELECT l.doc_kind || '-' || CAST(l.doc_id AS VARCHAR) AS doc_uid, l.line_no,
         {_clean('l.item_id')} AS item_id, l.doc_kind, h.doc_date,
         CASE WHEN l.doc_kind = 'credit_note' THEN -l.qty ELSE l.qty END AS qty,
         h.customer_id, h.customer_name, h.salesperson_id,
         coalesce({_strip('s.salesperson')}, 'Sin vendedor') AS salesperson
  FROM lines l
  JOIN hdr h ON h.doc_kind = l.doc_kind AND h.doc_id = l.doc_id
  LEFT JOIN salespeople s ON s.salesperson_id = h.salesperson_id
  WHERE NOT {_flag('h.cancelled', 'Y')}
    AND h.doc_date BETWEEN {HISTORY_START} AND {AS_OF}
)"""

BRAND_ITEM_COUNTS_SQL = f"""
SELECT {_clean('brand')} AS brand, count(*) AS items
FROM articles
WHERE regexp_matches(brand, '[^\\s\\p{{Z}}\\x{{FEFF}}]')
GROUP BY 1
"""

ACTIVE_STOCKED_CTE = f"""
active AS (
  SELECT {_clean('item_id')} AS item_id, {_clean('brand')} AS brand
  FROM articles
  WHERE {_flag('sellable', 'Y')} AND {_flag('purchasable', 'Y')} AND {_flag('stocked', 'Y')}
    AND {_flag('valid', 'Y')} AND {_flag('frozen', 'N')}
    AND regexp_matches(brand, '[^\\s\\p{{Z}}\\x{{FEFF}}]')
),
stocked_names AS (
  SELECT DISTINCT {_clean('brand')} AS name FROM brand_params
  WHERE coalesce(stocked, false) AND length({_clean('brand')}) > 0
),
active_stocked AS (
  SELECT a.item_id, a.brand FROM active a
  WHERE EXISTS (SELECT 1 FROM stocked_names n WHERE contains(a.brand, n.name))
)"""

ACTIVE_STOCKED_ITEMS_SQL = f"""
WITH {ACTIVE_STOCKED_CTE}
SELECT item_id, brand FROM active_stocked
"""

STOCK_ROLLUP_CTE = f"""
stock AS (
  SELECT {_clean('item_id')} AS item_id, sum(on_hand) AS on_hand, sum(committed) AS committed,
         sum(on_order) AS on_order, max({_strip('warehouse')}) AS warehouse,
         max(avg_cost) AS avg_cost, max(min_stock) AS min_stock, max(max_stock) AS max_stock
  FROM warehouse_stock
  WHERE {_strip('warehouse')} IN ('11', '14') AND on_hand > 0
  GROUP BY 1
)"""

STOCK_ROLLUP_SQL = f"""
WITH {STOCK_ROLLUP_CTE}
SELECT * FROM stock
"""

PRICE_LIST_PIVOT_SQL = f"""
SELECT {_clean('item_id')} AS item_id,
       max(price) FILTER (WHERE price_list = 11) AS price_11,
       max(price) FILTER (WHERE price_list = 12) AS price_12,
       max(price) FILTER (WHERE price_list = 13) AS price_13,
       max(price) FILTER (WHERE price_list = 14) AS price_14
FROM price_lists WHERE price_list IN (11, 12, 13, 14)
GROUP BY 1
"""

NET_SALES_LEDGER_SQL = f"""
WITH {SALES_LEDGER_CTE}
SELECT * FROM ledger
"""

SALES_METRICS_CTE = f"""
sales AS (
  SELECT item_id, sum(qty) AS units_window,
         count(DISTINCT doc_uid) FILTER (WHERE doc_kind = 'invoice') AS invoices,
         count(DISTINCT doc_uid) FILTER (WHERE doc_kind = 'credit_note') AS credit_notes,
         count(DISTINCT customer_id) AS customers
  FROM ledger WHERE doc_date BETWEEN {WINDOW_START} AND {AS_OF}
  GROUP BY item_id
)"""

SALES_METRICS_SQL = f"""
WITH {SALES_LEDGER_CTE}, {SALES_METRICS_CTE}
SELECT item_id, units_window, units_window / 2 AS half_units, invoices, credit_notes,
       invoices + credit_notes AS documents, invoices - credit_notes AS net_invoices,
       customers, (invoices - credit_notes) / 24.0 AS docs_per_month
FROM sales
"""

PURCHASE_ORDER_STATS_CTE = f"""
orders AS (
  SELECT DISTINCT doc_kind, doc_id FROM purchase_headers
  WHERE doc_kind = 'order' AND NOT {_flag('cancelled', 'Y')}
    AND doc_date BETWEEN {WINDOW_START} AND {AS_OF}
),
per_order AS (
  SELECT {_clean('l.item_id')} AS item_id, l.doc_id, sum(l.qty) AS qty
  FROM (SELECT DISTINCT * FROM purchase_lines WHERE doc_kind = 'order') l
  JOIN orders o ON o.doc_kind = l.doc_kind AND o.doc_id = l.doc_id
  GROUP BY 1, 2
),
order_stats AS (
  SELECT item_id, count(*) AS orders, sum(qty) AS total_qty, sum(qty) / count(*) AS mean_qty
  FROM per_order GROUP BY item_id
)"""

PURCHASE_ORDER_STATS_SQL = f"""
WITH {PURCHASE_ORDER_STATS_CTE}
SELECT * FROM order_stats
"""

LEAD_TIME_CTE = f"""
plines AS (SELECT DISTINCT * FROM purchase_lines),
live AS (SELECT DISTINCT doc_kind, doc_id, doc_date, created_date FROM purchase_headers
         WHERE NOT {_flag('cancelled', 'Y')}),
matched AS (
  SELECT {_clean('ol.item_id')} AS item_id, r.doc_id AS receipt_id, rh.doc_date AS receipt_date,
         datediff('day', oh.created_date, rh.doc_date) AS days
  FROM plines r
  JOIN live rh ON rh.doc_kind = 'receipt' AND rh.doc_id = r.doc_id
  JOIN plines ol ON ol.doc_kind = 'order' AND ol.doc_id = r.base_doc_id AND ol.line_no = r.base_line_no
  JOIN live oh ON oh.doc_kind = 'order' AND oh.doc_id = ol.doc_id
  WHERE r.doc_kind = 'receipt' AND r.base_type = 22
    AND rh.doc_date BETWEEN {WINDOW_START} AND {AS_OF}
),
lead AS (
  SELECT item_id, count(DISTINCT receipt_id) AS receipts, avg(days) AS mean_days,
         CAST(min(days) AS INTEGER) AS min_days, CAST(max(days) AS INTEGER) AS max_days,
         max(receipt_date) AS last_receipt
  FROM matched WHERE days >= 0 GROUP BY item_id
)"""

LEAD_TIME_STATS_SQL = f"""
WITH {LEAD_TIME_CTE}
SELECT * FROM lead
"""

CUSTOMER_NAME_CONFLICTS_SQL = """
WITH names AS (
  SELECT customer_id, count(DISTINCT customer_name) AS names
  FROM billing_headers WHERE customer_name IS NOT NULL GROUP BY customer_id
  HAVING count(DISTINCT customer_name) >= 2
),
docs AS (
  SELECT customer_id, count(DISTINCT (doc_kind, doc_id)) AS documents,
         min(doc_date) AS first_date, max(doc_date) AS last_date
  FROM billing_headers GROUP BY customer_id
)
SELECT n.customer_id, n.names, d.documents, d.first_date, d.last_date
FROM names n JOIN docs d USING (customer_id)
"""

ADVICE_CTE = f"""{SALES_LEDGER_CTE}, {SALES_METRICS_CTE}, {ACTIVE_STOCKED_CTE}, {STOCK_ROLLUP_CTE},
{LEAD_TIME_CTE},
params AS (
  SELECT {_clean('brand')} AS brand, max(coverage_months) AS cover
  FROM brand_params GROUP BY 1
),
master AS (
  SELECT a.item_id, a.brand, s.on_hand, s.committed, s.on_order,
         coalesce(m.units_window, 0) AS units_window, l.mean_days,
         art.last_purchase_price
  FROM active_stocked a
  JOIN stock s USING (item_id)
  LEFT JOIN sales m USING (item_id)
  LEFT JOIN lead l USING (item_id)
  LEFT JOIN (SELECT {_clean('item_id')} AS item_id, last_purchase_price FROM articles) art
    USING (item_id)
),
base AS (
  SELECT m.*, m.units_window / 24.0 AS d,
         m.on_hand - m.committed + m.on_order AS available,
         CASE WHEN m.units_window = 0 THEN 0.0 ELSE coalesce(p.cover, 0.0) END AS coverage
  FROM master m LEFT JOIN params p ON p.brand = m.brand
),
calc AS (
  SELECT *, d * coalesce(mean_days, 0) / 30.0 + d * 0.5 AS reorder_point,
         d * (coverage + 0.5) AS max_stock
  FROM base
),
calc2 AS (
  SELECT *,
    CASE WHEN round(available, 9) <= round(reorder_point, 9)
         THEN greatest(0.0, max_stock - available) ELSE 0.0 END AS suggested_qty,
    CASE WHEN round(d, 9) > 0 THEN (available - reorder_point) / d END AS months_to_reorder,
    CASE WHEN round(d, 9) > 0 THEN on_hand / d END AS cover
  FROM calc
),
decided AS (
  SELECT *,
    CASE WHEN round(d, 9) = 0 THEN 'no_sales'
         WHEN round(available, 9) <= 0 THEN 'urgent_no_stock'
         WHEN round(available, 9) <= round(reorder_point, 9) THEN 'urgent_reorder'
         WHEN round(months_to_reorder, 9) > 0 AND round(months_to_reorder, 9) <= 2 THEN 'evaluate'
         WHEN round(cover, 9) > round(coverage + 0.5, 9) THEN 'overstock'
         ELSE 'not_yet' END AS decision,
    coalesce(last_purchase_price, 0) * 1.35 AS price
  FROM calc2
),
advice AS (
  SELECT item_id, brand, d, available, reorder_point, max_stock, suggested_qty, months_to_reorder,
         decision, price, d * price AS monthly_value,
         greatest(reorder_point - available, 0.0) * price AS immediate_risk,
         CASE WHEN round(months_to_reorder, 9) > 0 AND round(months_to_reorder, 9) <= 3
              THEN d * price * (3 - months_to_reorder + 1) ELSE 0.0 END AS near_risk,
         CASE WHEN decision IN ('urgent_no_stock', 'urgent_reorder', 'evaluate')
              THEN d * price ELSE 0.0 END AS value_under_review
  FROM decided
)"""

PURCHASE_ADVICE_SQL = f"""
WITH {ADVICE_CTE}
SELECT item_id, brand, d, available, reorder_point, max_stock, suggested_qty, months_to_reorder,
       decision, immediate_risk + near_risk AS risk_score
FROM advice
"""

ITEM_RISK_SCORE_SQL = f"""
WITH {ADVICE_CTE}
SELECT item_id, price, monthly_value, immediate_risk, near_risk,
       immediate_risk + near_risk AS risk_score, value_under_review
FROM advice
"""

BRAND_PURCHASE_PRIORITY_SQL = f"""
WITH {ADVICE_CTE},
b AS (
  SELECT brand, count(*) AS items,
         count(*) FILTER (WHERE decision IN ('urgent_no_stock', 'urgent_reorder')) AS urgent,
         count(*) FILTER (WHERE decision = 'evaluate') AS evaluate,
         sum(monthly_value) AS monthly_value, sum(value_under_review) AS value_under_review,
         sum(immediate_risk) AS immediate_risk, sum(near_risk) AS near_risk,
         sum(immediate_risk + near_risk) AS risk_score
  FROM advice GROUP BY brand
)
SELECT *, CASE WHEN round(risk_score, 9) >= 10000 THEN 'high'
               WHEN round(risk_score, 9) >= 5000 THEN 'medium'
               WHEN round(risk_score, 9) > 1000 THEN 'low'
               ELSE 'none' END AS priority
FROM b
"""


MONTHLY_CTE = f"""
months AS (
  SELECT CAST(last_day(m) AS DATE) AS month
  FROM generate_series(DATE '2024-01-01', DATE '2026-07-01', INTERVAL 1 MONTH) t(m)
),
sparse AS (
  SELECT item_id, CAST(last_day(doc_date) AS DATE) AS month, sum(qty) AS qty
  FROM ledger GROUP BY 1, 2
),
monthly AS (
  SELECT i.item_id, m.month, coalesce(s.qty, 0.0) AS qty
  FROM (SELECT DISTINCT item_id FROM ledger) i CROSS JOIN months m
  LEFT JOIN sparse s ON s.item_id = i.item_id AND s.month = m.month
)"""

MONTHLY_NET_SALES_SQL = f"""
WITH {SALES_LEDGER_CTE}, {MONTHLY_CTE}
SELECT * FROM monthly
"""

SALESPERSON_RANKING_SQL = f"""
WITH {SALES_LEDGER_CTE},
g AS (
  SELECT item_id, salesperson_id, max(salesperson) AS salesperson, sum(qty) AS net_qty,
         count(DISTINCT doc_uid) FILTER (WHERE doc_kind = 'invoice')
           - count(DISTINCT doc_uid) FILTER (WHERE doc_kind = 'credit_note') AS net_docs,
         max(doc_date) AS last_date
  FROM ledger WHERE doc_date BETWEEN {WINDOW_START} AND {AS_OF}
  GROUP BY item_id, salesperson_id
)
SELECT item_id, salesperson_id, salesperson, net_qty, net_docs, last_date,
       CASE WHEN sum(net_qty) OVER (PARTITION BY item_id) <> 0
            THEN net_qty / sum(net_qty) OVER (PARTITION BY item_id) END AS share,
       CAST(row_number() OVER (PARTITION BY item_id
            ORDER BY round(net_qty, 9) DESC, net_docs DESC, last_date DESC, salesperson_id ASC NULLS LAST)
            AS INTEGER) AS rank
FROM g
"""

CUSTOMER_RANKING_SQL = f"""
WITH {SALES_LEDGER_CTE},
g AS (
  SELECT item_id, customer_id, customer_name, sum(qty) AS net_qty,
         count(DISTINCT doc_uid) FILTER (WHERE doc_kind = 'invoice')
           - count(DISTINCT doc_uid) FILTER (WHERE doc_kind = 'credit_note') AS net_docs,
         max(doc_date) AS last_date
  FROM ledger WHERE doc_date BETWEEN {WINDOW_START} AND {AS_OF}
  GROUP BY 1, 2, 3
)
SELECT *, CAST(row_number() OVER (PARTITION BY item_id
          ORDER BY round(net_qty, 9) DESC, net_docs DESC, last_date DESC, customer_id, customer_name)
          AS INTEGER) AS rank
FROM g
"""

ELIGIBILITY_SQL = f"""
WITH {SALES_LEDGER_CTE}, {SALES_METRICS_CTE}, {ACTIVE_STOCKED_CTE}, {STOCK_ROLLUP_CTE},
{MONTHLY_CTE},
master AS (
  SELECT a.item_id, s.on_hand, coalesce(m.units_window, 0) AS units_window,
         art.last_purchase_date, art.last_purchase_price
  FROM active_stocked a JOIN stock s USING (item_id)
  LEFT JOIN sales m USING (item_id)
  LEFT JOIN (SELECT {_clean('item_id')} AS item_id, last_purchase_date, last_purchase_price
             FROM articles) art USING (item_id)
),
cal AS (
  SELECT item_id, count(*) FILTER (WHERE qty > 0) AS months_with_sales
  FROM monthly WHERE month BETWEEN DATE '2024-08-31' AND DATE '2026-07-31' GROUP BY item_id
),
feat AS (
  SELECT m.item_id, m.units_window AS units,
         coalesce(c.months_with_sales, 0) AS months_with_sales,
         round_even(100.0 * coalesce(c.months_with_sales, 0) / 24, 2) AS frequency_pct,
         m.units_window / 24.0 AS d,
         CASE WHEN m.units_window > 0 THEN m.on_hand / (m.units_window / 24.0) ELSE 0.0 END AS cover,
         CASE WHEN m.units_window > 0 THEN 'normal'
              WHEN m.units_window = 0 AND m.last_purchase_date >= DATE '2025-07-31' THEN 'infinite_new'
              WHEN m.units_window = 0 THEN 'infinite' END AS cover_class
  FROM master m LEFT JOIN cal c USING (item_id)
)
SELECT item_id, units, months_with_sales, frequency_pct, d, cover,
       coalesce(units > 0 AND months_with_sales >= 6 AND frequency_pct >= 25 AND round(d, 9) >= 0.5
                AND round(cover, 9) <= 12 AND coalesce(cover_class <> 'infinite', true), false) AS eligible,
       CASE WHEN units <= 0 THEN 'no_sales'
            WHEN months_with_sales < 6 THEN 'few_months'
            WHEN frequency_pct < 25 THEN 'low_frequency'
            WHEN round(d, 9) < 0.5 THEN 'low_demand'
            WHEN round(cover, 9) > 12 THEN 'excess_cover'
            WHEN cover_class = 'infinite' THEN 'infinite'
            WHEN cover_class = 'infinite_new' THEN 'infinite_new'
            WHEN units > 0 AND months_with_sales >= 6 AND frequency_pct >= 25 AND round(d, 9) >= 0.5
                 AND round(cover, 9) <= 12 THEN 'eligible'
            ELSE 'review' END AS reason
FROM feat
"""


YEARLY_NET_SALES_SQL = f"""
WITH {SALES_LEDGER_CTE}, {MONTHLY_CTE}
SELECT item_id, CAST(year(month) AS INTEGER) AS year, sum(qty) AS qty FROM monthly GROUP BY 1, 2
UNION ALL
SELECT item_id, CAST(NULL AS INTEGER) AS year, sum(qty) AS qty FROM monthly GROUP BY 1
"""

TOP_CUSTOMERS_SQL = f"""
WITH {SALES_LEDGER_CTE},
g AS (
  SELECT item_id, customer_id, customer_name, sum(qty) AS net_qty,
         count(DISTINCT doc_uid) FILTER (WHERE doc_kind = 'invoice')
           - count(DISTINCT doc_uid) FILTER (WHERE doc_kind = 'credit_note') AS net_docs,
         max(doc_date) AS last_date
  FROM ledger WHERE doc_date BETWEEN {WINDOW_START} AND {AS_OF}
  GROUP BY 1, 2, 3
),
r AS (
  SELECT *, row_number() OVER (PARTITION BY item_id
         ORDER BY round(net_qty, 9) DESC, net_docs DESC, last_date DESC, customer_id, customer_name) AS rk
  FROM g
)
SELECT item_id,
       max(customer_id || ' - ' || customer_name) FILTER (WHERE rk = 1) AS customer_1,
       max(customer_id || ' - ' || customer_name) FILTER (WHERE rk = 2) AS customer_2,
       max(customer_id || ' - ' || customer_name) FILTER (WHERE rk = 3) AS customer_3,
       max(customer_id || ' - ' || customer_name) FILTER (WHERE rk = 4) AS customer_4,
       max(customer_id || ' - ' || customer_name) FILTER (WHERE rk = 5) AS customer_5
FROM r GROUP BY item_id
"""

COVERAGE_TARGETS_SQL = f"""
WITH {SALES_LEDGER_CTE}, {SALES_METRICS_CTE}, {ACTIVE_STOCKED_CTE}, {STOCK_ROLLUP_CTE},
params AS (
  SELECT {_clean('brand')} AS brand, max(coverage_months) AS cover FROM brand_params GROUP BY 1
)
SELECT a.item_id, a.brand,
       CASE WHEN coalesce(m.units_window, 0) = 0 THEN 0.0 ELSE coalesce(p.cover, 0.0) END
         AS coverage_months,
       p.brand IS NULL AS review
FROM active_stocked a JOIN stock s USING (item_id)
LEFT JOIN sales m USING (item_id)
LEFT JOIN params p ON p.brand = a.brand
"""

ESTIMATED_SALES_VALUE_SQL = f"""
WITH {SALES_LEDGER_CTE}, {ACTIVE_STOCKED_CTE}, {STOCK_ROLLUP_CTE},
cal AS (
  SELECT item_id, sum(qty) AS units FROM ledger
  WHERE doc_date BETWEEN DATE '2024-08-01' AND {AS_OF} GROUP BY item_id
)
SELECT a.item_id, coalesce(c.units, 0.0) AS units_calendar,
       round_even(coalesce(c.units, 0.0) * coalesce(art.last_purchase_price, 0.0), 0) AS value
FROM active_stocked a JOIN stock s USING (item_id)
LEFT JOIN cal c USING (item_id)
LEFT JOIN (SELECT {_clean('item_id')} AS item_id, last_purchase_price FROM articles) art USING (item_id)
"""

DENSE_MONTHLY_SERIES_SQL = f"""
WITH {SALES_LEDGER_CTE}, {ACTIVE_STOCKED_CTE}, {STOCK_ROLLUP_CTE},
months AS (
  SELECT CAST(last_day(m) AS DATE) AS month,
         CAST(row_number() OVER (ORDER BY m) - 1 AS INTEGER) AS t
  FROM generate_series(DATE '2024-01-01', DATE '2026-07-01', INTERVAL 1 MONTH) g(m)
),
sparse AS (
  SELECT item_id, CAST(last_day(doc_date) AS DATE) AS month, sum(qty) AS qty FROM ledger GROUP BY 1, 2
)
SELECT a.item_id, m.month, m.t, coalesce(x.qty, 0.0) AS qty
FROM active_stocked a JOIN stock s USING (item_id) CROSS JOIN months m
LEFT JOIN sparse x ON x.item_id = a.item_id AND x.month = m.month
"""


MASTER_CTE = f"""
master AS (
  SELECT a.item_id, s.on_hand, coalesce(m.units_window, 0) AS units_window,
         art.last_purchase_date, art.last_purchase_price
  FROM active_stocked a JOIN stock s USING (item_id)
  LEFT JOIN sales m USING (item_id)
  LEFT JOIN (SELECT {_clean('item_id')} AS item_id, last_purchase_date, last_purchase_price
             FROM articles) art USING (item_id)
)"""

_MASTER_PREFIX = f"""{SALES_LEDGER_CTE}, {SALES_METRICS_CTE}, {ACTIVE_STOCKED_CTE}, {STOCK_ROLLUP_CTE},
{MASTER_CTE}"""

VALUE_CTE = f"""
cal AS (
  SELECT item_id, sum(qty) AS units, count(DISTINCT CAST(last_day(doc_date) AS DATE)) AS n,
         sum(qty) FILTER (WHERE doc_date >= DATE '2026-02-01') AS recent
  FROM ledger WHERE doc_date BETWEEN DATE '2024-08-01' AND {AS_OF} GROUP BY item_id
),
monthly_cal AS (
  SELECT item_id, CAST(last_day(doc_date) AS DATE) AS month, sum(qty) AS qty
  FROM ledger WHERE doc_date BETWEEN DATE '2024-08-01' AND {AS_OF} GROUP BY 1, 2
),
positive AS (
  SELECT item_id, count(*) FILTER (WHERE qty > 0) AS months_with_sales FROM monthly_cal GROUP BY 1
),
valued AS (
  SELECT m.item_id, round_even(coalesce(c.units, 0.0) * coalesce(m.last_purchase_price, 0.0), 0) AS value,
         coalesce(p.months_with_sales, 0) AS months_with_sales
  FROM master m LEFT JOIN cal c USING (item_id) LEFT JOIN positive p USING (item_id)
)"""

SUPPLY_TYPE_SQL = f"""
WITH {_MASTER_PREFIX}, {VALUE_CTE}
SELECT item_id, months_with_sales, round_even(100.0 * months_with_sales / 24, 2) AS frequency_pct,
       CASE WHEN months_with_sales >= 6 THEN 'regular'
            WHEN months_with_sales >= 3 THEN 'occasional'
            WHEN value >= 1000 THEN 'project'
            ELSE 'special_order' END AS supply_type
FROM valued
"""

ABC_CRITICALITY_SQL = f"""
WITH {_MASTER_PREFIX}, {VALUE_CTE},
shares AS (
  SELECT item_id, value,
         CASE WHEN sum(value) OVER () = 0 THEN 0.0 ELSE value / sum(value) OVER () END AS share
  FROM valued
),
running AS (
  SELECT *, sum(share) OVER (ORDER BY value DESC, item_id
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_share
  FROM shares
)
SELECT item_id, value, share, running_share,
       CASE WHEN value <= 0 THEN 'low'
            WHEN round(running_share, 9) <= 0.80 THEN 'high'
            WHEN round(running_share, 9) <= 0.95 THEN 'medium'
            ELSE 'low' END AS class
FROM running
"""

STOCK_COVER_SQL = f"""
WITH {_MASTER_PREFIX}
SELECT item_id, units_window / 24.0 AS d,
       CASE WHEN units_window > 0 THEN on_hand / (units_window / 24.0) END AS cover,
       CASE WHEN units_window > 0 THEN 'normal'
            WHEN units_window = 0 AND last_purchase_date >= DATE '2025-07-31' THEN 'infinite_new'
            WHEN units_window = 0 THEN 'infinite' END AS cover_class
FROM master
"""

RECENT_SALES_RATIO_SQL = f"""
WITH {_MASTER_PREFIX}, {VALUE_CTE}
SELECT m.item_id, coalesce(c.recent, 0.0) / 6 AS recent_mean,
       CASE WHEN m.units_window > 0 THEN (coalesce(c.recent, 0.0) / 6) / (m.units_window / 24.0)
            ELSE 0.0 END AS recent_ratio
FROM master m LEFT JOIN cal c USING (item_id)
"""


PURCHASE_LEDGER_CTE = f"""
pdocs AS (
  SELECT DISTINCT doc_kind, doc_id, doc_date, supplier_id, supplier_name FROM purchase_headers
  WHERE doc_kind IN ('invoice', 'credit_note') AND NOT {_flag('cancelled', 'Y')}
    AND doc_date BETWEEN {HISTORY_START} AND {AS_OF}
),
pledger AS (
  SELECT l.doc_kind || '-' || CAST(l.doc_id AS VARCHAR) AS doc_uid, l.line_no,
         {_clean('l.item_id')} AS item_id, l.doc_kind, h.doc_date,
         CASE WHEN l.doc_kind = 'credit_note' THEN -l.qty ELSE l.qty END AS qty,
         h.supplier_id, h.supplier_name
  FROM (SELECT DISTINCT * FROM purchase_lines WHERE doc_kind IN ('invoice', 'credit_note')) l
  JOIN pdocs h ON h.doc_kind = l.doc_kind AND h.doc_id = l.doc_id
)"""

NET_PURCHASE_LEDGER_SQL = f"""
WITH {PURCHASE_LEDGER_CTE}
SELECT * FROM pledger
"""

PURCHASE_METRICS_SQL = f"""
WITH {PURCHASE_LEDGER_CTE},
g AS (
  SELECT item_id, sum(qty) AS units,
         count(DISTINCT doc_uid) FILTER (WHERE doc_kind = 'invoice') AS invoices,
         count(DISTINCT doc_uid) FILTER (WHERE doc_kind = 'credit_note') AS credit_notes,
         count(DISTINCT supplier_id) AS suppliers
  FROM pledger WHERE doc_date BETWEEN {WINDOW_START} AND {AS_OF} GROUP BY item_id
)
SELECT item_id, units, invoices, credit_notes, invoices + credit_notes AS documents,
       invoices - credit_notes AS net_docs, suppliers, (invoices - credit_notes) / 24.0 AS docs_per_month,
       CASE WHEN invoices - credit_notes > 0 THEN 24.0 / (invoices - credit_notes) END AS months_between
FROM g
"""


MASTER_ATTR_CTE = f"""
master_attr AS (
  SELECT a.item_id, a.brand, art.description, art.category, art.subcategory, art.item_type
  FROM active_stocked a JOIN stock s USING (item_id)
  LEFT JOIN (SELECT {_clean('item_id')} AS item_id, description, category, subcategory, item_type
             FROM articles) art USING (item_id)
)"""

LIFECYCLE_TEMPLATE_SQL = f"""
WITH {ACTIVE_STOCKED_CTE}, {STOCK_ROLLUP_CTE}, {MASTER_ATTR_CTE}
SELECT DISTINCT category, subcategory, item_type, CAST(NULL AS INTEGER) AS lifecycle_months
FROM master_attr
"""

ITEM_BROWSER_EXTRACT_SQL = f"""
WITH {ACTIVE_STOCKED_CTE}, {STOCK_ROLLUP_CTE}, {MASTER_ATTR_CTE},
r AS (
  SELECT brand, item_id, description,
         CAST(row_number() OVER (PARTITION BY brand ORDER BY item_id) AS INTEGER) AS position
  FROM master_attr WHERE regexp_matches(brand, '[^\\s\\p{{Z}}\\x{{FEFF}}]')
)
SELECT brand, item_id, position, description FROM r WHERE position <= 10
"""

INVOICES_BY_SALESPERSON_SQL = f"""
WITH {HEADER_STATE_CTE}
SELECT h.doc_id, h.doc_number, h.doc_date, h.customer_id, h.customer_name, s.salesperson,
       h.total, h.currency
FROM hdr h JOIN salespeople s ON s.salesperson_id = h.salesperson_id
WHERE h.doc_kind = 'invoice' AND NOT {_flag('h.cancelled', 'Y')}
  AND h.doc_date >= DATE '2026-01-01' AND contains(lower(s.salesperson), 'ma')
"""

WAREHOUSE_STOCK_LISTING_SQL = f"""
WITH {ACTIVE_STOCKED_CTE},
prices AS (
  SELECT {_clean('item_id')} AS item_id,
         max(price) FILTER (WHERE price_list = 11) AS price_11,
         max(price) FILTER (WHERE price_list = 12) AS price_12,
         max(price) FILTER (WHERE price_list = 13) AS price_13,
         max(price) FILTER (WHERE price_list = 14) AS price_14
  FROM price_lists WHERE price_list IN (11, 12, 13, 14) GROUP BY 1
),
items AS (
  SELECT {_clean('item_id')} AS item_id, description, group_name FROM articles
  WHERE {_flag('sellable', 'Y')} AND {_flag('purchasable', 'Y')} AND {_flag('stocked', 'Y')}
    AND {_flag('valid', 'Y')} AND {_flag('frozen', 'N')}
    AND regexp_matches(brand, '[^\\s\\p{{Z}}\\x{{FEFF}}]')
    AND contains({_clean('brand')}, 'KORVEX')
)
SELECT i.item_id, {_strip('w.warehouse')} AS warehouse, i.description, i.group_name,
       w.on_hand, w.committed, w.on_order, p.price_11, p.price_12, p.price_13, p.price_14
FROM items i
JOIN warehouse_stock w ON {_clean('w.item_id')} = i.item_id
  AND {_strip('w.warehouse')} IN ('11', '14') AND w.on_hand > 0
LEFT JOIN prices p ON p.item_id = i.item_id
"""

SERIES_COMPLETENESS_SQL = f"""
WITH {SALES_LEDGER_CTE},
sparse AS (
  SELECT item_id, CAST(last_day(doc_date) AS DATE) AS month, sum(qty) AS qty FROM ledger GROUP BY 1, 2
),
span AS (
  SELECT (year(max(month)) - year(min(month))) * 12 + month(max(month)) - month(min(month)) + 1 AS n
  FROM sparse
)
SELECT item_id, count(*) AS months, sum(qty) AS total, count(*) FILTER (WHERE qty > 0) AS positive_months,
       count(*) < (SELECT n FROM span) AS has_gap
FROM sparse GROUP BY item_id
"""


DENSE_CTE = f"""
months AS (
  SELECT CAST(last_day(m) AS DATE) AS month
  FROM generate_series(DATE '2024-01-01', DATE '2026-07-01', INTERVAL 1 MONTH) g(m)
),
sparse AS (
  SELECT item_id, CAST(last_day(doc_date) AS DATE) AS month, sum(qty) AS qty FROM ledger GROUP BY 1, 2
),
dense AS (
  SELECT a.item_id, m.month, coalesce(x.qty, 0.0) AS qty
  FROM active_stocked a JOIN stock s USING (item_id) CROSS JOIN months m
  LEFT JOIN sparse x ON x.item_id = a.item_id AND x.month = m.month
)"""

HOLDOUT_SPLIT_SQL = f"""
WITH {SALES_LEDGER_CTE}, {ACTIVE_STOCKED_CTE}, {STOCK_ROLLUP_CTE}, {DENSE_CTE},
cut AS (SELECT min(month) AS test_start FROM (SELECT DISTINCT month FROM dense ORDER BY month DESC LIMIT 6))
SELECT item_id,
       min(month) FILTER (WHERE month < test_start) AS train_start,
       max(month) FILTER (WHERE month < test_start) AS train_end,
       min(month) FILTER (WHERE month >= test_start) AS test_start,
       max(month) FILTER (WHERE month >= test_start) AS test_end,
       CAST(count(*) FILTER (WHERE month < test_start) AS INTEGER) AS train_months,
       CAST(count(*) FILTER (WHERE month >= test_start) AS INTEGER) AS test_months
FROM dense, cut GROUP BY item_id HAVING count(*) > 6
"""

UNMATCHED_BRAND_PARAMETERS_SQL = f"""
WITH {ACTIVE_STOCKED_CTE}, {STOCK_ROLLUP_CTE}
SELECT a.brand, count(*) AS items
FROM active_stocked a JOIN stock s USING (item_id)
WHERE a.brand NOT IN (SELECT {_clean('brand')} FROM brand_params)
GROUP BY a.brand
"""

ATTACH_LIFECYCLE_SQL = f"""
WITH {ACTIVE_STOCKED_CTE}, {STOCK_ROLLUP_CTE}, {MASTER_ATTR_CTE},
firsts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY category, subcategory, item_type ORDER BY sheet_row) AS rn
    FROM lifecycle_params) WHERE rn = 1
)
SELECT m.item_id, m.category, m.subcategory, m.item_type, f.lifecycle_months
FROM master_attr m LEFT JOIN firsts f
  ON m.category IS NOT DISTINCT FROM f.category
 AND m.subcategory IS NOT DISTINCT FROM f.subcategory
 AND m.item_type IS NOT DISTINCT FROM f.item_type
"""


def reference_sql() -> dict[str, str]:
    """Reference SQL by job name."""
    return {
        "brand_item_counts": BRAND_ITEM_COUNTS_SQL,
        "active_stocked_items": ACTIVE_STOCKED_ITEMS_SQL,
        "stock_rollup": STOCK_ROLLUP_SQL,
        "price_list_pivot": PRICE_LIST_PIVOT_SQL,
        "net_sales_ledger": NET_SALES_LEDGER_SQL,
        "sales_metrics": SALES_METRICS_SQL,
        "purchase_order_stats": PURCHASE_ORDER_STATS_SQL,
        "lead_time_stats": LEAD_TIME_STATS_SQL,
        "customer_name_conflicts": CUSTOMER_NAME_CONFLICTS_SQL,
        "purchase_advice": PURCHASE_ADVICE_SQL,
        "monthly_net_sales": MONTHLY_NET_SALES_SQL,
        "salesperson_ranking": SALESPERSON_RANKING_SQL,
        "customer_ranking": CUSTOMER_RANKING_SQL,
        "forecast_eligibility": ELIGIBILITY_SQL,
        "yearly_net_sales": YEARLY_NET_SALES_SQL,
        "top_customers": TOP_CUSTOMERS_SQL,
        "coverage_targets": COVERAGE_TARGETS_SQL,
        "estimated_sales_value": ESTIMATED_SALES_VALUE_SQL,
        "dense_monthly_series": DENSE_MONTHLY_SERIES_SQL,
        "supply_type": SUPPLY_TYPE_SQL,
        "abc_criticality": ABC_CRITICALITY_SQL,
        "stock_cover": STOCK_COVER_SQL,
        "recent_sales_ratio": RECENT_SALES_RATIO_SQL,
        "net_purchase_ledger": NET_PURCHASE_LEDGER_SQL,
        "purchase_metrics": PURCHASE_METRICS_SQL,
        "item_risk_score": ITEM_RISK_SCORE_SQL,
        "brand_purchase_priority": BRAND_PURCHASE_PRIORITY_SQL,
        "lifecycle_template": LIFECYCLE_TEMPLATE_SQL,
        "item_browser_extract": ITEM_BROWSER_EXTRACT_SQL,
        "invoices_by_salesperson": INVOICES_BY_SALESPERSON_SQL,
        "warehouse_stock_listing": WAREHOUSE_STOCK_LISTING_SQL,
        "series_completeness": SERIES_COMPLETENESS_SQL,
        "holdout_split": HOLDOUT_SPLIT_SQL,
        "unmatched_brand_parameters": UNMATCHED_BRAND_PARAMETERS_SQL,
        "attach_lifecycle": ATTACH_LIFECYCLE_SQL,
    }

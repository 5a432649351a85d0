"""Reference SQL (DuckDB dialect) for the stock and ordering jobs, which tests compare them with."""

from __future__ import annotations

from stockwise.plans.sql import (
    ACTIVE_STOCKED_CTE,
    ADVICE_CTE,
    AS_OF,
    HISTORY_START,
    SALES_LEDGER_CTE,
    STOCK_ROLLUP_CTE,
    WINDOW_START,
    _clean,
    _flag,
)

GOODS_CTE = f"""
goods AS (
  SELECT {_clean('l.item_id')} AS item_id, l.doc_kind, h.doc_date, l.qty
  FROM (SELECT DISTINCT * FROM purchase_lines) l
  JOIN (SELECT DISTINCT doc_kind, doc_id, doc_date FROM purchase_headers WHERE NOT {_flag('cancelled', 'Y')}) h
    USING (doc_kind, doc_id)
)"""

STOCK_HISTORY_SQL = f"""
WITH {SALES_LEDGER_CTE}, {ACTIVE_STOCKED_CTE}, {GOODS_CTE},
moved AS (
  SELECT item_id, last_day(doc_date) AS month, qty AS received, 0 AS returned, 0 AS sold FROM goods WHERE doc_kind = 'receipt'
  UNION ALL SELECT item_id, last_day(doc_date), 0, qty, 0 FROM goods WHERE doc_kind = 'credit_note'
  UNION ALL SELECT item_id, last_day(doc_date), 0, 0, qty FROM ledger
),
today AS (SELECT {_clean('item_id')} AS item_id, sum(on_hand) AS today FROM warehouse_stock GROUP BY 1),
months AS (
  SELECT last_day(CAST(m AS DATE)) AS month FROM generate_series({HISTORY_START}, {AS_OF}, INTERVAL 1 MONTH) t(m)
),
closing AS (
  SELECT a.item_id, g.month,
         coalesce(sum(m.received) FILTER (WHERE m.month = g.month), 0.0) AS received,
         coalesce(sum(m.returned) FILTER (WHERE m.month = g.month), 0.0) AS returned,
         coalesce(sum(m.sold) FILTER (WHERE m.month = g.month), 0.0) AS sold,
         coalesce(any_value(t.today), 0.0)
           - coalesce(sum(m.received - m.returned - m.sold) FILTER (WHERE m.month > g.month), 0.0) AS closing_stock
  FROM active_stocked a CROSS JOIN months g
  LEFT JOIN moved m ON m.item_id = a.item_id AND m.month >= g.month AND m.month <= {AS_OF}
  LEFT JOIN today t ON t.item_id = a.item_id
  GROUP BY 1, 2
)
SELECT *, round(closing_stock, 9) <= 0 AND round(closing_stock - received + returned + sold, 9) <= 0 AS no_stock
FROM closing
"""

STOCK_AGEING_SQL = f"""
WITH {STOCK_ROLLUP_CTE}, {GOODS_CTE},
received AS (
  SELECT item_id, doc_date AS receipt_date, sum(qty) AS received FROM goods
  WHERE doc_kind = 'receipt' AND qty > 0 AND doc_date <= {AS_OF} GROUP BY 1, 2
),
upto AS (
  SELECT *, sum(received) OVER (PARTITION BY item_id ORDER BY receipt_date DESC) AS so_far FROM received
),
parts AS (
  SELECT s.item_id, u.receipt_date, least(s.on_hand, u.so_far) - least(s.on_hand, u.so_far - u.received) AS qty, s.avg_cost
  FROM stock s JOIN upto u USING (item_id)
  UNION ALL
  SELECT s.item_id, NULL, s.on_hand - least(s.on_hand, coalesce(max(u.so_far), 0)), any_value(s.avg_cost)
  FROM stock s LEFT JOIN upto u USING (item_id) GROUP BY s.item_id, s.on_hand
)
SELECT item_id, receipt_date, qty, date_diff('day', receipt_date, {AS_OF}) AS age_days, qty * avg_cost AS value
FROM parts WHERE round(qty, 9) > 0
"""

VISIT_OUTCOMES_SQL = f"""
WITH {SALES_LEDGER_CTE},
visits AS (
  SELECT min(visit_id) AS visit_id, {_clean('salesperson')} AS salesperson, {_clean('customer')} AS customer,
         visit_date, {_clean('product')} AS product
  FROM (SELECT * REPLACE (CASE WHEN needs_follow_up THEN follow_up_date END AS follow_up_date) FROM visit_log)
  WHERE regexp_matches(comment, '[^\\s\\p{{Z}}\\x{{FEFF}}]') AND visit_date BETWEEN {HISTORY_START} AND {AS_OF}
  GROUP BY ALL
),
invoices AS (
  SELECT doc_uid, {_clean('customer_name')} AS customer, doc_date FROM ledger WHERE doc_kind = 'invoice' GROUP BY ALL
),
owner AS (
  SELECT i.doc_uid, i.doc_date, arg_max(v.visit_id, (v.visit_date, v.visit_id)) AS visit_id
  FROM invoices i JOIN visits v ON v.customer = i.customer AND v.visit_date <= i.doc_date
  GROUP BY 1, 2
)
SELECT v.visit_id, v.salesperson, v.customer, v.visit_date,
       (SELECT count(*) FROM owner o WHERE o.visit_id = v.visit_id) AS invoices,
       (SELECT date_diff('day', v.visit_date, min(o.doc_date)) FROM owner o WHERE o.visit_id = v.visit_id) AS days_to_sale,
       CASE WHEN v.product IN (SELECT {_clean('item_id')} FROM articles) THEN coalesce((
         SELECT sum(l.qty) FROM ledger l JOIN owner o USING (doc_uid) WHERE o.visit_id = v.visit_id AND l.item_id = v.product
       ), 0.0) END AS product_qty
FROM visits v
"""

ONE_OFF_DEMAND_CHECK_SQL = f"""
WITH {ADVICE_CTE},
invoices AS (
  SELECT item_id, doc_uid, any_value(customer_id) AS customer_id, sum(qty) AS invoice_qty
  FROM ledger WHERE doc_kind = 'invoice' AND doc_date BETWEEN {WINDOW_START} AND {AS_OF} GROUP BY 1, 2
),
largest AS (
  SELECT * FROM invoices
  QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY round(invoice_qty, 9) DESC, doc_uid) = 1
),
rates AS (
  SELECT *, (units_window - invoice_qty) / 24.0 AS d_without FROM decided JOIN largest USING (item_id)
),
levels AS (
  SELECT *, d_without * (coalesce(mean_days, 0) / 30.0 + 0.5) AS low, d_without * (coverage + 0.5) AS high FROM rates
),
again AS (
  SELECT *,
    CASE WHEN round(available, 9) <= round(low, 9) THEN greatest(0.0, high - available) ELSE 0.0 END AS suggested_qty_without,
    CASE WHEN round(d_without, 9) = 0 THEN 'no_sales'
         WHEN round(available, 9) <= 0 THEN 'urgent_no_stock'
         WHEN round(available, 9) <= round(low, 9) THEN 'urgent_reorder'
         WHEN round(d_without, 9) > 0 AND round((available - low) / d_without, 9) BETWEEN 1e-9 AND 2 THEN 'evaluate'
         WHEN round(d_without, 9) > 0 AND round(on_hand / d_without, 9) > round(coverage + 0.5, 9) THEN 'overstock'
         ELSE 'not_yet' END AS decision_without
  FROM levels
)
SELECT item_id, doc_uid, customer_id, invoice_qty, d, d_without, decision, decision_without, suggested_qty, suggested_qty_without
FROM again WHERE decision <> decision_without
"""


def stock_reference_sql() -> dict[str, str]:
    """Reference SQL by job name."""
    return {
        "one_off_demand_check": ONE_OFF_DEMAND_CHECK_SQL,
        "stock_history": STOCK_HISTORY_SQL,
        "stock_ageing": STOCK_AGEING_SQL,
        "visit_outcomes": VISIT_OUTCOMES_SQL,
    }

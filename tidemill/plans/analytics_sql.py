"""DuckDB reference queries for the exact (non-approximate) reports in `analytics`."""

from tidemill.plans.sql_parts import day_window

DAILY_METRICS = f"""
SELECT {day_window("order_date")}, count(*) AS order_count, sum(total_amount) AS total_sales
FROM db_orders GROUP BY order_date
"""

ROLLING_SALES = """
WITH calendar AS (
    SELECT min(order_date) + unnest(range(max(order_date) - min(order_date) + 1))::INT AS order_date FROM db_orders
), days AS (
    SELECT order_date, count(order_id) AS order_count, coalesce(sum(total_amount), 0) AS total_sales
    FROM calendar LEFT JOIN db_orders USING (order_date) GROUP BY order_date
)
SELECT *, (sum(order_count) OVER week)::BIGINT AS orders_7d, sum(total_sales) OVER week AS sales_7d,
       sum(total_sales) OVER (ORDER BY order_date) AS running_sales
FROM days WINDOW week AS (ORDER BY order_date ROWS 6 PRECEDING)
"""

CATEGORY_ROLLUP = """
SELECT ['month_category', 'month', 'category', 'total'][grouping(order_month, category) + 1] AS grain,
       order_month, category, count(DISTINCT order_id) AS order_count, count(DISTINCT customer_id) AS buyer_count,
       sum(quantity)::BIGINT AS units, sum(i.price * quantity) AS revenue
FROM db_order_items i
JOIN (SELECT *, date_trunc('month', order_date)::DATE AS order_month FROM db_orders) USING (order_id)
JOIN db_products USING (product_id)
GROUP BY CUBE (order_month, category) HAVING count(*) > 0
"""

BEST_SELLERS = """
SELECT category, row_number() OVER (PARTITION BY category ORDER BY units DESC, product_id)::INT AS sales_rank,
       product_id, name, units, revenue
FROM db_products JOIN (
    SELECT product_id, sum(quantity)::BIGINT AS units, sum(price * quantity) AS revenue
    FROM db_order_items GROUP BY product_id
) USING (product_id)
QUALIFY sales_rank <= 5
"""

VALUE_SCORES = """
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER ())::INT AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY spend_cents) - 1) // count(*) OVER ())::INT AS spend_score
FROM (
    SELECT customer_id, ((SELECT max(order_date) FROM db_orders) - max(order_date))::INT AS recency_days,
           count(*) AS order_count, sum(round(total_amount * 100)::BIGINT)::BIGINT AS spend_cents
    FROM db_orders GROUP BY customer_id
)
"""

RETENTION_BY_COHORT = """
WITH cohorts AS (
    SELECT customer_id, date_trunc('month', registration_date)::DATE AS cohort_month,
           count(*) OVER (PARTITION BY date_trunc('month', registration_date)) AS cohort_size
    FROM db_customers
)
SELECT cohort_month, date_diff('month', cohort_month, order_date)::INT AS month_offset, cohort_size,
       count(DISTINCT customer_id) AS active_customers, count(DISTINCT customer_id) / cohort_size AS retention,
       sum(total_amount) AS total_sales
FROM cohorts JOIN db_orders USING (customer_id) WHERE order_date >= cohort_month
GROUP BY cohort_month, month_offset, cohort_size
"""

_BASKETS_CTE = "baskets AS (SELECT DISTINCT order_id, product_id FROM db_order_items)"

FREQUENT_PAIRS = f"""
WITH {_BASKETS_CTE}, counted AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS support FROM baskets)
SELECT *, pair_orders / orders_a AS confidence_ab, pair_orders / orders_b AS confidence_ba,
       pair_orders * (SELECT count(DISTINCT order_id) FROM baskets) / (orders_a * orders_b) AS lift
FROM (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_orders,
           a.support AS orders_a, b.support AS orders_b
    FROM counted a JOIN counted b ON a.order_id = b.order_id AND a.product_id < b.product_id
    GROUP BY ALL
)
WHERE pair_orders >= 3
"""

COPURCHASE_RANK = f"""
WITH RECURSIVE {_BASKETS_CTE}, links AS (
    SELECT a.product_id, b.product_id AS target, count(*) / sum(count(*)) OVER (PARTITION BY a.product_id) AS share
    FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id <> b.product_id
    GROUP BY a.product_id, b.product_id
), nodes AS (
    SELECT product_id, count(*) AS neighbour_count, count(*) OVER () AS n FROM links GROUP BY product_id
), scores(iteration, product_id, n, score) AS (
    SELECT 0, product_id, n, 1 / n FROM nodes
    UNION ALL
    SELECT iteration + 1, target, n, 0.15 / n + 0.85 * sum(score * share)
    FROM scores JOIN links USING (product_id) WHERE iteration < 20 GROUP BY iteration, target, n
)
SELECT product_id, neighbour_count, score FROM nodes JOIN scores USING (product_id) WHERE iteration = 20
"""

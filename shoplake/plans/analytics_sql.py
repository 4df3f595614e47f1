"""History and analytic results written as plain SQL (DuckDB dialect), for cross-checks."""

from shoplake.plans.layers_sql import SILVER_CTES, title_sql


def _current(table: str, key: str, attrs: list[str]) -> str:
    order = ", ".join(f"{a} DESC NULLS LAST" for a in attrs)
    struct = ", ".join(f"'{a}': {a}" for a in attrs)
    cols = ", ".join(attrs)
    return f"""
WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY {key} ORDER BY batch_date DESC, source_file DESC NULLS LAST, {order}) AS rn
    FROM {table} WHERE {key} IS NOT NULL
),
versions AS (
    SELECT {key}, count(DISTINCT {{{struct}}}) AS versions FROM {table}
    WHERE {key} IS NOT NULL GROUP BY {key}
)
SELECT r.{key}, {", ".join("r." + a for a in attrs)}, r.batch_date, CAST(v.versions AS BIGINT) AS versions
FROM ranked r JOIN versions v USING ({key}) WHERE rn = 1
"""


CUSTOMER_CURRENT_STATE_SQL = _current("bronze_customers", "customer_id", ["name", "country", "email"])
PRODUCT_CURRENT_STATE_SQL = _current("bronze_products", "product_id", ["name", "category", "price"])

SALES_LATEST_VERSION_SQL = """
WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY sale_id ORDER BY batch_date DESC, source_file DESC NULLS LAST,
        customer_id DESC NULLS LAST, product_id DESC NULLS LAST, quantity DESC NULLS LAST,
        sale_date DESC NULLS LAST) AS rn,
        count(*) OVER (PARTITION BY sale_id) AS copies
    FROM bronze_sales WHERE sale_id IS NOT NULL
),
versions AS (
    SELECT sale_id, count(DISTINCT {'c': customer_id, 'p': product_id, 'q': quantity, 'd': sale_date})
        AS versions
    FROM bronze_sales WHERE sale_id IS NOT NULL GROUP BY sale_id
)
SELECT sale_id, customer_id, product_id, quantity, sale_date, batch_date,
       CAST(copies AS BIGINT) AS copies, CAST(versions AS BIGINT) AS versions
FROM ranked JOIN versions USING (sale_id) WHERE rn = 1
"""

CUSTOMER_HISTORY_SQL = """
WITH per_batch AS (
    SELECT customer_id, batch_date, name, country, email FROM (
        SELECT *, row_number() OVER (
            PARTITION BY customer_id, batch_date
            ORDER BY source_file DESC NULLS LAST, name DESC NULLS LAST, country DESC NULLS LAST,
                     email DESC NULLS LAST) AS rn
        FROM bronze_customers WHERE customer_id IS NOT NULL
    ) WHERE rn = 1
),
marked AS (
    SELECT *, lag({'n': name, 'c': country, 'e': email}) OVER (
        PARTITION BY customer_id ORDER BY batch_date) AS prev
    FROM per_batch
),
starts AS (
    SELECT * FROM marked
    WHERE prev IS NULL OR prev IS DISTINCT FROM {'n': name, 'c': country, 'e': email}
)
SELECT customer_id, name, country, email, batch_date AS valid_from,
       lead(batch_date) OVER (PARTITION BY customer_id ORDER BY batch_date) AS valid_to,
       lead(batch_date) OVER (PARTITION BY customer_id ORDER BY batch_date) IS NULL AS is_current
FROM starts
"""

PRICE_CHANGE_HISTORY_SQL = """
WITH batch_price AS (
    SELECT product_id, batch_date, min(price) AS new_price FROM bronze_products
    WHERE product_id IS NOT NULL AND price IS NOT NULL AND NOT isnan(price)
    GROUP BY product_id, batch_date
),
with_old AS (
    SELECT *, lag(new_price) OVER (PARTITION BY product_id ORDER BY batch_date) AS old_price
    FROM batch_price
)
SELECT product_id, batch_date, old_price, new_price,
       CASE WHEN old_price <> 0 THEN 100.0 * (new_price - old_price) / old_price END AS change_pct
FROM with_old WHERE old_price IS NOT NULL AND old_price <> new_price
"""

REVENUE_ROLLUP_SQL = SILVER_CTES + """
SELECT CASE grouping_id(country, category) WHEN 0 THEN 'detail' WHEN 1 THEN 'country' ELSE 'total' END
           AS level,
       country, category, sum(total_amount) AS revenue, CAST(sum(quantity) AS BIGINT) AS units
FROM sales_enriched GROUP BY ROLLUP (country, category)
"""

MONTHLY_CATEGORY_REVENUE_SQL = SILVER_CTES + "SELECT category, " + ", ".join(
    f"sum(total_amount) FILTER (WHERE month(sale_date) = {m}) AS m{m:02d}" for m in range(1, 13)
) + " FROM sales_enriched WHERE year(sale_date) = 2025 GROUP BY category"

ROLLING_REVENUE_BY_COUNTRY_SQL = SILVER_CTES + """
, daily AS (
    SELECT country, sale_date, sum(total_amount) AS revenue_day FROM sales_enriched
    WHERE sale_date IS NOT NULL GROUP BY country, sale_date
)
SELECT country, sale_date, revenue_day,
       sum(revenue_day) OVER (PARTITION BY country ORDER BY sale_date
                              RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS revenue_7d
FROM daily
"""

CUSTOMER_RFM_SCORES_SQL = SILVER_CTES + """
, per_customer AS (
    SELECT customer_id, CAST(DATE '2025-12-31' - max(sale_date) AS INTEGER) AS recency_days,
           CAST(count(DISTINCT sale_id) AS BIGINT) AS frequency,
           coalesce(sum(total_amount), 0) AS monetary
    FROM sales_enriched GROUP BY customer_id
),
n AS (SELECT count(*) AS n FROM per_customer),
scored AS (
    SELECT p.*,
        CASE WHEN p.recency_days IS NULL THEN 0 ELSE
            (SELECT count(*) FROM per_customer q WHERE q.recency_days IS NULL OR q.recency_days > p.recency_days)
        END AS r_worse,
        (SELECT count(*) FROM per_customer q WHERE q.frequency < p.frequency) AS f_worse,
        (SELECT count(*) FROM per_customer q WHERE q.monetary < p.monetary) AS m_worse
    FROM per_customer p
)
SELECT customer_id, recency_days, frequency, monetary,
       CAST(1 + floor(5 * r_worse / n) AS INTEGER) AS r_score,
       CAST(1 + floor(5 * f_worse / n) AS INTEGER) AS f_score,
       CAST(1 + floor(5 * m_worse / n) AS INTEGER) AS m_score,
       CAST(CAST(1 + floor(5 * r_worse / n) AS INTEGER) AS VARCHAR)
         || CAST(CAST(1 + floor(5 * f_worse / n) AS INTEGER) AS VARCHAR)
         || CAST(CAST(1 + floor(5 * m_worse / n) AS INTEGER) AS VARCHAR) AS rfm
FROM scored, n
"""

MONTHLY_COHORT_RETENTION_SQL = SILVER_CTES + """
, active AS (
    SELECT DISTINCT customer_id, date_trunc('month', sale_date)::DATE AS month
    FROM sales_enriched WHERE sale_date IS NOT NULL
),
cohorts AS (SELECT customer_id, min(month) AS cohort_month FROM active GROUP BY 1),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY 1),
counts AS (
    SELECT c.cohort_month, CAST(datediff('month', c.cohort_month, a.month) AS INTEGER) AS month_offset,
           count(*) AS active_customers
    FROM active a JOIN cohorts c USING (customer_id) GROUP BY 1, 2
)
SELECT cohort_month, month_offset, CAST(active_customers AS BIGINT) AS active_customers,
       CAST(cohort_size AS BIGINT) AS cohort_size, active_customers / cohort_size AS retention
FROM counts JOIN sizes USING (cohort_month)
"""

PURCHASE_GAPS_SQL = SILVER_CTES + """
, days AS (SELECT DISTINCT customer_id, sale_date FROM sales_enriched WHERE sale_date IS NOT NULL),
gaps AS (
    SELECT *, sale_date - lag(sale_date) OVER (PARTITION BY customer_id ORDER BY sale_date) AS gap FROM days
)
SELECT customer_id, CAST(count(*) AS BIGINT) AS purchase_days, min(sale_date) AS first_date,
       max(sale_date) AS last_date, avg(gap) AS mean_gap_days, CAST(max(gap) AS INTEGER) AS max_gap_days
FROM gaps GROUP BY customer_id
"""

_BASKETS = SILVER_CTES + """
, items AS (
    SELECT DISTINCT customer_id, sale_date, product_name AS item FROM sales_enriched
    WHERE sale_date IS NOT NULL AND product_name IS NOT NULL
)
"""

PRODUCT_PAIR_COUNTS_SQL = _BASKETS + """
SELECT a.item AS product_a, b.item AS product_b, CAST(count(*) AS BIGINT) AS baskets
FROM items a JOIN items b ON a.customer_id = b.customer_id AND a.sale_date = b.sale_date AND a.item < b.item
GROUP BY 1, 2
"""

FREQUENT_PRODUCT_SETS_SQL = _BASKETS + """
, singles AS (SELECT item, count(*) AS support FROM items GROUP BY item HAVING count(*) >= 20),
pairs AS (
    SELECT a.item AS a, b.item AS b, count(*) AS support
    FROM items a JOIN items b ON a.customer_id = b.customer_id AND a.sale_date = b.sale_date AND a.item < b.item
    GROUP BY 1, 2 HAVING count(*) >= 20
),
triples AS (
    SELECT a.item AS a, b.item AS b, c.item AS c, count(*) AS support
    FROM items a
    JOIN items b ON a.customer_id = b.customer_id AND a.sale_date = b.sale_date AND a.item < b.item
    JOIN items c ON a.customer_id = c.customer_id AND a.sale_date = c.sale_date AND b.item < c.item
    GROUP BY 1, 2, 3 HAVING count(*) >= 20
)
SELECT [item] AS items, 1 AS size, CAST(support AS BIGINT) AS support FROM singles
UNION ALL SELECT [a, b], 2, CAST(support AS BIGINT) FROM pairs
UNION ALL SELECT [a, b, c], 3, CAST(support AS BIGINT) FROM triples
"""

# Every sale's candidate records, the best of its day first: the latest not after it, else the earliest.
_OF_THE_DAY = "(r.batch_date <= day) DESC, abs(r.batch_date - day), r.source_file DESC"
ENRICH_SALES_POINT_IN_TIME_SQL = f"""
WITH sales AS (
    SELECT *, coalesce(sale_date, batch_date) AS day FROM bronze_sales WHERE sale_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY batch_date DESC, source_file DESC, customer_id DESC NULLS LAST,
        product_id DESC NULLS LAST, quantity DESC NULLS LAST, sale_date DESC NULLS LAST) = 1
),
buyers AS (
    SELECT customer_id, {title_sql("trim(name, ' ')")} AS name, upper(trim(country, ' ')) AS country,
           lower(trim(email, ' ')) AS email, batch_date, source_file
    FROM bronze_customers WHERE customer_id IS NOT NULL AND email IS NOT NULL
),
items AS (
    SELECT product_id, {title_sql("trim(name, ' ')")} AS name, {title_sql("trim(category, ' ')")} AS category,
           CAST(round(CAST(CAST(price AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS price, batch_date, source_file
    FROM bronze_products WHERE product_id IS NOT NULL AND price > 0 AND NOT isnan(price)
),
buyer AS (
    SELECT sale_id, r.name AS customer_name, r.country FROM sales JOIN buyers r USING (customer_id)
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY {_OF_THE_DAY}, r.name DESC NULLS LAST,
        r.country DESC NULLS LAST, r.email DESC) = 1
),
item AS (
    SELECT sale_id, r.name AS product_name, r.category, r.price FROM sales JOIN items r USING (product_id)
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY {_OF_THE_DAY}, r.name DESC NULLS LAST,
        r.category DESC NULLS LAST, r.price DESC) = 1
)
SELECT sale_id, sale_date, customer_id, customer_name, country, product_id, product_name, category, quantity,
       quantity * price AS total_amount
FROM sales JOIN buyer USING (sale_id) JOIN item USING (sale_id)
"""

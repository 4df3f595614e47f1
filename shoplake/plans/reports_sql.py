"""The monitoring and audit reports written as plain SQL (DuckDB dialect)."""

from shoplake.plans.layers_sql import SILVER_CTES

EMAIL = r"^[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}$"

_PROFILE_COLUMNS = {
    "bronze_customers": ["customer_id", "name", "country", "email", "batch_date", "source_file"],
    "bronze_products": ["product_id", "name", "category", "price", "batch_date", "source_file"],
    "bronze_sales": [
        "sale_id", "customer_id", "product_id", "quantity", "sale_date", "batch_date", "source_file",
    ],
}

COLUMN_NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST(count(*) AS BIGINT) AS row_count, "
    f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS null_count, "
    f"CASE WHEN count(*) = 0 THEN 0.0 ELSE count(*) FILTER (WHERE {c} IS NULL) / count(*) END "
    f"AS null_fraction FROM {t}"
    for t, cols in _PROFILE_COLUMNS.items()
    for c in cols
)


def _dups(table: str, key: str, others: list[str]) -> str:
    struct = ", ".join(f"'{c}': {c}" for c in others)
    return (
        f"SELECT '{table}' AS table_name, CAST({key} AS BIGINT) AS key_value, "
        f"CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT {{{struct}}}) AS BIGINT) AS versions, "
        f"CAST(count(DISTINCT batch_date) AS BIGINT) AS batches "
        f"FROM {table} WHERE {key} IS NOT NULL GROUP BY {key} HAVING count(*) >= 2"
    )


DUPLICATE_KEY_REPORT_SQL = "\nUNION ALL\n".join(
    [
        _dups("bronze_customers", "customer_id", ["name", "country", "email"]),
        _dups("bronze_products", "product_id", ["name", "category", "price"]),
        _dups("bronze_sales", "sale_id", ["customer_id", "product_id", "quantity", "sale_date"]),
    ]
)

INVALID_EMAIL_ROWS_SQL = f"""
SELECT *, CASE WHEN email IS NULL THEN 'missing'
               WHEN regexp_full_match(trim(email, ' '), '{EMAIL}') THEN 'padded'
               ELSE 'malformed' END AS reason
FROM bronze_customers
WHERE email IS NULL OR NOT regexp_full_match(email, '{EMAIL}')
"""

PRODUCT_RULE_VIOLATIONS_SQL = """
WITH flagged AS (
    SELECT *,
           price IS NOT NULL AND NOT isnan(price) AND (price < 0 OR price > 10000) AS price_bad,
           category IS NOT NULL
               AND category NOT IN ('Electronics', 'Clothing', 'Sports', 'Home', 'Books') AS category_bad
    FROM bronze_products
)
SELECT product_id, name, category, price, batch_date, source_file,
       list_filter([CASE WHEN price_bad THEN 'price_between' END,
                    CASE WHEN category_bad THEN 'category_in_set' END], lambda x: x IS NOT NULL)
           AS failed_rules
FROM flagged WHERE price_bad OR category_bad
"""

EMAIL_DOMAIN_COUNTS_SQL = SILVER_CTES + """
SELECT CASE WHEN strpos(email, '@') > 0 AND regexp_extract(email, '@([^@]*)$', 1) <> ''
            THEN regexp_extract(email, '@([^@]*)$', 1) END AS domain,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS customers,
       CAST(count(*) AS BIGINT) AS rows
FROM customers_clean GROUP BY 1
"""

COUNTRY_SPELLING_VARIANTS_SQL = """
SELECT upper(trim(country, ' ')) AS country, list_sort(list(DISTINCT country)) AS variants,
       CAST(count(DISTINCT country) AS BIGINT) AS variant_count, CAST(count(*) AS BIGINT) AS rows
FROM bronze_customers WHERE country IS NOT NULL GROUP BY 1
"""

MERGED_PRODUCT_NAMES_SQL = SILVER_CTES + """
SELECT name, category, CAST(count(DISTINCT product_id) AS BIGINT) AS product_ids,
       min(price) AS min_price, max(price) AS max_price
FROM products_clean GROUP BY name, category HAVING count(DISTINCT product_id) >= 2
"""

ZERO_PRICE_PRODUCTS_SQL = SILVER_CTES + """
SELECT c.product_id, c.name, c.category, c.price, min(b.price) AS raw_price
FROM products_clean c
JOIN bronze_products b
  ON b.product_id = c.product_id AND b.price > 0 AND NOT isnan(b.price)
 AND CAST(round(CAST(CAST(b.price AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) = c.price
WHERE c.price <= 0
GROUP BY c.product_id, c.name, c.category, c.price
"""

_TRACE = SILVER_CTES + """
, cversions AS (SELECT customer_id, count(*) AS n FROM customers_clean GROUP BY 1),
pversions AS (SELECT product_id, count(*) AS n FROM products_clean GROUP BY 1),
traced AS (
    SELECT s.*,
           EXISTS (SELECT 1 FROM bronze_customers b WHERE b.customer_id = s.customer_id) AS customer_known,
           coalesce((SELECT n FROM cversions v WHERE v.customer_id = s.customer_id), 0) AS cv,
           EXISTS (SELECT 1 FROM bronze_products b WHERE b.product_id = s.product_id) AS product_known,
           coalesce((SELECT n FROM pversions v WHERE v.product_id = s.product_id), 0) AS pv
    FROM bronze_sales s
),
yielded AS (
    SELECT *, sale_id IS NOT NULL AND cv > 0 AND pv > 0 AS reaches,
           CASE WHEN sale_id IS NOT NULL AND cv > 0 AND pv > 0 THEN cv * pv ELSE 0 END AS enriched_rows
    FROM traced
)
"""

VANISHED_SALES_SQL = _TRACE + """
SELECT sale_id, customer_id, product_id, batch_date, source_file,
       CASE WHEN sale_id IS NULL THEN 'no_sale_id'
            WHEN customer_id IS NULL OR NOT customer_known THEN 'customer_unknown'
            WHEN cv = 0 THEN 'customer_cleaned'
            WHEN product_id IS NULL OR NOT product_known THEN 'product_unknown'
            ELSE 'product_cleaned' END AS reason
FROM yielded WHERE NOT reaches
"""

BATCH_RECONCILIATION_SQL = _TRACE + """
SELECT batch_date, CAST(count(*) AS BIGINT) AS raw_rows,
       CAST(count(*) FILTER (WHERE reaches) AS BIGINT) AS reached_rows,
       CAST(count(*) FILTER (WHERE NOT reaches) AS BIGINT) AS vanished_rows,
       CAST(sum(enriched_rows) AS BIGINT) AS enriched_rows
FROM yielded GROUP BY batch_date
"""

SALE_FANOUT_AUDIT_SQL = _TRACE + """
SELECT sale_id, CAST(count(*) AS BIGINT) AS raw_rows, CAST(sum(enriched_rows) AS BIGINT) AS enriched_rows,
       CAST(max(cv) AS BIGINT) AS customer_versions, CAST(max(pv) AS BIGINT) AS product_versions
FROM yielded WHERE reaches GROUP BY sale_id HAVING sum(enriched_rows) > count(*)
"""

LATE_SALES_REPORT_SQL = """
SELECT batch_date, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE sale_date IS NULL) AS BIGINT) AS undated_rows,
       CAST(count(*) FILTER (WHERE batch_date - sale_date > 1) AS BIGINT) AS late_rows,
       CAST(count(*) FILTER (WHERE sale_date > batch_date) AS BIGINT) AS future_rows,
       CAST(max(batch_date - sale_date) AS INTEGER) AS max_delay_days
FROM bronze_sales GROUP BY batch_date
"""

GOLD_REVENUE_RECONCILIATION_SQL = SILVER_CTES + """
, totals AS (
    SELECT coalesce((SELECT sum(total_amount) FROM sales_enriched), 0) AS enriched_total,
           coalesce((SELECT sum(total_sales) FROM sales_by_country), 0) AS by_country_total,
           coalesce((SELECT sum(total_revenue) FROM top_products), 0) AS by_product_total,
           coalesce((SELECT sum(total_spent) FROM client_activity), 0) AS by_client_total
)
SELECT *, abs(by_country_total - enriched_total) > 1e-6 * abs(enriched_total)
       OR abs(by_product_total - enriched_total) > 1e-6 * abs(enriched_total)
       OR abs(by_client_total - enriched_total) > 1e-6 * abs(enriched_total) AS inflated
FROM totals
"""

LAYER_ROW_COUNTS_SQL = SILVER_CTES + "\nUNION ALL\n".join(
    f"SELECT '{layer}' AS layer, '{name}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM {table}"
    for layer, name, table in [
        ("bronze", "customers", "bronze_customers"),
        ("bronze", "products", "bronze_products"),
        ("bronze", "sales", "bronze_sales"),
        ("silver", "customers_clean", "customers_clean"),
        ("silver", "products_clean", "products_clean"),
        ("silver", "sales_enriched", "sales_enriched"),
        ("gold", "sales_by_country", "sales_by_country"),
        ("gold", "top_products", "top_products"),
        ("gold", "client_activity", "client_activity"),
    ]
)

DAILY_REVENUE_SQL = SILVER_CTES + """
SELECT sale_date, sum(total_amount) AS revenue, CAST(sum(quantity) AS BIGINT) AS units,
       CAST(count(DISTINCT sale_id) AS BIGINT) AS sales, CAST(count(DISTINCT customer_id) AS BIGINT) AS buyers
FROM sales_enriched GROUP BY sale_date
"""

TOP_PRODUCTS_PER_CATEGORY_SQL = SILVER_CTES + """
SELECT category, name, total_revenue, total_quantity_sold, rank FROM (
    SELECT *, CAST(rank() OVER (PARTITION BY category ORDER BY total_revenue DESC) AS INTEGER) AS rank
    FROM top_products WHERE total_revenue IS NOT NULL
) WHERE rank <= 10
"""

TOP_CUSTOMERS_BY_SPEND_SQL = SILVER_CTES + """
SELECT customer_id, name, country, total_spent, number_of_purchases, rank FROM (
    SELECT *, CAST(rank() OVER (ORDER BY total_spent DESC) AS INTEGER) AS rank
    FROM client_activity WHERE total_spent IS NOT NULL
) WHERE rank <= 100
"""

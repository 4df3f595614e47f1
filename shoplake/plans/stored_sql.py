"""Results of the jobs on stored tables written as plain SQL (DuckDB dialect), for cross-checks."""

ANONYMISE_INACTIVE_CUSTOMERS_SQL = """
SELECT customer_id, CASE WHEN anonymised THEN NULL ELSE name END AS name, country,
       CASE WHEN anonymised AND email IS NOT NULL THEN '' ELSE email END AS email, batch_date, source_file, anonymised
FROM (
    SELECT *, DATE '2025-12-28' - greatest(
        CASE WHEN customer_id IS NULL THEN batch_date ELSE max(batch_date) OVER (PARTITION BY customer_id) END,
        (SELECT max(sale_date) FROM bronze_sales s WHERE s.customer_id = c.customer_id)) > 180 AS anonymised
    FROM bronze_customers c
)
"""

"""The rule-suite results written as plain SQL (DuckDB dialect), for cross-checks."""

from shoplake.plans.layers_sql import SILVER_CTES

EMAIL = r"^[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}$"


def _rule(suite: str, rule: str, column: str, table: str, bad: str) -> str:
    return (
        f"SELECT '{suite}' AS suite, '{rule}' AS rule, '{column}' AS column_name, "
        f"CAST((SELECT count(*) FROM {table}) AS BIGINT) AS row_count, "
        f"CAST((SELECT count(*) FROM {table} WHERE {bad}) AS BIGINT) AS unexpected_count"
    )


def _unique(suite: str, column: str, table: str) -> str:
    return (
        f"SELECT '{suite}' AS suite, 'unique' AS rule, '{column}' AS column_name, "
        f"CAST((SELECT count(*) FROM {table}) AS BIGINT) AS row_count, "
        f"CAST(coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM {table} "
        f"WHERE {column} IS NOT NULL GROUP BY {column} HAVING count(*) > 1)), 0) AS BIGINT) "
        f"AS unexpected_count"
    )


def _between(column: str, lo, hi) -> str:
    outside = []
    if lo is not None:
        outside.append(f"{column} < {lo}")
    if hi is not None:
        outside.append(f"{column} > {hi}")
    return f"{column} IS NOT NULL AND NOT isnan(CAST({column} AS DOUBLE)) AND ({' OR '.join(outside)})"


CUSTOMERS_RULES = [
    _unique("customers_bronze", "customer_id", "bronze_customers"),
    _rule("customers_bronze", "not_null", "customer_id", "bronze_customers", "customer_id IS NULL"),
    _rule("customers_bronze", "not_null", "name", "bronze_customers", "name IS NULL"),
    _rule(
        "customers_bronze", "matches_regex", "email", "bronze_customers",
        f"email IS NOT NULL AND NOT regexp_full_match(email, '{EMAIL}')",
    ),
]
PRODUCTS_RULES = [
    _rule("products_bronze", "between", "price", "bronze_products", _between("price", 0, 10000)),
    _rule(
        "products_bronze", "in_set", "category", "bronze_products",
        "category IS NOT NULL AND category NOT IN ('Electronics', 'Clothing', 'Sports', 'Home', 'Books')",
    ),
]
ENRICHED_RULES = [
    _rule("sales_enriched_silver", "not_null", c, "sales_enriched", f"{c} IS NULL")
    for c in ("sale_id", "customer_id", "product_id", "total_amount")
] + [
    _rule("sales_enriched_silver", "between", "total_amount", "sales_enriched", _between("total_amount", 0, None)),
    _rule("sales_enriched_silver", "between", "quantity", "sales_enriched", _between("quantity", 1, 100)),
]
GOLD_RULES = [
    _rule("sales_by_country_gold", "between", "total_sales", "sales_by_country", _between("total_sales", 0, None)),
    _rule(
        "sales_by_country_gold", "between", "number_of_customers", "sales_by_country",
        _between("number_of_customers", 1, None),
    ),
]


def _suite(rules) -> str:
    body = "\nUNION ALL\n".join(rules)
    return f"SELECT *, unexpected_count = 0 AS success FROM ({body})"


VALIDATE_CUSTOMERS_BRONZE_SQL = _suite(CUSTOMERS_RULES)
VALIDATE_PRODUCTS_BRONZE_SQL = _suite(PRODUCTS_RULES)
VALIDATE_SALES_ENRICHED_SQL = SILVER_CTES + _suite(ENRICHED_RULES)
VALIDATE_SALES_BY_COUNTRY_SQL = SILVER_CTES + _suite(GOLD_RULES)
VALIDATE_RULE_SUITES_SQL = SILVER_CTES + _suite(CUSTOMERS_RULES + PRODUCTS_RULES + ENRICHED_RULES + GOLD_RULES)
VALIDATION_SUMMARY_SQL = SILVER_CTES + f"""
, results AS ({_suite(CUSTOMERS_RULES + PRODUCTS_RULES + ENRICHED_RULES + GOLD_RULES)}),
suites AS (SELECT suite, bool_and(success) AS ok FROM results GROUP BY suite)
SELECT CAST(count(*) AS BIGINT) AS total_validations,
       CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS successful_validations,
       CAST(count(*) FILTER (WHERE NOT ok) AS BIGINT) AS failed_validations,
       coalesce(list_sort(list(suite) FILTER (WHERE NOT ok)), []::VARCHAR[]) AS failed_suites
FROM suites
"""

VALIDATION_HISTORY_READ_SQL = """
WITH numbered AS (
    SELECT run_id, row_number() OVER (ORDER BY min(validated_at), run_id) AS round_no
    FROM validation_results GROUP BY run_id
),
failed AS (
    SELECT DISTINCT run_id, suite FROM validation_results WHERE success IS DISTINCT FROM true
)
SELECT DISTINCT round_no, r.run_id, validated_at, r.suite, rule, column_name, row_count, unexpected_count, success,
       f.run_id IS NULL AS suite_success
FROM validation_results r JOIN numbered USING (run_id)
LEFT JOIN failed f ON f.run_id = r.run_id AND f.suite = r.suite
"""

"""Landing-zone routing and file reports written as plain SQL (DuckDB dialect)."""

_ROUTED = """
WITH routed AS (
    SELECT file_path, arrived_at, body,
           nullif(regexp_extract(file_path, '^raw/(customers|products|sales)/', 1), '') AS entity,
           try_strptime(nullif(regexp_extract(file_path, 'batch_date=(\\d{4}-\\d{2}-\\d{2})', 1), ''),
                        '%Y-%m-%d')::DATE AS batch_date
    FROM landed_files
)
"""

LANDING_ROUTING_SQL = _ROUTED + """
SELECT file_path, arrived_at, entity, batch_date, entity IS NOT NULL AS routed FROM routed
"""

OUT_OF_ORDER_FILES_SQL = _ROUTED + """
, dated AS (SELECT * FROM routed WHERE entity IS NOT NULL AND batch_date IS NOT NULL)
SELECT f.file_path, f.entity, f.batch_date, f.arrived_at,
       EXISTS (SELECT 1 FROM dated g WHERE g.entity = f.entity AND g.batch_date > f.batch_date
                                       AND g.arrived_at < f.arrived_at) AS out_of_order,
       (epoch_us(f.arrived_at) - epoch_us(CAST(f.batch_date + 1 AS TIMESTAMP))) / 3600000000.0
           AS hours_after_batch
FROM dated f
"""

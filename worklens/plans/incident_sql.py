"""Reference SQL for the incident analyses and the reporting dimensions, written for DuckDB."""

from worklens.plans.reference_sql import CLASSIFIED_SQL, LATEST_STATE_SQL, TAXONOMY_SQL, number

_ITEMS = f"""SELECT i.*, coalesce(t.category, 'Other') AS category,
       CASE WHEN start_serial BETWEEN 1 AND 2958465 THEN start_serial END AS start
FROM ({LATEST_STATE_SQL}) i LEFT JOIN ({TAXONOMY_SQL}) t USING (task_text)"""

COMPLETION_TIME_CURVE_SQL = f"""WITH i AS ({_ITEMS}),
d AS (SELECT category, coalesce(object_type = 'COMPLETED', false) AS done,
             CASE WHEN object_type = 'COMPLETED' THEN CASE WHEN end_serial BETWEEN 1 AND 2958465 THEN end_serial END
                  ELSE epoch_us(extracted_at) / 86400000000.0 + 25569 END - start AS days FROM i),
w AS (SELECT category, done, CAST(greatest(floor(days), 0) AS BIGINT) AS days FROM d WHERE days IS NOT NULL),
c AS (SELECT category, days, count(*) AS completed FROM w WHERE done GROUP BY ALL),
r AS (SELECT c.category, c.days, count(*) AS at_risk, any_value(completed) AS completed
      FROM c JOIN w ON w.category = c.category AND w.days >= c.days GROUP BY ALL)
SELECT category, days, at_risk, completed,
       product(1 - completed / at_risk) OVER (PARTITION BY category ORDER BY days) AS open_share FROM r"""

TICKET_INCIDENT_PATHS_SQL = f"""WITH i AS (SELECT * FROM ({_ITEMS}) WHERE ticket IS NOT NULL AND start IS NOT NULL),
s AS (SELECT *, lag(category) OVER (PARTITION BY ticket ORDER BY start, id) AS earlier FROM i),
t AS (SELECT ticket, string_agg(category, ' > ' ORDER BY start, id) FILTER (earlier IS NULL OR earlier <> category) AS path,
             count(*) AS items, max(start) - min(start) AS days FROM s GROUP BY ticket)
SELECT path, count(*) AS tickets, CAST(sum(items) AS BIGINT) AS items, avg(days) AS mean_days FROM t GROUP BY path"""

_ATTRIBUTES = " UNION ALL ".join(
    f"SELECT category, '{c}' AS attribute, CAST({c} AS VARCHAR) AS value FROM c"
    for c in ("plant", "region", "billing_coordinator", "sales_office", "sales_district", "sold_to_party",
              "product_code", "truck_type", "unit", "agent"))

INCIDENT_DRIVERS_SQL = f"""WITH c AS MATERIALIZED ({CLASSIFIED_SQL}), v AS ({_ATTRIBUTES}),
g AS (SELECT category, attribute, value, count(*) AS n FROM v GROUP BY ALL),
a AS (SELECT attribute, value, count(*) AS value_rows FROM v GROUP BY ALL),
k AS (SELECT category, count(*) AS category_rows, sum(count(*)) OVER () AS all_rows FROM c GROUP BY category)
SELECT category, attribute, g.value, n AS "rows", value_rows,
       CAST(value_rows * category_rows / all_rows AS DOUBLE) AS expected_rows, n / expected_rows AS lift
FROM g JOIN a USING (attribute) JOIN k USING (category) WHERE g.value IS NOT DISTINCT FROM a.value"""

#: Without the keys, which may be any numbers.
DIMENSION_MEMBERS_SQL = f"""WITH f AS (SELECT DISTINCT ON (source_file, source_row) * REPLACE (CAST({number('plant')} AS VARCHAR) AS plant)
           FROM work_items),
n AS (SELECT sold_to_party, arg_max(customer_name, row(extracted_at, source_file, source_row)) AS label
      FROM f WHERE customer_name IS NOT NULL GROUP BY ALL)
SELECT 'customer' AS dimension, f.sold_to_party AS member, any_value(label) AS label, count(*) AS fact_rows
FROM f LEFT JOIN n ON f.sold_to_party IS NOT DISTINCT FROM n.sold_to_party GROUP BY f.sold_to_party
UNION ALL SELECT 'task', task_text, any_value(coalesce(category, 'Other')), count(*)
FROM f LEFT JOIN ({TAXONOMY_SQL}) t USING (task_text) GROUP BY task_text
UNION ALL SELECT 'product', product_code, NULL, count(*) FROM f GROUP BY product_code
UNION ALL SELECT 'agent', agent, NULL, count(*) FROM f GROUP BY agent
UNION ALL SELECT 'plant', plant, NULL, count(*) FROM f GROUP BY plant"""

INCIDENT_SQL = {
    "completion_time_curve": COMPLETION_TIME_CURVE_SQL,
    "ticket_incident_paths": TICKET_INCIDENT_PATHS_SQL,
    "incident_drivers": INCIDENT_DRIVERS_SQL,
}

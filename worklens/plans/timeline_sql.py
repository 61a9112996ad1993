"""Reference SQL for the jobs over time, written for DuckDB.

Stated the long way round: every item meets every month, day or other item, which
only small tables allow.  The test-suite compares the jobs with it.
"""

from worklens.plans.reference_sql import LATEST_STATE_SQL, TAXONOMY_SQL, _AGENTS, normalized, number, start_time

_SNAPSHOTS = f"""SELECT DISTINCT taken_at, source_row, {number('plant')} AS plant, billing_coordinator, region,
       market_name, stronghold FROM plant_directory_snapshots"""

PLANT_DIRECTORY_HISTORY_SQL = f"""WITH s AS ({_SNAPSHOTS}),
e AS (SELECT plant, billing_coordinator, region, market_name, stronghold, taken_at, count(*) AS listings
      FROM s GROUP BY ALL),
k AS (SELECT *, CAST(row(plant, billing_coordinator, region, market_name, stronghold, listings) AS VARCHAR) AS entry FROM e),
t AS (SELECT DISTINCT taken_at FROM s),
first_of_run AS (SELECT k.* FROM k WHERE NOT EXISTS (
      SELECT 1 FROM k p WHERE p.entry = k.entry AND p.taken_at = (SELECT max(taken_at) FROM t WHERE t.taken_at < k.taken_at))),
gone AS (SELECT f.entry, f.taken_at, min(t.taken_at) AS valid_to FROM first_of_run f JOIN t ON t.taken_at > f.taken_at
      WHERE NOT EXISTS (SELECT 1 FROM k WHERE k.entry = f.entry AND k.taken_at = t.taken_at) GROUP BY ALL)
SELECT plant, billing_coordinator, region, market_name, stronghold, listings, f.taken_at AS valid_from, valid_to
FROM first_of_run f LEFT JOIN gone ON f.entry = gone.entry AND f.taken_at = gone.taken_at"""

COORDINATOR_RESTATEMENT_SQL = f"""WITH s AS ({_SNAPSHOTS}),
w AS (SELECT extracted_at, {number('plant')} AS plant, coalesce(category, 'Other') AS category
      FROM work_items LEFT JOIN ({TAXONOMY_SQL}) t USING (task_text)
      WHERE agent IN {_AGENTS} AND (work_item_text IS NULL
            OR NOT contains({normalized('work_item_text')}, 'is currently being processed'))),
near AS (SELECT x.extracted_at, max(s.taken_at) AS taken_at FROM (SELECT DISTINCT extracted_at FROM w) x
       JOIN s ON s.taken_at <= x.extracted_at GROUP BY ALL),
b AS (SELECT extracted_at, billing_coordinator, category, 1 AS t, 0 AS n
      FROM w JOIN near USING (extracted_at) JOIN s USING (taken_at, plant)
      UNION ALL SELECT extracted_at, billing_coordinator, category, 0, 1
      FROM w JOIN s USING (plant) WHERE taken_at = (SELECT max(taken_at) FROM s))
SELECT CAST(year(extracted_at) AS INTEGER) AS extract_year, CAST(month(extracted_at) AS INTEGER) AS extract_month,
       billing_coordinator, category, CAST(sum(t) AS BIGINT) AS rows_then, CAST(sum(n) AS BIGINT) AS rows_now,
       CAST(sum(n) - sum(t) AS BIGINT) AS change
FROM b GROUP BY ALL"""

MONTHLY_FIGURES_DEVELOPMENT_SQL = f"""WITH o AS (SELECT DISTINCT date_trunc('month', extracted_at) AS known FROM work_items),
r AS (SELECT o.known, w.*, row_number() OVER (PARTITION BY o.known, id ORDER BY extracted_at DESC, source_file DESC, source_row DESC) AS nth
      FROM work_items w JOIN o ON date_trunc('month', w.extracted_at) <= o.known WHERE id IS NOT NULL),
m AS (SELECT date_trunc('month', {start_time('start_serial')}) AS month, known, count(*) AS items,
             count(*) FILTER (object_type = 'COMPLETED') AS completed, sum(coalesce(delivery_quantity, 0)) AS quantity
      FROM r WHERE nth = 1 AND {start_time('start_serial')} IS NOT NULL GROUP BY ALL)
SELECT CAST(year(m.month) AS INTEGER) AS year, CAST(month(m.month) AS INTEGER) AS month,
       CAST(year(m.known) AS INTEGER) AS known_year, CAST(month(m.known) AS INTEGER) AS known_month,
       m.items, m.completed, m.quantity, m.items - coalesce(p.items, 0) AS items_added
FROM m LEFT JOIN m p ON p.month = m.month AND p.known = (SELECT max(known) FROM o WHERE o.known < m.known)"""

RECURRING_INCIDENTS_SQL = f"""WITH i AS (SELECT l.*, {number('plant')} AS plant_no, coalesce(category, 'Other') AS kind
      FROM ({LATEST_STATE_SQL}) l LEFT JOIN ({TAXONOMY_SQL}) t USING (task_text)
      WHERE sold_to_party IS NOT NULL AND {number('plant')} IS NOT NULL),
c AS (SELECT a.id, a.plant_no, a.kind, min(b.start_serial - a.end_serial) AS days
      FROM i a LEFT JOIN i b ON b.id <> a.id AND b.sold_to_party = a.sold_to_party AND b.plant_no = a.plant_no AND b.kind = a.kind
           AND b.start_serial > a.end_serial AND b.start_serial - a.end_serial <= 30
      WHERE a.object_type = 'COMPLETED' AND a.end_serial IS NOT NULL GROUP BY ALL)
SELECT plant_no AS plant, kind AS category, count(*) AS closed_items, count(days) AS recurred_items,
       count(days) / count(*) * 100 AS recurrence_rate, avg(days) AS mean_days_to_return
FROM c GROUP BY ALL"""


def _day(x):
    return f"(CASE WHEN {x} BETWEEN 1 AND 2958465 THEN CAST(floor({x}) AS BIGINT) END)"


DAILY_BACKLOG_CURVE_SQL = f"""WITH i AS (SELECT agent, {_day('start_serial')} AS opens,
             CASE WHEN object_type = 'COMPLETED' THEN greatest({_day('start_serial')}, coalesce({_day('end_serial')}, 0)) END AS closes
      FROM ({LATEST_STATE_SQL}) WHERE {_day('start_serial')} IS NOT NULL),
d AS (SELECT CAST(day AS DATE) AS day, date_diff('day', DATE '1899-12-30', CAST(day AS DATE)) AS n
      FROM generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2025-12-31', INTERVAL 1 DAY) g(day))
SELECT agent, day, count(*) FILTER (opens = n) AS opened, count(*) FILTER (closes = n) AS closed,
       count(*) FILTER (opens <= n AND (closes IS NULL OR closes > n)) AS open_items
FROM i, d GROUP BY agent, day"""

STATE_TRANSITION_TIMES_SQL = """WITH r AS (SELECT DISTINCT id, object_type, extracted_at, source_file, source_row FROM work_items
      WHERE id IS NOT NULL AND object_type IS NOT NULL),
n AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY extracted_at, source_file, source_row) AS nth FROM r),
v AS (SELECT n.* FROM n LEFT JOIN n p ON p.id = n.id AND p.nth = n.nth - 1 WHERE p.object_type IS DISTINCT FROM n.object_type),
s AS (SELECT v.id, v.object_type AS from_state, v.extracted_at AS began, arg_min(x.object_type, x.nth) AS to_state, arg_min(x.extracted_at, x.nth) AS ended
      FROM v LEFT JOIN v x ON x.id = v.id AND x.nth > v.nth GROUP BY v.id, v.nth, v.object_type, v.extracted_at),
c AS (SELECT from_state, to_state, count(*) AS visits, avg(epoch_us(ended) - epoch_us(began)) / 86400000000 AS mean_days FROM s GROUP BY ALL)
SELECT from_state, to_state, visits, visits / (SELECT sum(visits) FROM c a WHERE a.from_state = c.from_state) * 100 AS visit_share, mean_days
FROM c"""

TIMELINE_SQL = {
    "plant_directory_history": PLANT_DIRECTORY_HISTORY_SQL,
    "coordinator_restatement": COORDINATOR_RESTATEMENT_SQL,
    "monthly_figures_development": MONTHLY_FIGURES_DEVELOPMENT_SQL,
    "recurring_incidents": RECURRING_INCIDENTS_SQL,
    "daily_backlog_curve": DAILY_BACKLOG_CURVE_SQL,
    "state_transition_times": STATE_TRANSITION_TIMES_SQL,
}

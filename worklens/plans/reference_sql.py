"""Reference SQL for the jobs in ``worklens.plans.jobs``, written for DuckDB.

Each constant states what one job returns, over the tables registered as views
under their own names (``work_items``, ``plant_directory``,
``task_categories``).  The statements are deliberately written differently from
the Spark code (word splitting instead of regex chains, DISTINCT over every
column instead of row identities), so comparing both catches mistakes in
either.  They are used by the test-suite, not by the jobs.
"""

# Report agents and the lock message, as SQL literals.
_AGENTS = "('BLR01','BLR02','BLR03','BLR04','BLR05','BLR06','BLR07','BLR08')"

# Lenient plant number of a text expression (integral decimal numbers only).
_NUMBER = """(CASE WHEN regexp_full_match(trim({x}), '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')
      AND TRY_CAST(trim({x}) AS DOUBLE) = floor(TRY_CAST(trim({x}) AS DOUBLE))
      AND abs(TRY_CAST(trim({x}) AS DOUBLE)) < 9.2e18
 THEN CAST(TRY_CAST(trim({x}) AS DOUBLE) AS BIGINT) END)"""


def number(x):
    return _NUMBER.format(x=x)


# Normalised text: split on anything outside a-z0-9, keep digit-free words.
def normalized(x):
    return (f"CASE WHEN {x} IS NULL THEN NULL ELSE array_to_string(list_filter("
            f"string_split_regex(lower({x}), '[^a-z0-9]+'), "
            f"lambda w: w <> '' AND NOT regexp_matches(w, '[0-9]')), ' ') END")


def round2(x):
    return f"(round_even(({x}) * 100, 0) / 100)"


def label(x):
    return f"(CAST({x} AS VARCHAR) || '%')"


def days(start, end):
    return f"greatest(coalesce(CAST(floor({end} - {start}) AS BIGINT), 0), 0)"


def start_time(x):
    return (f"(CASE WHEN {x} BETWEEN 1 AND 2958465 THEN TIMESTAMP '1899-12-30 00:00:00' + "
            f"to_microseconds(CAST(round({x} * 86400000000) AS BIGINT)) END)")


_WI_COLS = ("task_text, sales_office, sales_group, sales_district, {plant}, sold_to_party, "
            "customer_name, ship_to_party, ticket, idoc_sd_document, {text}, id, product_code, "
            "command_order_no, truck_type, start_serial, delivery_quantity, unit, ticket_serial, "
            "agent, object_type, end_serial, stronghold, source_file, source_row, extracted_at")

TAXONOMY_SQL = """SELECT task_text, arg_max(category, list_position) AS category
FROM task_categories GROUP BY task_text"""

DIRECTORY_SQL = f"""SELECT {number('plant')} AS plant_key, billing_coordinator, region, market_name,
       stronghold AS stronghold_coord FROM plant_directory"""

ENRICHED_SQL = f"""SELECT {_WI_COLS.format(plant='d.plant_key AS plant', text='w.work_item_text')},
       d.billing_coordinator, d.region, d.market_name, d.stronghold_coord
FROM work_items w JOIN ({DIRECTORY_SQL}) d ON {number('w.plant')} = d.plant_key"""

ENRICHED_NULL_SAFE_SQL = f"""SELECT {_WI_COLS.format(plant='d.plant_key AS plant', text='w.work_item_text')},
       d.billing_coordinator, d.region, d.market_name, d.stronghold_coord
FROM work_items w JOIN ({DIRECTORY_SQL}) d ON {number('w.plant')} IS NOT DISTINCT FROM d.plant_key"""

CLASSIFIED_SQL = f"""WITH n AS (
  SELECT {_WI_COLS.format(plant='plant', text=normalized('work_item_text') + ' AS work_item_text')}
  FROM work_items),
f AS (SELECT * FROM n WHERE work_item_text IS NULL
      OR NOT contains(work_item_text, 'is currently being processed')),
e AS (SELECT {_WI_COLS.format(plant='d.plant_key AS plant', text='f.work_item_text')},
             d.billing_coordinator, d.region, d.market_name, d.stronghold_coord
      FROM f JOIN ({DIRECTORY_SQL}) d ON {number('f.plant')} = d.plant_key
      WHERE f.agent IN {_AGENTS})
SELECT e.*, coalesce(t.category, 'Other') AS category
FROM e LEFT JOIN ({TAXONOMY_SQL}) t ON e.task_text = t.task_text"""


def over_classified(body):
    """A statement over the classified rows, available as ``c``."""
    return f"WITH c AS ({CLASSIFIED_SQL})\n{body}"


NORMALIZE_TEXT_SQL = f"""SELECT source_file, source_row, id, {normalized('work_item_text')} AS normalized
FROM work_items"""

EXCLUDE_PHRASE_SQL = """SELECT * FROM work_items
WHERE work_item_text IS NULL OR NOT contains(lower(trim(regexp_replace(work_item_text,
  '[\\s\\x{1C}-\\x{1F}\\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200D}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}\\x{FEFF}]+', ' ', 'g'))),
  'is currently being processed')"""

FILTER_AGENTS_SQL = f"SELECT * FROM work_items WHERE agent IN {_AGENTS}"

CATEGORIZE_SQL = f"""SELECT w.*, coalesce(t.category, 'Other') AS category
FROM work_items w LEFT JOIN ({TAXONOMY_SQL}) t ON w.task_text = t.task_text"""

DETAIL_SQL = over_classified("SELECT * FROM c WHERE plant IS NOT NULL")
APEX_SUBSET_SQL = over_classified("SELECT * FROM c WHERE contains(lower(task_text), 'apex')")
COMMAND_SUBSET_SQL = over_classified(
    "SELECT * FROM c WHERE contains(lower(task_text), 'command')")

INVENTORY_SCOPE_SQL = over_classified("""SELECT region, plant, unit, delivery_quantity, agent, task_text
FROM c WHERE task_text IN ('COMMAND - Ticket not Goods Issued', 'JWS/APEX - Ticket not Goods Issued')
  AND unit IN ('TON', 'TO', 'YD3')""")

DERIVED_FIELDS_SQL = f"""SELECT * EXCLUDE (st), st AS start_time, year(st) AS year, month(st) AS month, monthname(st) AS month_name,
       week(st) AS week, CAST(floor(start_serial - ticket_serial) AS BIGINT) AS days_since_ticket,
       CASE WHEN object_type = 'COMPLETED' THEN 1 ELSE 0 END AS is_completed,
       CAST({number('plant')} AS VARCHAR) || '_' || ticket AS incident_id
FROM (SELECT *, {start_time('start_serial')} AS st FROM work_items) x"""


def scorecard(key, source="c"):
    """Agent scorecard over ``source`` grouped by ``key`` (one column)."""
    return f"""base AS (
  SELECT {key} AS k, avg({days('start_serial', 'end_serial')}) AS avg_days_spent,
         count(DISTINCT id) AS tickets_processed, count(DISTINCT plant) AS associated_plants,
         count(*) AS total_rows
  FROM {source} GROUP BY {key}),
cats AS (SELECT {key} AS k, category, count(*) AS n FROM {source}
         WHERE category <> 'Inventory' GROUP BY {key}, category),
main AS (SELECT k, category, n FROM (
  SELECT *, row_number() OVER (PARTITION BY k ORDER BY n DESC, category) AS r FROM cats) WHERE r = 1),
issues AS (SELECT s.{key} AS k, s.work_item_text AS issue, count(*) AS n
  FROM {source} s JOIN main m ON s.{key} = m.k AND s.category = m.category
  WHERE s.work_item_text IS NOT NULL GROUP BY s.{key}, s.work_item_text),
top_issue AS (SELECT k, issue, n FROM (
  SELECT *, row_number() OVER (PARTITION BY k ORDER BY n DESC, issue) AS r FROM issues) WHERE r = 1)
SELECT b.k AS {key}, b.avg_days_spent, b.tickets_processed, b.associated_plants,
       coalesce(m.category, 'No Category') AS main_category,
       coalesce(m.n, 0) AS category_count,
       {label(round2('coalesce(m.n, 0) / b.total_rows * 100'))} AS category_percentage,
       coalesce(i.issue, 'Unknown') AS issue, coalesce(i.n, 0) AS occurrences
FROM base b LEFT JOIN main m ON b.k = m.k LEFT JOIN top_issue i ON b.k = i.k"""


AGENT_PERFORMANCE_SQL = f"WITH c AS ({CLASSIFIED_SQL}),\n{scorecard('agent')}"

COORDINATOR_PERFORMANCE_SQL = (
    f"WITH c0 AS ({CLASSIFIED_SQL}), c AS (SELECT * FROM c0 WHERE billing_coordinator IS NOT NULL),\n"
    f"{scorecard('billing_coordinator')}")

TOP_PLANTS_SQL = over_classified(f"""SELECT agent, plant, category,
  CASE WHEN total <> 0 THEN {label(round2('n / total * 100'))} END AS share, n
FROM (SELECT *, sum(n) OVER (PARTITION BY agent) AS total,
             row_number() OVER (PARTITION BY agent ORDER BY n DESC, plant, category) AS r
      FROM (SELECT agent, plant, category, count(id) AS n FROM c GROUP BY ALL))
WHERE r <= 3""")


def _mix_cell(cat):
    p = round2(f"count(id) FILTER (WHERE category = '{cat}') / count(id) * 100")
    return (f"CASE WHEN count(*) FILTER (WHERE category = '{cat}') = 0 THEN '0%' "
            f"WHEN count(id) = 0 THEN NULL ELSE {label(p)} END AS {cat.lower()}")


def _mix_value(cat):
    p = round2(f"count(id) FILTER (WHERE category = '{cat}') / count(id) * 100")
    return f"(CASE WHEN count(*) FILTER (WHERE category = '{cat}') = 0 THEN 0.0 ELSE {p} END)"


_MIX = ("Contract", "Interface", "Inventory", "Pricing", "STPO", "Incomplete")

CATEGORY_MIX_SQL = over_classified(
    "SELECT agent, " + ", ".join(_mix_cell(c) for c in _MIX)
    + f", CASE WHEN count(id) = 0 THEN NULL ELSE {label(round2(' + '.join(_mix_value(c) for c in _MIX)))} END AS total"
    + " FROM c GROUP BY agent")


def _inventory(fold):
    units = (("TON", "ton"), ("TO", "to"), ("YD3", "yd3"))
    cells = ", ".join(
        f'coalesce({fold}(q) FILTER (WHERE unit = \'{u}\'), 0.0) AS "{n}"' for u, n in units)
    pcts = ", ".join(
        f'CASE WHEN sum("{n}") OVER w <> 0 THEN {round2(f"""("{n}" / sum("{n}") OVER w * 100)""")} '
        f'ELSE 0.0 END AS "{n}_pct"' for _, n in units)
    return over_classified(f"""SELECT region, plant, agent, "ton", "to", "yd3", {pcts}
FROM (SELECT region, plant, agent, {cells}
      FROM (SELECT region, plant, unit, task_text, agent, sum(coalesce(delivery_quantity, 0)) AS q
            FROM c WHERE task_text IN ('COMMAND - Ticket not Goods Issued', 'JWS/APEX - Ticket not Goods Issued')
              AND unit IN ('TON', 'TO', 'YD3') AND region IS NOT NULL GROUP BY ALL)
      GROUP BY region, plant, agent)
WINDOW w AS (PARTITION BY agent)""")


INVENTORY_SQL = _inventory("avg")
INVENTORY_SUMMED_SQL = _inventory("sum")

COORDINATOR_SUMMARY_SQL = over_classified(f"""SELECT billing_coordinator, category,
  count(id) AS total_incidents, CAST(sum(coalesce(delivery_quantity, 0)) AS DOUBLE) AS total_quantity,
  count(*) FILTER (WHERE object_type = 'COMPLETED') AS completed_count,
  CASE WHEN count(id) > 0 THEN {round2("count(*) FILTER (WHERE object_type = 'COMPLETED') / count(id) * 100")} END AS completion_rate
FROM c WHERE billing_coordinator IS NOT NULL GROUP BY ALL""")

_ALL_CATS = ("Contract", "Incomplete", "Interface", "Inventory", "Other", "Pricing", "STPO")

CATEGORY_CROSSTAB_SQL = over_classified(
    "SELECT billing_coordinator, plant, "
    + ", ".join(f"count(id) FILTER (WHERE category = '{k}') AS {k.lower()}" for k in _ALL_CATS)
    + ", count(id) AS total FROM c WHERE billing_coordinator IS NOT NULL GROUP BY ALL")

UNMATCHED_PLANTS_SQL = f"""WITH f AS (SELECT {number('plant')} AS plant FROM work_items
  WHERE work_item_text IS NULL OR NOT contains({normalized('work_item_text')}, 'is currently being processed'))
SELECT plant, count(*) AS rows FROM f
WHERE plant IS NOT NULL AND plant NOT IN (SELECT plant_key FROM ({DIRECTORY_SQL}) WHERE plant_key IS NOT NULL)
GROUP BY plant"""

JOIN_COVERAGE_SQL = f"""WITH f AS (SELECT {number('plant')} AS k FROM work_items
  WHERE work_item_text IS NULL OR NOT contains({normalized('work_item_text')}, 'is currently being processed')),
b AS (SELECT count(*) AS n FROM f),
a AS (SELECT count(*) AS n FROM f JOIN ({DIRECTORY_SQL}) d ON f.k = d.plant_key)
SELECT b.n AS rows_before, a.n AS rows_after,
       CASE WHEN b.n > 0 THEN a.n / b.n * 100 END AS match_rate, b.n - a.n AS rows_lost FROM a, b"""

CATEGORY_COUNTS_SQL = over_classified(
    "SELECT category, count(*) AS rows, category <> 'Other' AS classified FROM c GROUP BY category")

SYSTEM_COUNTS_SQL = over_classified("""SELECT count(*) FILTER (WHERE contains(lower(task_text), 'apex')) AS apex_rows,
       count(*) FILTER (WHERE contains(lower(task_text), 'command')) AS command_rows FROM c""")

AGENT_COUNTS_SQL = over_classified(f"""SELECT a.agent, count(c.agent) AS rows
FROM (SELECT unnest(['BLR01','BLR02','BLR03','BLR04','BLR05','BLR06','BLR07','BLR08']) AS agent) a
LEFT JOIN c ON a.agent = c.agent GROUP BY a.agent""")

STAGE_FUNNEL_SQL = f"""WITH n AS (SELECT *, {normalized('work_item_text')} AS nt FROM work_items),
s2 AS (SELECT * FROM n WHERE nt IS NULL OR NOT contains(nt, 'is currently being processed')),
s3 AS (SELECT s2.*, d.plant_key FROM s2 JOIN ({DIRECTORY_SQL}) d ON {number('s2.plant')} = d.plant_key),
s4 AS (SELECT * FROM s3 WHERE agent IN {_AGENTS}),
s5 AS (SELECT * FROM s4 WHERE plant_key IS NOT NULL),
k AS (SELECT (SELECT count(*) FROM work_items) AS c1, (SELECT count(*) FROM s2) AS c2,
             (SELECT count(*) FROM s3) AS c3, (SELECT count(*) FROM s4) AS c4, (SELECT count(*) FROM s5) AS c5)
SELECT * FROM (
  SELECT 1 AS stage_no, 'input' AS stage, c1 AS rows_in, c1 AS rows_out FROM k UNION ALL
  SELECT 2, 'phrase_filter', c1, c2 FROM k UNION ALL
  SELECT 3, 'plant_join', c2, c3 FROM k UNION ALL
  SELECT 4, 'agent_filter', c3, c4 FROM k UNION ALL
  SELECT 5, 'detail', c4, c5 FROM k), LATERAL (SELECT rows_in - rows_out AS rows_removed)"""

WORK_ITEM_LOAD_SQL = f"""SELECT {_WI_COLS.format(plant='plant', text=normalized('work_item_text') + ' AS work_item_text')}
FROM work_items"""

DUPLICATE_ROWS_SQL = """SELECT source_file, source_row, id, count(*) AS copies
FROM work_items GROUP BY ALL HAVING count(*) > 1"""

DIRECTORY_DUPLICATE_PLANTS_SQL = f"""SELECT plant_key AS plant, count(*) AS listings,
  count(DISTINCT billing_coordinator) AS coordinators
FROM ({DIRECTORY_SQL}) WHERE plant_key IS NOT NULL GROUP BY plant_key HAVING count(*) >= 2"""

UNMAPPED_TASKS_SQL = """WITH near AS (SELECT upper(trim(task_text)) AS k, arg_max(category, list_position) AS near_category
  FROM task_categories GROUP BY 1)
SELECT w.task_text, count(*) AS rows, any_value(n.near_category) AS near_category
FROM work_items w LEFT JOIN near n ON upper(trim(w.task_text)) = n.k
WHERE w.task_text IS NULL OR w.task_text NOT IN (SELECT task_text FROM task_categories)
GROUP BY w.task_text"""

PLANT_CODE_AUDIT_SQL = f"""SELECT plant AS plant_text, {number('plant')} AS plant_number,
  coalesce({number('plant')} IN (SELECT plant_key FROM ({DIRECTORY_SQL}) WHERE plant_key IS NOT NULL), false) AS listed,
  count(*) AS rows
FROM work_items GROUP BY plant"""

AGENT_CODE_AUDIT_SQL = f"""SELECT agent, upper(trim(agent)) AS canonical, count(*) AS rows
FROM work_items WHERE agent IS NOT NULL AND agent NOT IN {_AGENTS} AND upper(trim(agent)) IN {_AGENTS}
GROUP BY agent"""

EXTRACT_FILE_SUMMARY_SQL = """WITH d AS (SELECT source_file, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM work_items) GROUP BY 1)
SELECT w.source_file, count(*) AS rows, count(*) - any_value(d.distinct_rows) AS duplicate_rows,
  count(DISTINCT id) AS ids, count(*) FILTER (WHERE id IS NULL) AS null_ids,
  min(start_serial) AS min_start, max(start_serial) AS max_start,
  min(extracted_at) AS first_extracted_at, max(extracted_at) AS last_extracted_at
FROM work_items w JOIN d USING (source_file) GROUP BY w.source_file"""

LATE_EXTRACT_ROWS_SQL = f"""WITH x AS (SELECT source_file,
  (year(timezone('UTC', extracted_at)) * 12 + month(timezone('UTC', extracted_at)))
  - (year({start_time('start_serial')}) * 12 + month({start_time('start_serial')})) - 1 AS late
  FROM work_items)
SELECT source_file, count(*) AS rows, count(*) FILTER (WHERE late > 0) AS late_rows,
       CAST(max(late) AS INTEGER) AS max_months_late FROM x GROUP BY source_file"""

MONTHLY_CATEGORY_TREND_SQL = over_classified(f"""SELECT year(st) AS year, month(st) AS month, category,
  count(*) AS rows, count(DISTINCT id) AS incidents, CAST(sum(coalesce(delivery_quantity, 0)) AS DOUBLE) AS quantity
FROM (SELECT *, {start_time('start_serial')} AS st FROM c) WHERE st IS NOT NULL GROUP BY 1, 2, 3""")

WEEKLY_SYSTEM_VOLUME_SQL = over_classified(f"""SELECT isoyear(st) AS iso_year, week(st) AS iso_week, system, count(*) AS rows
FROM (SELECT {start_time('start_serial')} AS st, 'APEX' AS system FROM c WHERE contains(lower(task_text), 'apex')
      UNION ALL
      SELECT {start_time('start_serial')}, 'COMMAND' FROM c WHERE contains(lower(task_text), 'command'))
WHERE st IS NOT NULL GROUP BY 1, 2, 3""")

TICKET_LAG_BY_CATEGORY_SQL = over_classified("""SELECT category, count(*) AS rows, avg(lag) AS mean_lag,
  min(lag) AS min_lag, max(lag) AS max_lag, count(*) FILTER (WHERE lag < 0) AS negative_rows
FROM (SELECT category, CAST(floor(start_serial - ticket_serial) AS BIGINT) AS lag FROM c)
WHERE lag IS NOT NULL GROUP BY category""")

PLANT_COMPLETION_RATES_SQL = over_classified(f"""SELECT region, plant, count(*) AS rows,
  count(*) FILTER (WHERE object_type = 'COMPLETED') AS completed,
  {round2("count(*) FILTER (WHERE object_type = 'COMPLETED') / count(*) * 100")} AS completion_rate
FROM c GROUP BY region, plant""")

REGION_UNIT_MONTHLY_QUANTITY_SQL = over_classified(f"""SELECT region, year(st) AS year, month(st) AS month, unit,
  count(*) AS rows, CAST(sum(coalesce(delivery_quantity, 0)) AS DOUBLE) AS quantity
FROM (SELECT *, {start_time('start_serial')} AS st FROM c WHERE unit IN ('TON', 'TO', 'YD3'))
WHERE st IS NOT NULL GROUP BY 1, 2, 3, 4""")

TOP_CUSTOMERS_PER_CATEGORY_SQL = over_classified("""SELECT category, sold_to_party, CAST(r AS INTEGER) AS rank, rows, customer_name
FROM (SELECT category, sold_to_party, count(*) AS rows, min(customer_name) AS customer_name,
             row_number() OVER (PARTITION BY category ORDER BY count(*) DESC, sold_to_party) AS r
      FROM c WHERE sold_to_party IS NOT NULL GROUP BY category, sold_to_party)
WHERE r <= 10""")

TOP_ISSUES_PER_CATEGORY_SQL = over_classified("""SELECT category, issue, CAST(r AS INTEGER) AS rank, rows
FROM (SELECT category, work_item_text AS issue, count(*) AS rows,
             row_number() OVER (PARTITION BY category ORDER BY count(*) DESC, work_item_text) AS r
      FROM c WHERE work_item_text IS NOT NULL GROUP BY category, work_item_text)
WHERE r <= 5""")

ISSUE_WORD_COUNTS_SQL = over_classified("""SELECT category, word, count(*) AS occurrences, count(DISTINCT rid) AS rows
FROM (SELECT category, rid, unnest(string_split(work_item_text, ' ')) AS word
      FROM (SELECT *, row_number() OVER () AS rid FROM c WHERE work_item_text IS NOT NULL AND work_item_text <> ''))
GROUP BY category, word""")

MULTI_ITEM_TICKETS_SQL = over_classified("""SELECT ticket, count(*) AS rows, count(DISTINCT category) AS categories,
  coalesce(bool_or(contains(lower(task_text), 'apex')), false) AS has_apex,
  coalesce(bool_or(contains(lower(task_text), 'command')), false) AS has_command
FROM c WHERE ticket IS NOT NULL GROUP BY ticket HAVING count(*) >= 2""")

COORDINATOR_WORKLOAD_SHARE_SQL = over_classified(f"""SELECT billing_coordinator, count(*) AS rows,
  count(DISTINCT id) AS incidents,
  {round2("count(*) / (SELECT count(*) FROM c WHERE billing_coordinator IS NOT NULL) * 100")} AS row_share
FROM c WHERE billing_coordinator IS NOT NULL GROUP BY billing_coordinator""")

DAYS_SPENT_HISTOGRAM_SQL = over_classified(f"""SELECT category, CAST(least({days('start_serial', 'end_serial')}, 30) AS INTEGER) AS bucket,
  count(*) AS rows FROM c GROUP BY 1, 2""")

MONTH_OVER_MONTH_CHANGE_SQL = f"""WITH c AS ({CLASSIFIED_SQL}), m AS (
  SELECT agent, category, year(st) AS year, month(st) AS month, year(st) * 12 + month(st) - 1 AS idx, count(*) AS rows
  FROM (SELECT *, {start_time('start_serial')} AS st FROM c) WHERE st IS NOT NULL GROUP BY 1, 2, 3, 4, 5)
SELECT a.agent, a.category, a.year, a.month, a.rows, coalesce(b.rows, 0) AS prev_rows,
       a.rows - coalesce(b.rows, 0) AS change
FROM m a LEFT JOIN m b ON a.agent = b.agent AND a.category = b.category AND b.idx = a.idx - 1"""

MEDIAN_DAYS_BY_COORDINATOR_SQL = over_classified(f"""SELECT billing_coordinator, count(*) AS rows,
  CAST(quantile_disc({days('start_serial', 'end_serial')}, 0.5) AS BIGINT) AS median_days
FROM c WHERE billing_coordinator IS NOT NULL GROUP BY billing_coordinator""")

REGION_COORDINATOR_ROLLUP_SQL = over_classified("""SELECT CAST(3 - grouping(region) - grouping(billing_coordinator) - grouping(plant) AS INTEGER) AS level,
  region, billing_coordinator, plant, count(*) AS rows, count(DISTINCT id) AS incidents,
  count(*) FILTER (WHERE object_type = 'COMPLETED') AS completed
FROM c GROUP BY ROLLUP (region, billing_coordinator, plant)""")

SALES_DISTRICT_SUMMARY_SQL = f"""SELECT sales_office, sales_district, count(*) AS rows, count(DISTINCT id) AS items,
  count(DISTINCT CASE WHEN object_type = 'COMPLETED' THEN id END) AS completed_items,
  CAST(sum(coalesce(delivery_quantity, 0)) AS DOUBLE) AS quantity,
  CASE WHEN count(DISTINCT id) > 0 THEN {round2("count(DISTINCT CASE WHEN object_type = 'COMPLETED' THEN id END) / count(DISTINCT id) * 100")} END AS completion_rate
FROM (SELECT DISTINCT * FROM work_items) GROUP BY sales_office, sales_district"""

REPEATED_IDS_SQL = """SELECT id, count(*) AS rows, count(DISTINCT source_file) AS extracts,
  min(extracted_at) AS first_extracted_at, max(extracted_at) AS last_extracted_at,
  count(DISTINCT object_type) AS states
FROM (SELECT DISTINCT * FROM work_items) WHERE id IS NOT NULL GROUP BY id HAVING count(*) >= 2"""

LATEST_STATE_SQL = """SELECT * EXCLUDE (r) FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY extracted_at DESC, source_file DESC, source_row DESC) AS r
  FROM work_items WHERE id IS NOT NULL) WHERE r = 1"""

OPEN_BACKLOG_BY_AGENT_SQL = f"""SELECT agent, count(*) AS open_items, min(start_serial) AS oldest_start,
  avg(46023 - start_serial) AS mean_age_days
FROM ({LATEST_STATE_SQL}) WHERE object_type IS DISTINCT FROM 'COMPLETED' GROUP BY agent"""

SNAPSHOT_MID_2025_SQL = LATEST_STATE_SQL.replace(
    "WHERE id IS NOT NULL", "WHERE id IS NOT NULL AND extracted_at <= TIMESTAMPTZ '2025-07-01 00:00:00+00:00'")

QUALITY_PROFILE_SQL = """WITH d AS (SELECT count(*) AS n FROM (SELECT DISTINCT * FROM work_items))
SELECT 'rows' AS metric, CAST(NULL AS VARCHAR) AS column_name, count(*) AS value FROM work_items
UNION ALL SELECT 'nulls', name, nulls FROM (UNPIVOT (SELECT {null_counts} FROM work_items) ON COLUMNS(*) INTO NAME name VALUE nulls)
UNION ALL SELECT 'duplicate_rows', NULL, (SELECT count(*) FROM work_items) - (SELECT n FROM d)
UNION ALL SELECT 'distinct_plants', NULL, count(DISTINCT plant) FROM work_items
UNION ALL SELECT 'distinct_tasks', NULL, count(DISTINCT task_text) FROM work_items""".format(
    null_counts=", ".join(
        f"count(*) FILTER (WHERE {c} IS NULL) AS {c}" for c in _WI_COLS.format(
            plant="plant", text="work_item_text").replace(" ", "").split(",")))

AGENT_WORK_SESSIONS_SQL = over_classified("""SELECT agent, min(start_serial) AS session_start,
  max(start_serial) AS session_end, count(*) AS items
FROM (SELECT *, sum(brk) OVER (PARTITION BY agent ORDER BY start_serial ROWS UNBOUNDED PRECEDING) AS sid
      FROM (SELECT agent, start_serial,
                   CASE WHEN lag(start_serial) OVER (PARTITION BY agent ORDER BY start_serial) IS NULL
                          OR start_serial - lag(start_serial) OVER (PARTITION BY agent ORDER BY start_serial) > 1.0 / 24
                        THEN 1 ELSE 0 END AS brk
            FROM c WHERE start_serial IS NOT NULL))
GROUP BY agent, sid""")

COORDINATOR_CATEGORY_MIX_SQL = over_classified(
    "SELECT billing_coordinator, " + ", ".join(_mix_cell(c) for c in _MIX)
    + f", CASE WHEN count(id) = 0 THEN NULL ELSE {label(round2(' + '.join(_mix_value(c) for c in _MIX)))} END AS total"
    + " FROM c WHERE billing_coordinator IS NOT NULL GROUP BY billing_coordinator")

BACKLOG_AGING_SQL = f"""SELECT agent, CASE WHEN age >= 366 THEN 'over 365' WHEN age >= 91 THEN '91-365'
    WHEN age >= 31 THEN '31-90' WHEN age >= 8 THEN '8-30' WHEN age >= 0 THEN '0-7' WHEN age < 0 THEN 'not started' ELSE 'unknown' END AS age_bucket,
  CAST(CASE WHEN age >= 366 THEN 5 WHEN age >= 91 THEN 4 WHEN age >= 31 THEN 3 WHEN age >= 8 THEN 2
    WHEN age >= 0 THEN 1 WHEN age < 0 THEN 0 ELSE 6 END AS INTEGER) AS bucket_no, count(*) AS open_items
FROM (SELECT agent, floor(46023 - start_serial) AS age FROM ({LATEST_STATE_SQL})
      WHERE object_type IS DISTINCT FROM 'COMPLETED') GROUP BY 1, 2, 3"""

WORK_ITEM_VALIDATION_SQL = f"""SELECT w.*, list_filter([
    CASE WHEN w.work_item_text IS NOT NULL AND contains({normalized('w.work_item_text')}, 'is currently being processed') THEN 'lock_message' END,
    CASE WHEN {number('w.plant')} IS NULL THEN 'no_plant_number' END,
    CASE WHEN {number('w.plant')} IS NOT NULL AND {number('w.plant')} NOT IN (SELECT plant_key FROM ({DIRECTORY_SQL}) WHERE plant_key IS NOT NULL) THEN 'plant_not_listed' END,
    CASE WHEN w.agent IS NULL OR w.agent NOT IN {_AGENTS} THEN 'agent_not_listed' END,
    CASE WHEN w.task_text IS NULL OR w.task_text NOT IN (SELECT task_text FROM task_categories) THEN 'unknown_task' END
  ], lambda x: x IS NOT NULL) AS reasons
FROM work_items w"""
WORK_ITEM_VALIDATION_SQL = f"SELECT *, len(reasons) = 0 AS valid FROM ({WORK_ITEM_VALIDATION_SQL})"

# Query name -> statement, for the jobs that have one.
ORACLE_SQL = {
    "classified_work_items": CLASSIFIED_SQL,
    "normalize_text": NORMALIZE_TEXT_SQL,
    "exclude_phrase": EXCLUDE_PHRASE_SQL,
    "enrich_plants": ENRICHED_SQL,
    "enrich_plants_null_safe": ENRICHED_NULL_SAFE_SQL,
    "filter_agents": FILTER_AGENTS_SQL,
    "categorize": CATEGORIZE_SQL,
    "detail": DETAIL_SQL,
    "apex_subset": APEX_SUBSET_SQL,
    "command_subset": COMMAND_SUBSET_SQL,
    "inventory_scope": INVENTORY_SCOPE_SQL,
    "derived_fields": DERIVED_FIELDS_SQL,
    "agent_performance": AGENT_PERFORMANCE_SQL,
    "coordinator_performance": COORDINATOR_PERFORMANCE_SQL,
    "top_plants": TOP_PLANTS_SQL,
    "category_mix": CATEGORY_MIX_SQL,
    "inventory": INVENTORY_SQL,
    "inventory_summed": INVENTORY_SUMMED_SQL,
    "coordinator_summary": COORDINATOR_SUMMARY_SQL,
    "category_crosstab": CATEGORY_CROSSTAB_SQL,
    "quality_profile": QUALITY_PROFILE_SQL,
    "unmatched_plants": UNMATCHED_PLANTS_SQL,
    "join_coverage": JOIN_COVERAGE_SQL,
    "category_counts": CATEGORY_COUNTS_SQL,
    "system_counts": SYSTEM_COUNTS_SQL,
    "agent_counts": AGENT_COUNTS_SQL,
    "stage_funnel": STAGE_FUNNEL_SQL,
    "duplicate_rows": DUPLICATE_ROWS_SQL,
    "directory_duplicate_plants": DIRECTORY_DUPLICATE_PLANTS_SQL,
    "unmapped_tasks": UNMAPPED_TASKS_SQL,
    "plant_code_audit": PLANT_CODE_AUDIT_SQL,
    "agent_code_audit": AGENT_CODE_AUDIT_SQL,
    "extract_file_summary": EXTRACT_FILE_SUMMARY_SQL,
    "late_extract_rows": LATE_EXTRACT_ROWS_SQL,
    "monthly_category_trend": MONTHLY_CATEGORY_TREND_SQL,
    "weekly_system_volume": WEEKLY_SYSTEM_VOLUME_SQL,
    "ticket_lag_by_category": TICKET_LAG_BY_CATEGORY_SQL,
    "plant_completion_rates": PLANT_COMPLETION_RATES_SQL,
    "region_unit_monthly_quantity": REGION_UNIT_MONTHLY_QUANTITY_SQL,
    "top_customers_per_category": TOP_CUSTOMERS_PER_CATEGORY_SQL,
    "top_issues_per_category": TOP_ISSUES_PER_CATEGORY_SQL,
    "issue_word_counts": ISSUE_WORD_COUNTS_SQL,
    "multi_item_tickets": MULTI_ITEM_TICKETS_SQL,
    "coordinator_workload_share": COORDINATOR_WORKLOAD_SHARE_SQL,
    "days_spent_histogram": DAYS_SPENT_HISTOGRAM_SQL,
    "month_over_month_change": MONTH_OVER_MONTH_CHANGE_SQL,
    "median_days_by_coordinator": MEDIAN_DAYS_BY_COORDINATOR_SQL,
    "region_coordinator_rollup": REGION_COORDINATOR_ROLLUP_SQL,
    "sales_district_summary": SALES_DISTRICT_SUMMARY_SQL,
    "repeated_ids": REPEATED_IDS_SQL,
    "open_backlog_by_agent": OPEN_BACKLOG_BY_AGENT_SQL,
    "work_item_history_merge": LATEST_STATE_SQL,
    "work_item_snapshot_as_of": SNAPSHOT_MID_2025_SQL,
    "table_roundtrip": "SELECT * FROM work_items",
    "work_item_load": WORK_ITEM_LOAD_SQL,
    "agent_work_sessions": AGENT_WORK_SESSIONS_SQL,
    "coordinator_category_mix": COORDINATOR_CATEGORY_MIX_SQL,
    "backlog_aging": BACKLOG_AGING_SQL,
    "work_item_validation": WORK_ITEM_VALIDATION_SQL,
}

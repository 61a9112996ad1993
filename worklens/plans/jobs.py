"""Ready-to-run jobs over a folder of tables.

Each job takes a session and the folder holding ``work_items``,
``plant_directory``, ``task_categories`` and ``workbook_files`` (one Parquet
table each) and returns the job's result as a lazy DataFrame.  Jobs that keep
state or write tables put them in fresh folders under the session's shared
checkpoint folder (``spark.checkpoint.dir``).
"""

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from worklens.config import BACKLOG_AS_OF, REPORT_AGENTS
from worklens.functions import contains_ci, utc_wall_clock
from worklens.operators import directory_history as DH
from worklens.operators import history as H
from worklens.operators import incident_analysis as IA
from worklens.operators import prepare as P
from worklens.operators import quality as Q
from worklens.operators import reports as R
from worklens.operators import timelines as TL
from worklens.operators import trends as TR
from worklens.schema import ROW_IDENTITY, WORK_ITEM_COLUMNS
from worklens.session import scratch_path, stored
from worklens.sources import sinks as S
from worklens.sources import tables as TB


def work_items(spark: SparkSession, root: str) -> DataFrame:
    return TB.read_table(spark, root, "work_items")


def plant_directory(spark: SparkSession, root: str) -> DataFrame:
    return TB.read_table(spark, root, "plant_directory")


def task_categories(spark: SparkSession, root: str) -> DataFrame:
    return TB.read_table(spark, root, "task_categories")


def classified_work_items(spark: SparkSession, root: str) -> DataFrame:
    """Normalised, lock-free, plant-enriched, report-agent, categorised rows."""
    return P.classify_work_items(work_items(spark, root), plant_directory(spark, root),
                                 task_categories(spark, root), REPORT_AGENTS)


# -- loads and sources ---------------------------------------------------------

def work_item_load(spark, root):
    """Write the curated work items (declared types, snake_case names, normalised
    text) as a table and read it back."""
    return stored(TB.curate_work_items(work_items(spark, root)), "curated_work_items")


def raw_extract_load(spark, folder):
    """Load the raw CSV extracts in ``folder`` as typed work items, written as a table."""
    return stored(TB.load_work_items(spark, folder, "csv").select(*WORK_ITEM_COLUMNS), "raw_work_items")


def plant_directory_load(spark, root):
    """The plant directory with its lenient numeric ``plant_key``."""
    return TB.load_plant_directory(plant_directory(spark, root))


def schema_check(spark, root):
    """Which of the 23 expected source columns the work-item table has."""
    return TB.schema_check(spark, work_items(spark, root))


def table_roundtrip(spark, root):
    """Write work items and the directory as named tables under one root and
    read both back with the same schemas; returns the work items."""
    wi, directory = work_items(spark, root), plant_directory(spark, root)
    out = scratch_path(spark, "tables")
    tables = {"work_items": wi, "plant_directory": directory}
    S.write_tables(tables, out)
    back = S.read_tables(spark, out, list(tables), {name: df.schema for name, df in tables.items()})
    if back["plant_directory"].count() != directory.count():
        raise RuntimeError("the plant directory read back differs from the one written")
    return back["work_items"]


def partitioned_work_item_store(spark, root):
    """Curated work items stored partitioned by extract year and month."""
    curated = TB.curate_work_items(work_items(spark, root))
    return S.write_partitioned_by_extract_month(curated, scratch_path(spark, "work_item_store"))


# -- preparation steps ---------------------------------------------------------

def normalize_text(spark, root):
    from worklens.functions import normalize_text as normalized
    return work_items(spark, root).select("source_file", "source_row", "id",
                                          normalized("work_item_text").alias("normalized"))


def exclude_phrase(spark, root):
    return P.exclude_lock_messages(work_items(spark, root))


def enrich_plants(spark, root):
    return P.enrich_plants(work_items(spark, root), plant_directory(spark, root))


def enrich_plants_null_safe(spark, root):
    return P.enrich_plants(work_items(spark, root), plant_directory(spark, root),
                           match_null_keys=True)


def filter_agents(spark, root):
    return P.filter_agents(work_items(spark, root), REPORT_AGENTS)


def categorize(spark, root):
    return P.categorize(work_items(spark, root), task_categories(spark, root))


def derived_fields(spark, root):
    return P.derived_fields(work_items(spark, root))


# -- report tables -------------------------------------------------------------

def detail(spark, root):
    return P.detail_rows(classified_work_items(spark, root))


def apex_subset(spark, root):
    return P.apex_subset(classified_work_items(spark, root))


def command_subset(spark, root):
    return P.command_subset(classified_work_items(spark, root))


def inventory_scope(spark, root):
    return P.inventory_scope(classified_work_items(spark, root))


def agent_performance(spark, root):
    return R.scorecard(classified_work_items(spark, root), "agent")


def coordinator_performance(spark, root):
    rows = classified_work_items(spark, root).filter(F.col("billing_coordinator").isNotNull())
    return R.scorecard(rows, "billing_coordinator")


def agent_performance_by_system(spark, root):
    """The scorecard with the system that the task names as a further key."""
    systems = F.array_compact(F.array(*[F.when(contains_ci("task_text", name), F.lit(name)) for name in ("APEX", "COMMAND")]))
    rows = classified_work_items(spark, root).withColumn("system", F.explode(systems))
    return R.scorecard(rows, ["system", "agent"])


def agent_monthly_scorecard(spark, root):
    rows = TR.with_start_month(classified_work_items(spark, root))
    return R.scorecard(rows, ["year", "month", "agent"])


def top_plants(spark, root):
    return R.top_plants(classified_work_items(spark, root))


def category_mix(spark, root):
    return R.category_mix(classified_work_items(spark, root))


def inventory(spark, root):
    return R.inventory(classified_work_items(spark, root), "mean")


def inventory_summed(spark, root):
    return R.inventory(classified_work_items(spark, root), "sum")


def coordinator_summary(spark, root):
    return R.coordinator_summary(classified_work_items(spark, root))


def category_crosstab(spark, root):
    return R.category_crosstab(classified_work_items(spark, root))


# -- diagnostics -----------------------------------------------------------------

def quality_profile(spark, root):
    return Q.quality_profile(work_items(spark, root), identity=ROW_IDENTITY)


def unmatched_plants(spark, root):
    return Q.unmatched_plants(work_items(spark, root), plant_directory(spark, root))


def join_coverage(spark, root):
    return Q.join_coverage(work_items(spark, root), plant_directory(spark, root))


def category_counts(spark, root):
    return Q.category_counts(classified_work_items(spark, root))


def system_counts(spark, root):
    return Q.system_counts(classified_work_items(spark, root))


def agent_counts(spark, root):
    return Q.agent_counts(classified_work_items(spark, root))


def stage_funnel(spark, root):
    return Q.stage_funnel(work_items(spark, root), plant_directory(spark, root))


def duplicate_rows(spark, root):
    return Q.duplicate_rows(work_items(spark, root), identity=ROW_IDENTITY)


def directory_duplicate_plants(spark, root):
    return Q.directory_duplicate_plants(plant_directory(spark, root))


def unmapped_tasks(spark, root):
    return Q.unmapped_tasks(work_items(spark, root), task_categories(spark, root))


def plant_code_audit(spark, root):
    return Q.plant_code_audit(work_items(spark, root), plant_directory(spark, root))


def agent_code_audit(spark, root):
    return Q.agent_code_audit(work_items(spark, root))


def extract_file_summary(spark, root):
    return Q.extract_file_summary(work_items(spark, root))


def late_extract_rows(spark, root):
    return Q.late_extract_rows(work_items(spark, root))


def work_item_validation(spark, root):
    """Validate every work item; valid rows and quarantined rows are written
    to their own tables, and the validated rows are returned."""
    from worklens.operators.quality import split_validated
    validated = Q.validate_work_items(work_items(spark, root), plant_directory(spark, root),
                                      task_categories(spark, root))
    return split_validated(validated, scratch_path(spark, "validation"))


# -- trends and breakdowns ---------------------------------------------------------

def monthly_category_trend(spark, root):
    return TR.monthly_category_trend(classified_work_items(spark, root))


def weekly_system_volume(spark, root):
    return TR.weekly_system_volume(classified_work_items(spark, root))


def ticket_lag_by_category(spark, root):
    return TR.ticket_lag_by_category(classified_work_items(spark, root))


def plant_completion_rates(spark, root):
    return TR.plant_completion_rates(classified_work_items(spark, root))


def region_unit_monthly_quantity(spark, root):
    return TR.region_unit_monthly_quantity(classified_work_items(spark, root))


def top_customers_per_category(spark, root):
    return TR.top_customers_per_category(classified_work_items(spark, root))


def top_issues_per_category(spark, root):
    return TR.top_issues_per_category(classified_work_items(spark, root))


def issue_word_counts(spark, root):
    return TR.issue_word_counts(classified_work_items(spark, root))


def multi_item_tickets(spark, root):
    return TR.multi_item_tickets(classified_work_items(spark, root))


def coordinator_workload_share(spark, root):
    return TR.coordinator_workload_share(classified_work_items(spark, root))


def days_spent_histogram(spark, root):
    return TR.days_spent_histogram(classified_work_items(spark, root))


def month_over_month_change(spark, root):
    return TR.month_over_month_change(classified_work_items(spark, root))


def median_days_by_coordinator(spark, root):
    return TR.median_days_by_coordinator(classified_work_items(spark, root))


def region_coordinator_rollup(spark, root):
    return TR.region_coordinator_rollup(classified_work_items(spark, root))


def sales_district_summary(spark, root):
    return TR.sales_district_summary(work_items(spark, root))


# -- history -------------------------------------------------------------------------

def repeated_ids(spark, root):
    return H.repeated_ids(work_items(spark, root))


def open_backlog_by_agent(spark, root):
    return H.open_backlog(H.latest_backlog_states(work_items(spark, root)), BACKLOG_AS_OF)


def work_item_snapshot_as_of(spark, root, as_of="2025-07-01 00:00:00+00:00"):
    return H.snapshot_as_of(work_items(spark, root), as_of)


def work_item_history_merge(spark, root):
    from worklens.plans.history_merge import merge_extract_history
    return merge_extract_history(spark, work_items(spark, root),
                                 scratch_path(spark, "history"))


# -- items and the directory over time ------------------------------------------------

def plant_directory_snapshots(spark: SparkSession, root: str) -> DataFrame:
    return TB.read_table(spark, root, "plant_directory_snapshots")


def plant_directory_history(spark, root):
    """Every version of the plant directory with its validity period, stored as a table."""
    return DH.update_directory_history(plant_directory_snapshots(spark, root), scratch_path(spark, "directory_history"))


def coordinator_restatement(spark, root):
    """Past months per coordinator, with the directory of their time and with today's."""
    return DH.coordinator_restatement(work_items(spark, root), plant_directory_snapshots(spark, root),
                                      task_categories(spark, root))


def monthly_figures_development(spark, root):
    """How each work month's figures grew as later extracts came in."""
    return TL.monthly_development(work_items(spark, root))


def recurring_incidents(spark, root):
    """How often a customer has the same incident at the same plant again within 30 days."""
    wanted = work_items(spark, root).select("id", "task_text", "plant", "sold_to_party", "object_type", "start_serial", "end_serial", *H.STATE_ORDER)
    return TL.recurring_incidents(P.categorize(H.latest_per_id(wanted), task_categories(spark, root)), 30)


def daily_backlog_curve(spark, root, first="2024-01-01", last="2025-12-31"):
    """Work items opened, closed and open per agent on every day."""
    wanted = work_items(spark, root).select("id", "agent", "object_type", "start_serial", "end_serial", *H.STATE_ORDER)
    return TL.daily_backlog(H.latest_per_id(wanted), first, last)


def rolling_active_items(spark, root, first="2024-01-01", last="2025-12-31"):
    """Distinct items active per agent in the 90 days up to each day, from stored daily summaries."""
    path = scratch_path(spark, "active_items")
    TL.store_summaries(work_items(spark, root), path)
    return TL.rolling_active_items(TL.stored_summaries(spark, path), first, last, 90)


def state_transition_times(spark, root):
    """How often each state of a work item follows another, and after how long."""
    return TL.state_transitions(work_items(spark, root))


# -- landed workbooks ------------------------------------------------------------------

def workbook_files(spark: SparkSession, root: str) -> DataFrame:
    return TB.read_table(spark, root, "workbook_files")


def workbook_ingest(spark, root):
    """Decode every landed workbook into rows with the source schema, written
    as a table (reruns skip files already ingested)."""
    from worklens.plans.workbook_ingest import ingest_new_workbooks, ingested_rows
    target = scratch_path(spark, "workbook_rows")
    ingest_new_workbooks(spark, workbook_files(spark, root), target)
    return ingested_rows(spark, target)


def incremental_workbook_ingest(spark, root):
    """Ingest the landing folder incrementally: a first run loads every file,
    a repeated run finds nothing new and leaves the rows unchanged."""
    from worklens.plans.workbook_ingest import ingest_new_workbooks, ingested_rows
    target = scratch_path(spark, "workbook_rows")
    ingest_new_workbooks(spark, workbook_files(spark, root), target)
    ingest_new_workbooks(spark, workbook_files(spark, root), target)
    return ingested_rows(spark, target)


# -- the monthly run -----------------------------------------------------------------------

def monthly_report_bundle(spark, root, period=None):
    """Write the seven report tables of a period and return the manifest."""
    from worklens.plans.monthly import write_report_bundle
    return write_report_bundle(spark, classified_work_items(spark, root),
                               scratch_path(spark, "reports"), period)


def workbook_report_backfill(spark, root):
    """The monthly reports of every landed workbook; returns the agents' scorecards."""
    from worklens.plans.backfill import backfill_workbooks, scorecards
    target = scratch_path(spark, "workbook_reports")
    backfill_workbooks(workbook_files(spark, root), plant_directory(spark, root), task_categories(spark, root), target)
    return scorecards(spark, target)


def period_report_diff(spark, root, old="2025-11", new="2025-12"):
    """What changed in the reports from one period to another; a period's
    extracts are those taken in the month after it."""
    from worklens.operators.report_changes import report_changes
    period = F.date_format(F.add_months(utc_wall_clock("extracted_at"), -1), "yyyy-MM")
    items = work_items(spark, root).withColumn("period", period).filter(F.col("period").isin(old, new))
    return report_changes(P.classify_work_items(items, plant_directory(spark, root), task_categories(spark, root)), old, new)


def category_subsets(spark, root):
    """Classified rows stored one folder per category, with their subset number."""
    from worklens.plans.monthly import write_category_subsets
    return write_category_subsets(classified_work_items(spark, root),
                                  scratch_path(spark, "category_subsets"))


# -- streaming ---------------------------------------------------------------------------------

def _stream(spark, root):
    from worklens.streaming import read_extract_stream
    # Spark streams folders only; as a pattern, the name also fits a table of one file.
    return read_extract_stream(spark, f"{root.rstrip('/')}/{{work_items.parquet}}")


def streaming_classified_append(spark, root):
    """Stream the work items through the monthly job's core into an appended table."""
    from worklens.streaming import classified_append, run_until_caught_up
    sink = scratch_path(spark, "classified_stream")
    run_until_caught_up(classified_append(_stream(spark, root), plant_directory(spark, root),
                                          task_categories(spark, root), sink, sink + "-ckpt"))
    return spark.read.parquet(sink)


def streaming_phrase_filter_append(spark, root):
    from worklens.streaming import phrase_filter_append, run_until_caught_up
    sink = scratch_path(spark, "cleaned_stream")
    run_until_caught_up(phrase_filter_append(_stream(spark, root), sink, sink + "-ckpt"))
    return spark.read.parquet(sink)


def streaming_deduplicated_append(spark, root):
    from worklens.streaming import deduplicated_append, run_until_caught_up
    sink = scratch_path(spark, "dedup_stream")
    run_until_caught_up(deduplicated_append(_stream(spark, root), sink, sink + "-ckpt"))
    return spark.read.parquet(sink)


def streaming_category_counts(spark, root):
    from worklens.streaming import category_counts_table, run_until_caught_up
    table = scratch_path(spark, "category_counts_stream")
    run_until_caught_up(category_counts_table(_stream(spark, root), plant_directory(spark, root),
                                              task_categories(spark, root), table,
                                              table + "-ckpt"))
    return spark.read.parquet(table)


def streaming_hourly_extract_counts(spark, root):
    from worklens.streaming import hourly_extract_counts, run_until_caught_up
    from worklens.streaming.queries import hourly_counts_result
    partials = scratch_path(spark, "hourly_partials")
    run_until_caught_up(hourly_extract_counts(_stream(spark, root), partials, partials + "-ckpt"))
    return hourly_counts_result(spark, partials)


def streaming_open_backlog(spark, root):
    from worklens.streaming import open_backlog_state, run_until_caught_up
    from worklens.streaming.queries import open_backlog_result
    state = scratch_path(spark, "backlog_state")
    run_until_caught_up(open_backlog_state(_stream(spark, root), state, state + "-ckpt"))
    return open_backlog_result(spark, state)


# -- approximate, sampled and graph jobs ---------------------------------------------------

def approx_distinct_tickets_by_plant(spark, root):
    from worklens.operators.approx import approx_distinct_tickets_by_plant as run
    return run(classified_work_items(spark, root))


def approx_days_percentiles_by_agent(spark, root):
    from worklens.operators.approx import approx_days_percentiles_by_agent as run
    return run(classified_work_items(spark, root))


def approx_top_issue_texts(spark, root):
    from worklens.operators.approx import frequent_issue_texts
    return frequent_issue_texts(classified_work_items(spark, root))


def approx_quantity_quantiles_by_unit(spark, root):
    from worklens.operators.approx import approx_quantity_quantiles_by_unit as run
    return run(work_items(spark, root))


def stratified_category_sample(spark, root):
    from worklens.operators.sampling import stratified_category_sample as run
    return run(classified_work_items(spark, root))


def agent_work_sessions(spark, root):
    from worklens.operators.sessions import work_sessions
    return work_sessions(classified_work_items(spark, root), "agent")


def incident_clusters(spark, root):
    from worklens.operators.graph import incident_clusters as run
    return run(work_items(spark, root))


# -- learned and statistical jobs ----------------------------------------------------------

def _categorized_normalized(spark, root):
    return P.categorize(P.normalize_column(work_items(spark, root)), task_categories(spark, root))


def unmapped_task_classifier(spark, root):
    """Predicted categories for work items whose task the taxonomy does not know."""
    from worklens.operators.models import predict_unmapped_tasks
    return predict_unmapped_tasks(_categorized_normalized(spark, root))


def resolution_time_model(spark, root):
    """Predicted days to resolve every open work item."""
    from worklens.operators.models import predict_open_resolution
    return predict_open_resolution(work_items(spark, root))


def agent_volume_anomalies(spark, root):
    from worklens.operators.models import agent_volume_anomalies as run
    return run(classified_work_items(spark, root))


def issue_text_clusters(spark, root):
    from worklens.operators.models import issue_text_clusters as run
    return run(classified_work_items(spark, root))


def category_volume_forecast(spark, root):
    from worklens.operators.models import category_volume_forecast as run
    return run(classified_work_items(spark, root))



# -- further reports in the same domain -----------------------------------------------------

def coordinator_category_mix(spark, root):
    """The category mix with the billing coordinator as the grouping key."""
    rows = classified_work_items(spark, root).filter(F.col("billing_coordinator").isNotNull())
    return R.category_mix(rows, "billing_coordinator")


def backlog_aging(spark, root):
    """Open items in their latest state per agent and age bucket."""
    return H.backlog_aging(H.latest_backlog_states(work_items(spark, root)), BACKLOG_AS_OF)


def agent_month_change(spark, root):
    """Each agent's monthly tickets and mean days against the previous month."""
    card = R.scorecard(TR.with_start_month(classified_work_items(spark, root)),
                       ["year", "month", "agent"])
    return TR.change_from_previous_month(card, ["agent"], ["tickets_processed", "avg_days_spent"])


# -- incident analyses and tables for others ------------------------------------------------

def _latest_classified(spark, root, *columns):
    """Every item once, in its latest state, with its category."""
    rows = work_items(spark, root).select("id", "task_text", *columns, *H.STATE_ORDER)
    return P.categorize(H.latest_per_id(rows), task_categories(spark, root))


def completion_time_curve(spark, root):
    """Share of each category's incidents still open after so many days, open ones included."""
    return IA.completion_time_curve(_latest_classified(spark, root, "object_type", "start_serial", "end_serial"))


def ticket_incident_paths(spark, root):
    """Which incident categories follow each other on a delivery ticket."""
    return IA.ticket_incident_paths(_latest_classified(spark, root, "ticket", "start_serial"))


def incident_drivers(spark, root):
    """Plants, customers, products and other values where a category is unusually frequent."""
    return IA.incident_drivers(stored(IA.value_counts(classified_work_items(spark, root)), "value_counts"))


def shareable_work_items(spark, root):
    """Work items whose customers, staff and documents are tokens, written as a table.

    The session setting ``worklens.sharing.secret`` keeps tokens equal from run to run;
    without it, every run has a random secret of its own.
    """
    from worklens.operators.sharing import shareable
    secret = spark.conf.get("worklens.sharing.secret", None)
    return stored(shareable(work_items(spark, root), secret.encode() if secret else secrets.token_bytes(32)), "shareable_work_items")


def reporting_star_schema(spark, root):
    """Facts and dimensions of all extracts: the earlier ones in one load, then the newest."""
    from worklens.plans.star_schema import dimension_members, load_extracts
    rows, out = work_items(spark, root), scratch_path(spark, "star_schema")
    newest = rows.agg(F.max_by("source_file", "extracted_at")).first()[0]
    load_extracts(rows.filter(F.col("source_file") != newest), out)
    load_extracts(rows.filter(F.col("source_file") == newest), out)
    return dimension_members(spark, out, task_categories(spark, root))

"""Job entry points: each reads the tables of one folder and returns a DataFrame.

Every function takes ``(spark, tables_dir)`` plus keyword parameters with
defaults, reads the inputs with declared schemas and runs one job or report
over the whole tables. Jobs that write (result tables, quarantine, event
tables, diagram files) do so below a fresh folder inside the shared folder
named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formgraph import config
from formgraph.functions.rules import broadcast_if_small, rule_catalog
from formgraph.operators import answers as A
from formgraph.operators import diagrams as D
from formgraph.operators import graph as G
from formgraph.operators import graph_analysis as GA
from formgraph.operators import quality as Q
from formgraph.plans import batch, search, versions
from formgraph.plans.conversion import Conversion
from formgraph.session import run_dir
from formgraph.sources import tables as T
from formgraph.sources.diagram_files import export_diagrams
from formgraph.sources.results_table import ResultsTable, append_table
from formgraph.streaming import changes as C
from formgraph.streaming.refresh import start_refresh
from formgraph.streaming.source import read_change_stream

AS_OF = config.DEFAULT_AS_OF
BASE_DIR = config.DEFAULT_BASE_DIR


def open_recent(spark: SparkSession, tables_dir: str, as_of: dt.datetime = AS_OF,
                lookback: dt.timedelta = config.DEFAULT_LOOKBACK, **kw) -> Conversion:
    """The conversion of the recently changed submissions, for several reports.

    Reports on recent submissions take it in place of the folder and then share
    its rows: ``with open_recent(spark, folder) as recent: graph_edges(spark, recent)``.
    """
    return Conversion(T.FormTables.load(spark, tables_dir), cutoff=config.cutoff_epoch(as_of, lookback), as_of=as_of, **kw)


def _recent(spark: SparkSession, tables: str | Conversion, as_of: dt.datetime = AS_OF, **kw) -> Conversion:
    return tables if isinstance(tables, Conversion) else open_recent(spark, tables, as_of, **kw)


def _history(spark: SparkSession, tables_dir: str, as_of: dt.datetime = AS_OF, **kw) -> Conversion:
    return Conversion(T.FormTables.load(spark, tables_dir), cutoff=None, as_of=as_of, **kw)


# -- extract and attribute view ----------------------------------------------

def workflow_form_answers(spark: SparkSession, tables_dir: str, form_id: str = config.FORM_ID) -> DataFrame:
    """Each answer of the workflow form as ``(sid, element, value)``."""
    return A.workflow_form_answers(T.read_answers(spark, tables_dir), form_id)


def recent_headers(spark: SparkSession, tables_dir: str, as_of: dt.datetime = AS_OF,
                   lookback: dt.timedelta = config.DEFAULT_LOOKBACK) -> DataFrame:
    """Headers changed at or after ``as_of - lookback``, all forms."""
    return A.recent_headers(T.read_headers(spark, tables_dir), config.cutoff_epoch(as_of, lookback))


def distinct_answer_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The answer keys the workflow form has ever used, with usage counts."""
    return A.distinct_answer_keys(A.workflow_form_answers(T.read_answers(spark, tables_dir)))


def answers_with_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every workflow answer joined to its submission header."""
    return A.answers_with_headers(T.read_answers(spark, tables_dir), T.read_headers(spark, tables_dir))


def recent_submission_cells(spark: SparkSession, tables: str | Conversion, as_of: dt.datetime = AS_OF) -> DataFrame:
    """One cell per recent submission and per answer key of the form."""
    conv = _recent(spark, tables, as_of)
    keys = A.answer_keys(A.workflow_form_answers(conv.tables.answers))
    return A.dense_cells(conv.cells, keys).select("sid", "changed_date", "element", "value")


def fetch_recent_submissions(spark: SparkSession, tables: str | Conversion, as_of: dt.datetime = AS_OF) -> DataFrame:
    """The wide extract: one row per recent submission, one column per key, by sid."""
    conv = _recent(spark, tables, as_of)
    keys = A.answer_keys(A.workflow_form_answers(conv.tables.answers))
    return A.wide_submissions(conv.cells, keys)


def submission_metadata(spark: SparkSession, tables: str | Conversion, as_of: dt.datetime = AS_OF) -> DataFrame:
    """The single-value fields of each recent submission."""
    return _recent(spark, tables, as_of).metadata.select(
        "sid", "changed_date", "workflow_name", "submit_as", "your_role", "final_element", "implemented")


def prepared_recent_cells(spark: SparkSession, tables: str | Conversion, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Recent cells with the first predecessor forced to 0 and empty answers dropped."""
    return _recent(spark, tables, as_of).prepared


def classified_step_fields(spark: SparkSession, tables: str | Conversion, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Step fields of recent submissions tagged with their role."""
    return _recent(spark, tables, as_of).classified


def role_lists(spark: SparkSession, tables: str | Conversion, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Per recent submission and role, the step values ordered by slot."""
    return _recent(spark, tables, as_of).role_lists


def step_records(spark: SparkSession, tables: str | Conversion, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Typed, numbered step records of every recent submission."""
    return _recent(spark, tables, as_of).steps


# -- verdicts and graphs -------------------------------------------------------

def dangling_step_references(spark: SparkSession, tables: str | Conversion, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Steps of recent submissions whose predecessor names no existing position."""
    from formgraph.operators.submissions import dangling_references

    return dangling_references(_recent(spark, tables, as_of).submissions)


def rejected_submissions(spark: SparkSession, tables: str | Conversion, as_of: dt.datetime = AS_OF,
                         quarantine_dir: str | None = None) -> DataFrame:
    """Recent submissions that cannot be converted, with the first reason."""
    rejects = _recent(spark, tables, as_of).rejects
    target = quarantine_dir or run_dir(spark, "quarantine")
    append_table(rejects.withColumn("as_of", F.lit(config.path_stamp(as_of))), target)
    return spark.read.parquet(target).where(F.col("as_of") == config.path_stamp(as_of)).select("sid", "reason")


def graph_nodes(spark: SparkSession, tables: str | Conversion, as_of: dt.datetime = AS_OF) -> DataFrame:
    return _recent(spark, tables, as_of).nodes()


def graph_edges(spark: SparkSession, tables: str | Conversion, as_of: dt.datetime = AS_OF) -> DataFrame:
    return _recent(spark, tables, as_of).edges()


def reachable_nodes(spark: SparkSession, tables: str | Conversion, as_of: dt.datetime = AS_OF) -> DataFrame:
    return _recent(spark, tables, as_of).reachable()


def step_node_ids(spark: SparkSession, tables: str | Conversion, as_of: dt.datetime = AS_OF) -> DataFrame:
    return G.step_node_ids(_recent(spark, tables, as_of).accepted_steps)


def children_by_parent(spark: SparkSession, tables: str | Conversion, as_of: dt.datetime = AS_OF) -> DataFrame:
    return G.children_by_parent(_recent(spark, tables, as_of).accepted)


def edge_visit_order(spark: SparkSession, tables: str | Conversion, as_of: dt.datetime = AS_OF) -> DataFrame:
    return G.edge_visit_order(_recent(spark, tables, as_of).accepted)


def flowchart_text(spark: SparkSession, tables: str | Conversion, as_of: dt.datetime = AS_OF) -> DataFrame:
    return _recent(spark, tables, as_of).flowchart_text()


def diagram_svg(spark: SparkSession, tables: str | Conversion, as_of: dt.datetime = AS_OF) -> DataFrame:
    return _recent(spark, tables, as_of).diagram_svg()


def result_records(spark: SparkSession, tables: str | Conversion, as_of: dt.datetime = AS_OF, base_dir: str = BASE_DIR) -> DataFrame:
    """Result rows of the accepted recent submissions."""
    return _recent(spark, tables, as_of, base_dir=base_dir).result_records()


# -- result table jobs ----------------------------------------------------------

def _target(spark: SparkSession, tables_dir: str, name: str, results_dir: str | None,
            copy_stored: bool = True) -> tuple[ResultsTable, str]:
    """The result table in ``results_dir`` and the folder of the job's other files.

    A lasting table is created empty if absent. Without a folder the job works
    on a new table, which starts as a copy of the stored one.
    """
    work = results_dir.rstrip("/") if results_dir else run_dir(spark, name)
    target = ResultsTable(spark, f"{work}/results")
    target.ensure(initial=T.read_results(spark, tables_dir) if copy_stored and not results_dir else None)
    return target, work


def convert_recent_submissions(spark: SparkSession, tables_dir: str, as_of: dt.datetime = AS_OF,
                               base_dir: str = BASE_DIR, results_dir: str | None = None) -> DataFrame:
    """The scheduled batch job; returns the result table, kept in ``results_dir`` if given."""
    target, work = _target(spark, tables_dir, "convert-recent", results_dir)
    return batch.convert_recent(spark, T.FormTables.load(spark, tables_dir), target, work, as_of=as_of,
                                base_dir=base_dir, storage_root=f"{work}/storage")


def convert_all_submissions(spark: SparkSession, tables_dir: str, as_of: dt.datetime = AS_OF,
                            base_dir: str = BASE_DIR, results_dir: str | None = None) -> DataFrame:
    """Backfill of the whole history into a new result table or the one in ``results_dir``."""
    target, work = _target(spark, tables_dir, "convert-all", results_dir, copy_stored=False)
    return batch.convert_all(spark, T.FormTables.load(spark, tables_dir), target, work, as_of=as_of,
                             base_dir=base_dir, storage_root=f"{work}/storage")


def catch_up_conversions(spark: SparkSession, tables_dir: str, as_of: dt.datetime = AS_OF,
                         base_dir: str = BASE_DIR, results_dir: str | None = None) -> DataFrame:
    """Convert the backlog of missing and outdated results."""
    target, work = _target(spark, tables_dir, "catch-up", results_dir)
    return batch.catch_up(spark, T.FormTables.load(spark, tables_dir), target, work, as_of=as_of,
                          base_dir=base_dir, storage_root=f"{work}/storage")


def upsert_actions(spark: SparkSession, tables_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """What the recent-conversion upsert would do to each stored or converted sid."""
    converted = _recent(spark, tables_dir, as_of).result_records().select("sid", "changed_date")
    return batch.upsert_actions(T.read_results(spark, tables_dir), converted)


def pending_conversions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return batch.pending_conversions(T.read_answers(spark, tables_dir), T.read_headers(spark, tables_dir),
                                     T.read_results(spark, tables_dir))


def ensure_results_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored result table with its declared schema (created empty if absent)."""
    from formgraph.sources.results_table import ensure_parquet_table

    return ensure_parquet_table(spark, T.table_path(tables_dir, "flowchart_results"))


def export_diagram_files(spark: SparkSession, tables: str | Conversion, as_of: dt.datetime = AS_OF,
                         base_dir: str = BASE_DIR) -> DataFrame:
    """Write one image per converted recent submission and return the manifest."""
    work = run_dir(spark, "export")
    rows_path = f"{work}/rows"
    _recent(spark, tables, as_of, base_dir=base_dir).result_records().write.parquet(rows_path)
    return export_diagrams(spark, spark.read.parquet(rows_path), f"{work}/storage")


def refresh_results_stream(spark: SparkSession, tables_dir: str, base_dir: str = BASE_DIR,
                           results_dir: str | None = None, feed_dir: str | None = None,
                           as_of: dt.datetime | None = None) -> DataFrame:
    """Read what is new in the change feed, reconvert the changed submissions, and return the result table.

    With ``results_dir`` the table, the diagram files, the quarantine and the
    place reached in the feed stay there, and the next call goes on from it.
    ``feed_dir`` holds the feed if it isn't among the other tables.
    """
    target, work = _target(spark, tables_dir, "refresh", results_dir)
    storage = f"{work}/storage" if results_dir else None
    query = start_refresh(spark, read_change_stream(spark, feed_dir or tables_dir), lambda: T.FormTables.load(spark, tables_dir),
                          target, work, f"{work}/checkpoint", base_dir=base_dir, storage_root=storage, as_of=as_of)
    query.awaitTermination()
    return target.read()


def repair_stored_results(spark: SparkSession, tables_dir: str, as_of: dt.datetime = AS_OF,
                          base_dir: str = BASE_DIR, results_dir: str | None = None) -> DataFrame:
    """Remove results of deleted submissions and give results that share an image file their own; returns the table.

    The removed rows and the image files that no result names any more are
    listed in ``removed`` and ``unused_files`` beside the table.
    """
    target, work = _target(spark, tables_dir, "repair", results_dir)
    batch.repair_results(T.read_headers(spark, tables_dir), target, work, f"{work}/storage", as_of, base_dir)
    return target.read()


# -- design versions --------------------------------------------------------------

def archive_design_versions(spark: SparkSession, tables_dir: str, archive_dir: str | None = None) -> DataFrame:
    """Convert the whole history and archive every design that is new or has changed; returns the archive.

    The archive stays in ``archive_dir``, with the rejected submissions beside
    it, and the next call goes on from it. Without a folder the job works on a
    copy of the stored archive.
    """
    work = archive_dir.rstrip("/") if archive_dir else run_dir(spark, "design-archive")
    if not archive_dir:
        T.read_design_versions(spark, tables_dir).write.parquet(f"{work}/versions")
    return versions.archive(_history(spark, tables_dir), f"{work}/versions", f"{work}/quarantine")


def design_revision_diffs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Steps and links that differ between successive stored versions of a design."""
    return versions.revision_diffs(T.read_design_versions(spark, tables_dir))


def publish_designs_as_of(spark: SparkSession, tables_dir: str, moment: dt.datetime = config.DEFAULT_AUDIT_MOMENT,
                          target_dir: str | None = None) -> DataFrame:
    """Redraw every archived design as it stood at ``moment`` into ``target_dir`` (a new folder if absent), apart from the current diagrams."""
    return versions.publish(T.read_design_versions(spark, tables_dir), moment, target_dir or run_dir(spark, "designs-as-of"))


def search_designs(spark: SparkSession, tables_dir: str, searches: tuple[str, ...] = config.EXAMPLE_SEARCHES,
                   index_dir: str | None = None) -> DataFrame:
    """The ten best archived designs for each of some searches over step labels.

    The index stays in ``index_dir`` and is brought up to date first; without a
    folder a new one is built.
    """
    index = search.update_index(T.read_design_versions(spark, tables_dir), index_dir or run_dir(spark, "design-index"))
    return search.search(index.read(), list(searches))


def preview_rule_change(spark: SparkSession, tables_dir: str, proposed: DataFrame) -> DataFrame:
    """Submissions whose verdict or diagram would change if ``proposed`` replaced the type rules; stores nothing."""
    return versions.rule_change(T.FormTables.load(spark, tables_dir), proposed)


# -- quality and catalogue reports ----------------------------------------------

def load_rule_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rule_catalog(T.read_role_rules(spark, tables_dir), T.read_type_rules(spark, tables_dir))


def answer_row_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag repeated or incomplete answer rows; flagged groups go to quarantine."""
    flagged = Q.answer_row_quality(T.read_answers(spark, tables_dir))
    target = run_dir(spark, "answer-quality")
    flagged.write.parquet(target)
    return spark.read.parquet(target)


def duplicate_answer_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.duplicate_answer_rows(T.read_answers(spark, tables_dir))


def form_field_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.form_field_catalog(T.read_answers(spark, tables_dir))


def repeated_field_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.repeated_field_conflicts(A.workflow_form_answers(T.read_answers(spark, tables_dir)))


def top_submissions_by_answer_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.top_submissions_by_answer_rows(T.read_answers(spark, tables_dir))


def header_clock_skew(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.header_clock_skew(T.read_headers(spark, tables_dir))


def draft_completion_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Draft and completed submissions per form and day of creation, whole history."""
    return Q.draft_completion_rates(T.read_headers(spark, tables_dir))


def audit_results_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.audit_results_table(T.read_results(spark, tables_dir))


def check_result_candidates(spark: SparkSession, tables: str | Conversion, as_of: dt.datetime = AS_OF) -> DataFrame:
    return Q.check_result_candidates(_recent(spark, tables, as_of).metadata)


def decode_diagram_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.decode_payloads(T.read_results(spark, tables_dir))


def orphan_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored results whose submission header no longer exists."""
    results = T.read_results(spark, tables_dir)
    headers = T.read_headers(spark, tables_dir).select("sid")
    answered = T.read_answers(spark, tables_dir).select("sid").distinct().withColumn("has_answers", F.lit(True))
    orphans = results.join(headers, "sid", "left_anti")
    return orphans.join(answered, "sid", "left").select(
        "sid", "changed_date", "saved_path", "load_timestamp", F.coalesce("has_answers", F.lit(False)).alias("has_answers"))


def saved_path_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    results = T.read_results(spark, tables_dir)
    return results.groupBy("saved_path").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sort_array(F.collect_list("sid")).alias("sids")
    ).where(F.col("n_rows") >= 2)


def conversion_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    results = T.read_results(spark, tables_dir)
    headers = T.read_headers(spark, tables_dir).select("sid", "changed")
    lag = F.expr("(unix_micros(load_timestamp) - unix_micros(changed_date)) div 1000000")
    return results.join(headers, "sid").select(
        "sid", lag.cast("long").alias("load_lag_seconds"),
        (F.col("changed") - F.unix_seconds("changed_date")).alias("behind_seconds"))


def submission_status(spark: SparkSession, tables: str | Conversion, as_of: dt.datetime = AS_OF,
                      form_id: str = config.FORM_ID) -> DataFrame:
    """The fate of every workflow submission in the answers or the headers."""
    conv = _recent(spark, tables, as_of)
    cutoff = config.cutoff_epoch(as_of)
    answered = conv.tables.answers.where(F.col("webform_id") == form_id).select("sid").distinct() \
        .withColumn("has_answers", F.lit(True))
    headers = A.latest_headers(conv.tables.headers.select("sid", "uid", "webform_id", "changed")) \
        .select("sid", "changed", (F.col("webform_id") == form_id).alias("form_header"))
    scope = answered.join(headers, "sid", "full").where(F.col("has_answers") | F.col("form_header"))
    verdicts = conv.submissions.select("sid", "reason", F.lit(True).alias("considered"))
    status = (
        F.when(F.col("changed").isNull(), F.lit("no_header"))
        .when(F.col("has_answers").isNull(), F.lit("no_answers"))
        .when(F.col("changed") < cutoff, F.lit("not_recent"))
        .when(F.col("reason").isNotNull(), F.lit("rejected"))
        .otherwise(F.lit("converted"))
    )
    return scope.join(verdicts, "sid", "left").select(
        "sid", status.alias("status"),
        F.when(status == "rejected", F.col("reason")).alias("reason"),
        F.timestamp_seconds("changed").alias("changed_date"))


def reject_reason_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected submissions per UTC day of last change and reason, with their share."""
    subs = _history(spark, tables_dir).submissions.select(
        "sid", "reason", F.date_from_unix_date(F.floor(F.unix_seconds("changed_date") / 86400).cast("int")).alias("day"))
    totals = subs.groupBy("day").agg(F.count(F.lit(1)).alias("considered"))
    counts = subs.where(F.col("reason").isNotNull()).groupBy("day", "reason").agg(F.count(F.lit(1)).alias("n_submissions"))
    return counts.join(totals, "day").select(
        "day", "reason", "n_submissions", (F.col("n_submissions") / F.col("considered")).alias("share"))


def step_type_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    conv = _history(spark, tables_dir)
    known = broadcast_if_small(conv.tables.type_rules.select("step_type").distinct().withColumn("known", F.lit(True)))
    usage = conv.steps.groupBy("step_type").agg(
        F.count(F.lit(1)).alias("n_steps"), F.count_distinct("sid").alias("n_submissions"))
    return usage.join(known, usage["step_type"].eqNullSafe(known["step_type"]), "left").select(
        usage["step_type"], "n_steps", "n_submissions", F.coalesce("known", F.lit(False)).alias("known"))


# -- graph reports ----------------------------------------------------------------

def submission_graph_stats(spark: SparkSession, tables: str | Conversion, as_of: dt.datetime = AS_OF) -> DataFrame:
    return GA.graph_stats(_recent(spark, tables, as_of).graph)


def unreachable_nodes(spark: SparkSession, tables: str | Conversion, as_of: dt.datetime = AS_OF) -> DataFrame:
    return GA.unreachable_nodes(_recent(spark, tables, as_of).graph)


def step_cycles(spark: SparkSession, tables: str | Conversion, as_of: dt.datetime = AS_OF) -> DataFrame:
    return GA.step_cycles(_recent(spark, tables, as_of).graph)


def open_leaves(spark: SparkSession, tables: str | Conversion, as_of: dt.datetime = AS_OF) -> DataFrame:
    return GA.open_leaves(_recent(spark, tables, as_of).graph)


def workflow_components(spark: SparkSession, tables: str | Conversion, as_of: dt.datetime = AS_OF) -> DataFrame:
    return GA.components(_recent(spark, tables, as_of).graph)


def longest_workflow_paths(spark: SparkSession, tables: str | Conversion, as_of: dt.datetime = AS_OF) -> DataFrame:
    return GA.longest_paths(_recent(spark, tables, as_of).graph)


def step_type_transitions(spark: SparkSession, tables: str | Conversion, as_of: dt.datetime = AS_OF) -> DataFrame:
    return GA.step_type_transitions(_recent(spark, tables, as_of).graph)


def conditions_missing_branch(spark: SparkSession, tables: str | Conversion, as_of: dt.datetime = AS_OF) -> DataFrame:
    return GA.conditions_missing_branch(_recent(spark, tables, as_of).graph)


def identical_workflow_groups(spark: SparkSession, tables: str | Conversion, as_of: dt.datetime = AS_OF) -> DataFrame:
    return GA.identical_workflow_groups(_recent(spark, tables, as_of).flowchart_text())


def label_term_counts(spark: SparkSession, tables: str | Conversion, as_of: dt.datetime = AS_OF) -> DataFrame:
    return GA.label_terms(_recent(spark, tables, as_of).graph)


def submitter_design_counts(spark: SparkSession, tables_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Designs drawn and implemented per submitter over the form's whole history."""
    return GA.submitter_design_counts(_history(spark, tables_dir, as_of).graph, D.flowchart_text_expr())


def role_implementation_rates(spark: SparkSession, tables: str | Conversion, as_of: dt.datetime = AS_OF) -> DataFrame:
    return GA.role_implementation_rates(_recent(spark, tables, as_of).result_records())


def graph_size_quantiles(spark: SparkSession, tables: str | Conversion, as_of: dt.datetime = AS_OF,
                         quantiles: tuple[float, ...] = (0.5, 0.9, 0.99)) -> DataFrame:
    """Approximate quantiles of steps and links per accepted recent graph."""
    stats = GA.graph_stats(_recent(spark, tables, as_of).graph)
    qs = F.array(*[F.lit(q) for q in quantiles])
    agg = stats.agg(
        F.percentile_approx("n_positions", qs, 10000).alias("p"),
        F.percentile_approx("n_edges", qs, 10000).alias("e"),
    )
    return agg.select(F.inline(F.arrays_zip(qs.alias("q"), F.col("p").alias("positions"), F.col("e").alias("edges")))) \
        .select(F.col("q").cast("double"), F.col("positions").cast("int"), F.col("edges").cast("int"))


def approx_distinct_submitters_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct submitter names per UTC day of last change, whole history."""
    meta = _history(spark, tables_dir).metadata
    day = F.date_from_unix_date(F.floor(F.unix_seconds("changed_date") / 86400).cast("int"))
    return meta.where(F.col("submit_as").isNotNull()).select(day.alias("day"), "submit_as").groupBy("day").agg(
        F.count_distinct("submit_as").alias("n_submitters"))


def approx_top_step_labels(spark: SparkSession, tables_dir: str, limit: int = 100, tracked: int = 20_000) -> DataFrame:
    """Frequent step labels of the whole history, from one pass that keeps at most ``tracked`` counters for each task."""
    from formgraph.functions.columns import trim_unicode

    answers = A.workflow_form_answers(T.read_answers(spark, tables_dir))
    labels = answers.where(F.col("element").endswith("_description") & F.col("value").isNotNull()) \
        .select(F.lower(trim_unicode("value")).alias("label")).where(F.col("label") != "")
    top = labels.agg(F.count(F.lit(1)).alias("total"), F.expr(f"approx_top_k(label, {2 * limit}, {tracked})").alias("top"))
    return top.select("total", F.inline("top")).where(F.col("count") > 0.0075 * F.col("total")) \
        .select(F.col("item").alias("label"), F.col("count").alias("approx_count")) \
        .orderBy(F.col("approx_count").desc(), "label").limit(limit)


# -- change feed ------------------------------------------------------------------

def _event_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = run_dir(spark, "change-events")
    query = C.start_event_table(read_change_stream(spark, tables_dir), f"{work}/events", f"{work}/checkpoint")
    query.awaitTermination()
    return C.read_event_table(spark, f"{work}/events")


def latest_submission_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest change of every submission, written as a per-submission table."""
    table = f"{run_dir(spark, 'latest-changes')}/latest"
    C.latest_submission_changes(_event_table(spark, tables_dir)).write.mode("overwrite").parquet(table)
    return spark.read.parquet(table)


def late_change_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.late_change_events(_event_table(spark, tables_dir))


def hourly_change_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.hourly_change_counts(_event_table(spark, tables_dir))


def submission_edit_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.submission_edit_sessions(_event_table(spark, tables_dir))


def rolling_active_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = run_dir(spark, "account-hours")
    query = C.start_account_hours(read_change_stream(spark, tables_dir), f"{work}/hours", f"{work}/checkpoint")
    query.awaitTermination()
    return C.rolling_active_accounts(C.read_account_hours(spark, f"{work}/hours"), _event_table(spark, tables_dir))


# -- similarity and learned views -------------------------------------------------

def similar_workflow_pairs(spark: SparkSession, tables: str | Conversion, as_of: dt.datetime = AS_OF,
                           threshold: float = 0.7) -> DataFrame:
    """Near-duplicate designs among accepted recent submissions (MinHash banding)."""
    from formgraph.operators.similarity import similar_pairs

    return similar_pairs(GA.node_signatures(_recent(spark, tables, as_of).graph), threshold)


def implemented_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score accepted designs without a stored result by their chance of being implemented."""
    from formgraph.plans.models import design_features, implemented_scores

    features = design_features(_history(spark, tables_dir).graph)
    return implemented_scores(features, T.read_results(spark, tables_dir))


def step_label_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topics of the step labels over the form's whole history."""
    from formgraph.functions.columns import trim_unicode
    from formgraph.plans.models import label_topics

    answers = A.workflow_form_answers(T.read_answers(spark, tables_dir))
    labels = answers.where(F.col("element").endswith("_description") & F.col("value").isNotNull()) \
        .select(F.lower(trim_unicode("value")).alias("label")).where(F.col("label") != "")
    return label_topics(labels)

"""Data-quality checks on the raw extract, the candidates and the result table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formgraph.config import RESULT_LENGTH_LIMITS
from formgraph.functions.columns import answer_key, id_block, ids_in_block, is_blank

ANSWER_COLUMNS = ["webform_id", "sid", "name", "property", "delta", "value"]


def duplicate_answer_rows(answers: DataFrame) -> DataFrame:
    """Rows identical in all six columns (nulls equal) that occur twice or more."""
    return answers.groupBy(*ANSWER_COLUMNS).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)


def answer_row_quality(answers: DataFrame) -> DataFrame:
    """Distinct answer rows with at least one problem, with their problem codes."""
    groups = answers.groupBy(*ANSWER_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    codes = F.array_compact(F.array(
        F.when(F.col("copies") > 1, F.lit("duplicate")),
        F.when(F.col("delta") < 0, F.lit("negative_delta")),
        F.when(F.col("name").isNull(), F.lit("null_name")),
        F.when(F.col("property").isNull(), F.lit("null_property")),
        F.when(F.col("value").isNull(), F.lit("null_value")),
    ))
    return groups.withColumn("problems", F.array_sort(codes)).where(F.size("problems") > 0)


def form_field_catalog(answers: DataFrame) -> DataFrame:
    """Per form and answer key: rows, submissions, empty values and longest value.

    Submissions are counted in blocks of neighbouring ids, so that a task
    holds a group for each block and not for each submission.
    """
    blocks = (
        answers.select("webform_id", "sid", answer_key().alias("element"), "value")
        .groupBy("webform_id", "element", id_block("sid").alias("block"))
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            ids_in_block("sid").alias("sids"),
            F.count_if(is_blank("value")).alias("n_empty"),
            F.max(F.length("value")).alias("max_length"),
        )
    )
    return blocks.groupBy("webform_id", "element").agg(
        F.sum("n_rows").alias("n_rows"),
        F.coalesce(F.sum(F.bit_count("sids")), F.lit(0)).cast("long").alias("n_submissions"),
        F.sum("n_empty").alias("n_empty"),
        F.max("max_length").cast("int").alias("max_length"),
    )


def repeated_field_conflicts(attributes: DataFrame) -> DataFrame:
    """Fields stored more than once with different values, and the value kept."""
    return (
        attributes.where(F.col("element").isNotNull() & F.col("value").isNotNull())
        .groupBy("sid", "element")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("value").alias("n_values"),
            F.max("value").alias("kept_value"),
        )
        .where(F.col("n_values") >= 2)
    )


def top_submissions_by_answer_rows(answers: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` submissions with the most answer rows (ties by smaller sid).

    Answer keys are counted for these ``k`` only; for all submissions, a task
    would hold a group for almost every answer.
    """
    from pyspark.sql import Window

    per_sid = answers.groupBy("sid").agg(F.count(F.lit(1)).alias("n_rows"))
    top = per_sid.orderBy(F.col("n_rows").desc(), F.col("sid").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("n_rows").desc(), F.col("sid").asc()))
    ranked = F.broadcast(top.select(rank.cast("int").alias("rank"), F.col("sid").alias("top"), "n_rows"))  # at most k rows
    found = answers.join(ranked, F.col("sid").eqNullSafe(F.col("top"))).groupBy("rank", "sid", "n_rows")
    return found.agg(F.count_distinct(answer_key()).alias("n_elements")).orderBy("rank")


def header_clock_skew(headers: DataFrame) -> DataFrame:
    """Headers whose last change lies before their creation."""
    return headers.where(F.col("changed") < F.col("created")).select(
        "sid", "webform_id", "uid",
        F.timestamp_seconds("created").alias("created_at"),
        F.timestamp_seconds("changed").alias("changed_at"),
        (F.col("created") - F.col("changed")).alias("skew_seconds"),
    )


def draft_completion_rates(headers: DataFrame) -> DataFrame:
    """Per form and UTC day of creation: submissions, drafts, completed, draft share.

    A submission still in draft was started but never sent, so a high share
    shows where users give up on a form. One aggregation, combined map-side,
    so a form holding most of the headers costs no more than any other.
    """
    day = F.date_from_unix_date(F.floor(F.col("created") / F.lit(86400)).cast("int"))
    counted = headers.groupBy("webform_id", day.alias("day")).agg(
        F.count(F.lit(1)).alias("n_submissions"),
        F.count_if(F.col("in_draft")).alias("n_drafts"),
    )
    return counted.select(
        "webform_id", "day", "n_submissions", "n_drafts",
        (F.col("n_submissions") - F.col("n_drafts")).alias("n_completed"),
        (F.col("n_drafts") / F.col("n_submissions")).alias("draft_share"),
    )


def _violations(checks: list[tuple[str, str, Column]]) -> Column:
    return F.explode(F.array_compact(F.array(*[
        F.when(cond, F.struct(F.lit(column).alias("column_name"), F.lit(kind).alias("violation")))
        for column, kind, cond in checks
    ])))


def audit_results_table(results: DataFrame) -> DataFrame:
    """Constraint violations of a stored result table; empty means valid."""
    required = ["submitted_by", "submitted_by_role", "decoded_data", "saved_path", "implemented"]
    checks = [(c, "null", F.col(c).isNull()) for c in required]
    checks += [(c, "too_long", F.length(c) > limit) for c, limit in RESULT_LENGTH_LIMITS.items()]
    per_row = results.select("sid", _violations(checks).alias("v")).select("sid", "v.column_name", "v.violation")
    duplicates = (
        results.where(F.col("sid").isNotNull()).groupBy("sid").count().where(F.col("count") > 1)
        .select("sid", F.lit("sid").alias("column_name"), F.lit("duplicate_key").alias("violation"))
    )
    return per_row.unionByName(duplicates).distinct()


def check_result_candidates(metadata: DataFrame) -> DataFrame:
    """Metadata of candidate submissions that would violate the result table."""
    renamed = {
        "workflow_name": "workflow_name",
        "submitted_by": "submit_as",
        "submitted_by_role": "your_role",
        "implemented": "implemented",
    }
    checks = [(c, "null", F.col(renamed[c]).isNull()) for c in ("submitted_by", "submitted_by_role", "implemented")]
    checks += [(c, "too_long", F.length(renamed[c]) > RESULT_LENGTH_LIMITS[c]) for c in renamed]
    return metadata.select("sid", _violations(checks).alias("v")).select("sid", "v.column_name", "v.violation")

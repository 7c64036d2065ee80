"""One row per submission: metadata, its steps as an array, and its verdict.

Every step of a submission references positions of the same submission, so
once the cells are partitioned by sid, the checks and the graph need no
further shuffle: they are array expressions over the submission's own steps.
The array holds one entry per filled slot, which the form definition bounds
(a few dozen), however many times a submission was re-saved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formgraph.functions.columns import parse_step_number

#: Reject reasons in priority order; a submission gets the first that applies.
REJECT_REASONS = (
    "missing_metadata",
    "incomplete_step",
    "unknown_type",
    "bad_number",
    "dangling_reference",
    "bad_marker",
    "too_long",
)

def with_positions(rows: DataFrame) -> DataFrame:
    """Add ``n`` (number of positions) and ``final_pos`` (the declared last step)."""
    return rows.withColumn("final_pos", parse_step_number("final_element")).withColumn(
        "n", F.size(F.filter("steps", lambda s: s["pos"].isNotNull())).cast("int")
    )


def reject_reason(marker_parent: str = "step_type") -> Column:
    """The first reject reason that applies to a submission row, or null.

    A branch marker must follow a step whose ``marker_parent`` field says
    ``condition``: its type, or with ``kind`` every type that draws a decision.
    """
    steps = F.col("steps")
    n = F.col("n")
    final_pos = F.col("final_pos")
    missing = (
        F.col("workflow_name").isNull() | F.col("submit_as").isNull() | F.col("your_role").isNull()
        | F.col("final_element").isNull() | F.col("implemented").isNull()
    )
    incomplete = F.exists(
        steps,
        lambda s: s["slot"].isNull() | s["step_type"].isNull() | s["follows_text"].isNull()
        | (s["branch"].isNull() & s["label"].isNull()),
    )
    unknown = F.exists(steps, lambda s: s["kind"].isNull() & s["branch"].isNull())
    bad_number = F.exists(steps, lambda s: s["follows"].isNull()) | final_pos.isNull()
    dangling = F.exists(steps, lambda s: (s["follows"] < 0) | (s["follows"] > n)) | (final_pos < 1) | (final_pos > n)
    bad_marker = F.exists(
        steps,
        lambda s: s["branch"].isNotNull()
        & ~F.exists(steps, lambda t: (t["pos"] == s["follows"]) & (t[marker_parent] == F.lit("condition"))),
    )
    too_long = (
        (F.length("workflow_name") > 45) | (F.length("submit_as") > 45)
        | (F.length("your_role") > 25) | (F.length("implemented") > 5)
    )
    checks = [missing, incomplete, unknown, bad_number, dangling, bad_marker, too_long]
    verdict = F.when(F.coalesce(checks[0], F.lit(False)), F.lit(REJECT_REASONS[0]))
    for reason, check in zip(REJECT_REASONS[1:], checks[1:]):
        verdict = verdict.when(F.coalesce(check, F.lit(False)), F.lit(reason))
    return verdict


def with_verdict(rows: DataFrame, marker_parent: str = "step_type") -> DataFrame:
    return rows.withColumn("reason", reject_reason(marker_parent))


def dangling_references(rows: DataFrame) -> DataFrame:
    """Steps whose predecessor number names no position of their own submission.

    A step may follow the start (0) or any of the ``n`` positions; a number
    below 0 or above ``n`` is the cause of a ``dangling_reference`` verdict.
    This lists each offending step, rejected or not by an earlier reason, so
    the form owner can see which field to fix. Works within each row.
    """
    bad = F.filter("steps", lambda s: (s["follows"] < 0) | (s["follows"] > F.col("n")))
    return rows.select("sid", "n", F.inline(bad)).select(
        "sid", "slot", "pos", "follows", F.col("n").alias("n_positions"))

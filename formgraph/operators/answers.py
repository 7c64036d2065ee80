"""The attribute view of the answers, headers and the per-submission cells.

Answers are stored one value per row. A submission's *cell* is the greatest
value of one answer key, which is what the original wide extract kept. Cells
are computed before joining headers: the aggregation combines rows map-side,
so a submission with millions of re-saved answers reaches the shuffle as one
row per answer key and cannot skew the join behind it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formgraph.config import FORM_ID, MAX_BROADCAST_SIDS, MAX_COLUMNS
from formgraph.functions.columns import answer_key, epoch_to_timestamp, id_block, ids_in_block
from formgraph.functions.rules import is_small


def workflow_form_answers(answers: DataFrame, form_id: str = FORM_ID) -> DataFrame:
    """Answers of one form as ``(sid, element, value)``; duplicates kept."""
    return answers.where(F.col("webform_id") == F.lit(form_id)).select(
        "sid", answer_key("name", "property").alias("element"), "value"
    )


def latest_headers(headers: DataFrame) -> DataFrame:
    """One header per sid (the latest change wins if a sid repeats)."""
    return headers.groupBy("sid").agg(
        F.max("changed").alias("changed"),
        F.max_by("uid", "changed").alias("uid"),
        F.max_by("webform_id", "changed").alias("webform_id"),
    )


def recent_headers(headers: DataFrame, cutoff: int) -> DataFrame:
    """Headers changed at or after ``cutoff`` epoch seconds; no upper bound."""
    return headers.where(F.col("changed") >= F.lit(cutoff)).select(
        "sid", "webform_id", "uid", "changed", epoch_to_timestamp("changed").alias("changed_date")
    )


def answers_with_headers(answers: DataFrame, headers: DataFrame, form_id: str = FORM_ID) -> DataFrame:
    """Every answer of the form joined to its header (inner join on sid).

    The headers of a partition are hashed and its answers stream past them, so
    a submission with very many answers needs no memory for sorting.
    """
    h = headers.select("sid", "uid", "changed").hint("shuffle_hash")
    return workflow_form_answers(answers, form_id).join(h, "sid").select(
        "sid", "element", "value", "uid", "changed", epoch_to_timestamp("changed").alias("changed_date")
    )


def distinct_answer_keys(attributes: DataFrame) -> DataFrame:
    """Each distinct non-null answer key with its row and submission counts."""
    blocks = (
        attributes.where(F.col("element").isNotNull())
        .groupBy("element", id_block("sid").alias("block"))
        .agg(F.count(F.lit(1)).alias("n_rows"), ids_in_block("sid").alias("sids"))
    )
    return blocks.groupBy("element").agg(
        F.sum("n_rows").alias("n_rows"), F.coalesce(F.sum(F.bit_count("sids")), F.lit(0)).cast("long").alias("n_submissions"))


def answer_keys(attributes: DataFrame) -> DataFrame:
    """One row with the sorted ``keys`` of the form, the columns of the wide view; the form's definition sets their number."""
    keys = attributes.where(F.col("element").isNotNull()).select("element").distinct()
    return keys.agg(F.array_sort(F.collect_list("element")).alias("keys"))


def latest_values(attributes: DataFrame) -> DataFrame:
    """Greatest value per ``(sid, element)`` by code point order ('9' > '10').

    Null values are ignored; a key whose rows are all null keeps a null value
    so the submission itself is still represented.
    """
    return attributes.groupBy("sid", "element").agg(F.max("value").alias("value"))


def submission_cells(answers: DataFrame, headers: DataFrame, cutoff: int | None = None,
                     form_id: str = FORM_ID, narrow: bool | None = None,
                     max_broadcast_sids: int = MAX_BROADCAST_SIDS) -> DataFrame:
    """One row per submission of the form that has a header, with its cells.

    Output: ``sid, changed, changed_date, cells`` where ``cells`` is an array
    of ``(element, value)`` with one entry per answer key the submission has
    (a null key included, so every joined sid is present). With ``cutoff``
    only headers changed at or after it are kept.

    The cutoff is applied before the headers are reduced to one per sid: a
    sid's latest change is at or after the cutoff exactly when one of its
    changes is, so the result is the same and the filter reaches the scan.

    When only some submissions are wanted (``narrow``, the default whenever
    there is a cutoff), the answers are cut to the selected sids before any
    aggregation, so a run over a short lookback reads the history once and
    shuffles only the rows of the selected submissions. This cut is a
    broadcast semi join, made only after the count of selected sids is proven
    to be at most ``max_broadcast_sids``. A larger selection is not cut early:
    the answers are aggregated first and joined afterwards, which keeps the
    map-side combining that protects against a hot submission.

    The answers are then aggregated per ``(sid, element)``: partial
    aggregation shrinks a hot submission to one row per key before anything
    is shuffled. The per-submission list is therefore bounded by the form's
    key catalogue, not by how often a submission was saved, and after this
    single layout by sid every later step works within the row.
    """
    h = headers.select("sid", "uid", "webform_id", "changed")
    if cutoff is not None:
        h = h.where(F.col("changed") >= F.lit(cutoff))
    h = latest_headers(h).select("sid", "changed")
    form_answers = workflow_form_answers(answers, form_id)
    if (narrow if narrow is not None else cutoff is not None) and is_small(h, max_broadcast_sids):
        h = F.broadcast(h)
        form_answers = form_answers.join(h.select("sid"), "sid", "left_semi")
    values = latest_values(form_answers)
    lists = values.groupBy("sid").agg(F.collect_list(F.struct("element", "value")).alias("cells"))
    return lists.join(h, "sid").select(
        "sid", "changed", epoch_to_timestamp("changed").alias("changed_date"), "cells"
    )


def explode_cells(rows: DataFrame, column: str = "cells") -> DataFrame:
    """Long form ``(sid, changed_date, element, value)`` of a cell array column."""
    return rows.select("sid", "changed_date", F.inline(column)).select("sid", "changed_date", "element", "value")


def _cell_maps(rows: DataFrame) -> DataFrame:
    """Per submission, its non-null keys as a map."""
    return rows.select(
        "sid", "changed_date",
        F.map_from_entries(F.filter("cells", lambda c: c["element"].isNotNull())).alias("cell_map"),
    )


def dense_cells(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Long form of the wide view: every submission times every answer key of ``answer_keys``.

    A key the submission lacks, or holds only nulls for, gives ``''``.
    """
    return _cell_maps(rows).crossJoin(F.broadcast(keys)).select(  # one row of keys
        "sid",
        "changed_date",
        F.inline(F.transform(
            "keys", lambda k: F.struct(k.alias("element"), F.coalesce(F.col("cell_map")[k], F.lit("")).alias("value"))
        )),
    )


def wide_submissions(rows: DataFrame, keys: DataFrame, most: int = MAX_COLUMNS) -> DataFrame:
    """The original extract: one row per submission, one text column per key, by sid.

    A form with more than ``most`` keys needs the long form, ``dense_cells``.
    """
    if (count := keys.select(F.size("keys")).first()[0]) > most:
        raise ValueError(f"{count} answer keys are too many for columns")
    maps, keys = _cell_maps(rows), keys.first()["keys"]
    columns = [F.coalesce(F.col("cell_map")[F.lit(k)], F.lit("")).alias(k) for k in keys]
    return maps.select("changed_date", "sid", *columns).orderBy("sid")

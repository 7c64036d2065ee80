"""From a submission's cells to its metadata and typed step records.

Step fields are named ``<ordinal>_element_<role>``; the leading number is the
step's *slot*. A step's *position* counts only the slots a submission filled,
so skipped slots leave no gap.

Each function here adds one array column to the per-submission row built by
:func:`formgraph.operators.answers.submission_cells`. The arrays hold one
entry per answer key of one submission, so they are small, and the work runs
as built-in array expressions with no shuffle. The ``*_table`` functions turn
an array back into the long table of the same name.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formgraph.config import FIRST_FOLLOWS_KEY, MAX_BROADCAST_RULES, METADATA_KEYS, ROLE_COLUMNS
from formgraph.functions.columns import blank_to_zero, empty_to_null, parse_step_number, slot_number
from formgraph.functions.rules import checked_rules, role_patterns, type_catalog


def _cell_value(key: str) -> Column:
    """The value of one answer key in the row's ``single`` cells (null if absent)."""
    matches = F.filter("single", lambda c: c["element"] == F.lit(key))
    return F.try_element_at(F.transform(matches, lambda c: c["value"]), F.lit(1))


def with_metadata(rows: DataFrame) -> DataFrame:
    """Add the five single-value fields; an empty or absent cell is null.

    Values are otherwise kept as typed (no trimming, case kept).
    """
    single = F.filter("cells", lambda c: c["element"].isin(*METADATA_KEYS.values()))
    return rows.withColumn("single", single).withColumns(
        {name: empty_to_null(_cell_value(key)) for name, key in METADATA_KEYS.items()}).drop("single")


def with_prepared(rows: DataFrame) -> DataFrame:
    """Add ``prepared``: cells ready for conversion.

    The first step's predecessor is forced to ``'0'`` (replaced or added) and
    empty answers are dropped. White space is kept.
    """
    kept = F.filter(
        "cells",
        lambda c: c["element"].isNotNull() & (c["element"] != F.lit(FIRST_FOLLOWS_KEY))
        & c["value"].isNotNull() & (c["value"] != F.lit("")),
    )
    forced = F.array(F.struct(F.lit(FIRST_FOLLOWS_KEY).alias("element"), F.lit("0").alias("value")))
    return rows.withColumn("prepared", F.concat(kept, forced))


def with_classified(rows: DataFrame, role_rules: DataFrame) -> DataFrame:
    """Add ``classified``: each step field once per role whose pattern it matches.

    Fields matching no rule are dropped; white-space-only values become ``'0'``.
    """
    def fields(role: str, pattern: str) -> Column:
        mine = F.filter("prepared", lambda cell: cell["element"].rlike(pattern))
        return F.transform(mine, lambda cell: F.struct(
            cell["element"].alias("element"),
            F.lit(role).alias("role"),
            slot_number(cell["element"]).alias("slot"),
            blank_to_zero(cell["value"]).alias("value"),
        ))

    none = F.array().cast("array<struct<element:string,role:string,slot:int,value:string>>")
    return rows.withColumn("classified", F.concat(none, *[fields(*rule) for rule in role_patterns(role_rules)]))


def _with_types(rows: DataFrame, type_rules: DataFrame) -> tuple[DataFrame, Column]:
    """``rows`` and a ``map<step_type, struct<kind, branch>>`` of the checked rules, or of those that the row's steps use."""
    catalog = type_catalog(type_rules)
    rules = checked_rules(catalog, MAX_BROADCAST_RULES)
    if rules is not None:
        kinds = {r["name"]: {"kind": r["kind"], "branch": r["branch"]} for r in rules}
        return rows, F.from_json(F.lit(json.dumps(kinds)), "map<string,struct<kind:string,branch:string>>")
    used = F.transform(F.filter("classified", lambda c: c["role"] == "element_type"), lambda c: c["value"])
    found = rows.select("sid", F.explode(F.array_distinct(used)).alias("name")).join(catalog, "name").groupBy("sid").agg(
        F.map_from_entries(F.collect_list(F.struct("name", F.struct("kind", "branch")))).alias("types"))
    return rows.join(found, "sid", "left"), F.col("types")


def with_steps(rows: DataFrame, type_rules: DataFrame) -> DataFrame:
    """Add ``steps``: one record per slot, in position order.

    ``pos`` is the 1-based rank of the slot among the filled slots; a field
    without a slot number forms one extra step with null slot and position.
    Role values are the greatest if a slot holds one role twice. Unknown types
    keep null kind and branch, so the verdict can reject them.
    """
    columns = rows.columns
    rows, types = _with_types(rows, type_rules)
    classified = F.col("classified")

    def role_value(mine: Column, role: str) -> Column:
        return F.array_max(F.transform(F.filter(mine, lambda c: c["role"] == F.lit(role)), lambda c: c["value"]))

    def values(slot: Column) -> Column:
        """The slot's role values. A value computed here is named, so that the record can use it several times."""
        mine = F.transform(F.array(F.filter(classified, lambda c: c["slot"].eqNullSafe(slot))), lambda mine: F.struct(
            slot.alias("slot"), *[role_value(mine, role).alias(column) for role, column in ROLE_COLUMNS.items()]))
        return F.get(mine, F.lit(0))

    def record(v: Column, i: Column) -> Column:
        kind = F.when(v["step_type"].isNotNull(), types[v["step_type"]])
        return F.struct(
            F.when(v["slot"].isNotNull(), i + 1).cast("int").alias("pos"),
            v["slot"].alias("slot"),
            v["step_type"].alias("step_type"),
            v["follows_text"].alias("follows_text"),
            parse_step_number(v["follows_text"]).alias("follows"),
            v["label"].alias("label"),
            kind["kind"].alias("kind"),
            kind["branch"].alias("branch"),
        )

    slots = F.array_sort(F.array_distinct(F.transform(classified, lambda c: c["slot"])))
    return rows.withColumn("steps", F.transform(F.transform(slots, values), record)).select(*columns, "steps")


def with_role_lists(rows: DataFrame) -> DataFrame:
    """Add ``role_lists``: per role present, its ``(slot, value)`` items by slot, nulls last."""
    classified = F.col("classified")
    roles = F.array_sort(F.array_distinct(F.transform(classified, lambda c: c["role"])))

    def items(role: Column) -> Column:
        mine = F.filter(classified, lambda c: c["role"] == role)
        keyed = F.array_sort(F.transform(mine, lambda c: F.struct(
            c["slot"].isNull().alias("no_slot"), c["slot"].alias("slot"), c["element"].alias("element"),
            c["value"].alias("value"))))
        return F.struct(role.alias("role"),
                        F.transform(keyed, lambda e: F.struct(e["slot"].alias("slot"), e["value"].alias("value"))).alias("items"))

    return rows.withColumn("role_lists", F.transform(roles, items))


# -- long tables ------------------------------------------------------------------

def metadata_table(rows: DataFrame) -> DataFrame:
    return rows.select("sid", "changed_date", *METADATA_KEYS)


def prepared_table(rows: DataFrame) -> DataFrame:
    return rows.select("sid", "changed_date", F.inline("prepared"))


def classified_table(rows: DataFrame) -> DataFrame:
    return rows.select("sid", F.inline("classified")).select("sid", "element", "role", "slot", "value")


def role_lists_table(rows: DataFrame) -> DataFrame:
    return with_role_lists(rows).select("sid", F.inline("role_lists"))


def steps_table(rows: DataFrame) -> DataFrame:
    return rows.select("sid", F.inline("steps")).select(
        "sid", "slot", "pos", "step_type", "follows_text", "follows", "label", "kind", "branch")

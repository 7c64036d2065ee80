"""Rule tables: validation, size checks and their use as expressions.

The role rules and type rules are dimension tables maintained by hand. They are
validated before any conversion uses them and then become part of its
expressions. Valid role rules are one for each role. Type rules are a literal
map up to ``MAX_BROADCAST_RULES`` of them, and joined to the steps beyond.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from formgraph.config import BRANCHES, MAX_BROADCAST_RULES, NODE_KINDS, ROLE_COLUMNS


class InvalidRulesError(ValueError):
    """Raised when a rule table fails validation; no conversion may run."""


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_RULES) -> DataFrame:
    """Broadcast a dimension whose row count is proven small.

    Larger tables are returned as they are, so the planner falls back to a
    shuffle join instead of shipping an unbounded table to every executor.
    """
    return F.broadcast(df) if is_small(df, max_rows) else df


def is_small(df: DataFrame, max_rows: int) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows, counting no further than that."""
    return df.limit(max_rows + 1).count() <= max_rows


def _valid_regex(pattern: Column) -> Column:
    # Pattern.compile throws on an invalid expression; try_reflect turns that into null.
    return pattern.isNotNull() & F.expr("try_reflect('java.util.regex.Pattern', 'compile', pattern)").isNotNull()


def role_catalog(role_rules: DataFrame) -> DataFrame:
    """Role rules as (rule_set, name, pattern, short_name, kind, branch) with a ``valid`` flag for each."""
    rules = role_rules.select(
        F.lit("role").alias("rule_set"),
        F.col("role").alias("name"),
        F.col("pattern"),
        F.lit(None).cast("string").alias("short_name"),
        F.lit(None).cast("string").alias("kind"),
        F.lit(None).cast("string").alias("branch"),
    )
    valid = F.col("name").isin(*ROLE_COLUMNS) & _unique_name() & _valid_regex(F.col("pattern"))
    return rules.withColumn("valid", F.coalesce(valid, F.lit(False)))


def type_catalog(type_rules: DataFrame) -> DataFrame:
    """Step-type rules in the columns of ``role_catalog``."""
    rules = type_rules.select(
        F.lit("type").alias("rule_set"),
        F.col("step_type").alias("name"),
        F.lit(None).cast("string").alias("pattern"),
        "short_name",
        "kind",
        "branch",
    )
    valid = (
        F.col("name").isNotNull()
        & _unique_name()
        & (F.col("kind").isNull() != F.col("branch").isNull())
        & (F.col("kind").isNull() | F.col("kind").isin(*NODE_KINDS))
        & (F.col("branch").isNull() | F.col("branch").isin(*BRANCHES))
    )
    return rules.withColumn("valid", F.coalesce(valid, F.lit(False)))


def _unique_name() -> Column:
    return F.count(F.lit(1)).over(Window.partitionBy("name")) == 1


def rule_catalog(role_rules: DataFrame, type_rules: DataFrame) -> DataFrame:
    """Both rule sets as one checked table."""
    return role_catalog(role_rules).unionByName(type_catalog(type_rules))


def checked_rules(catalog: DataFrame, most: int) -> list[Row] | None:
    """The rules of a catalog; None if there are more than ``most``. Stops before conversion when any rule is invalid."""
    rows = catalog.limit(most + 1).collect()
    if len(rows) > most:
        rows = catalog.where(~F.col("valid")).limit(20).collect()
        most = -1
    if bad := [r for r in rows if not r.valid]:
        raise InvalidRulesError("invalid rules: " + ", ".join(f"{r.rule_set}:{r.name!r}" for r in bad[:20]))
    return rows if most >= 0 else None


def role_patterns(role_rules: DataFrame) -> list[tuple[str, str]]:
    """Role and pattern of the checked rules, one for each role at most.

    As literals in expressions, each pattern is compiled once per task instead of once per row.
    """
    rules = checked_rules(role_catalog(role_rules), len(ROLE_COLUMNS)) or []
    return sorted((r["name"], r["pattern"]) for r in rules)

"""Read the source tables from a folder of parquet files with declared schemas."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formgraph import schemas

Table = DataFrame | Callable[[], DataFrame]


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of the folder with its declared schema."""
    return spark.read.schema(schemas.TABLE_SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "form_answers")


def read_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "form_submissions")


def read_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "submission_log")


def read_role_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "role_rules")


def read_type_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "type_rules")


#: Node constructors named by the rule files, and the node kind each one draws.
NODE_KIND_BY_CONSTRUCTOR = {
    "OperationNode": "operation",
    "ConditionNode": "condition",
    "SubroutineNode": "subroutine",
    "InputOutputNode": "inputoutput",
}

#: Constructor value of a branch marker, which draws no node of its own.
MARKER_CONSTRUCTOR = "skip"


def _json_object(spark: SparkSession, path: str, value_type: str) -> DataFrame:
    """The entries of one JSON object file as ``(key, value)`` rows."""
    text = spark.read.text(path, wholetext=True)
    return text.select(F.explode(F.from_json("value", f"map<string,{value_type}>")).alias("key", "value"))


def read_role_rules_json(spark: SparkSession, path: str) -> DataFrame:
    """Role rules from a JSON object mapping each role to its name pattern."""
    return _json_object(spark, path, "string").select(F.col("key").alias("role"), F.col("value").alias("pattern"))


def read_type_rules_json(spark: SparkSession, path: str) -> DataFrame:
    """Type rules from a JSON object mapping each step type to ``{name, function}``.

    ``function`` names the node constructor; a marker (``skip``) draws no
    node and takes its branch word from the end of its short name.
    """
    entries = _json_object(spark, path, "struct<name:string,function:string>")
    constructor = F.regexp_extract("value.function", r"^\s*([A-Za-z]+)", 1)
    kind = F.element_at(F.create_map(*[F.lit(x) for pair in NODE_KIND_BY_CONSTRUCTOR.items() for x in pair]),
                        constructor)
    marker = F.trim("value.function") == F.lit(MARKER_CONSTRUCTOR)
    branch = F.when(marker, F.regexp_extract("value.name", r"(yes|no)$", 1))
    return entries.select(
        F.col("key").alias("step_type"),
        F.col("value.name").alias("short_name"),
        F.when(~marker, kind).alias("kind"),
        F.when(branch != "", branch).alias("branch"),
    )


def read_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "flowchart_results")


def read_design_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "design_versions")


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None,
              partition_column: str = "sid", lower_bound: int | None = None,
              upper_bound: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """Read a table or ``(subquery) alias`` from a relational database.

    With bounds and a partition count the read is split into parallel range
    queries on ``partition_column`` instead of one connection pulling all rows.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if lower_bound is not None and upper_bound is not None and num_partitions:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound))
                  .option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions)))
    return reader.load()


class FormTables:
    """The inputs of the conversion. A table given as a function is opened on first use, so a job needs only those it reads."""

    def __init__(self, answers: Table, headers: Table, role_rules: Table, type_rules: Table):
        self._tables = {"answers": answers, "headers": headers, "role_rules": role_rules, "type_rules": type_rules}

    @classmethod
    def load(cls, spark: SparkSession, tables_dir: str) -> "FormTables":
        return cls(
            answers=lambda: read_answers(spark, tables_dir),
            headers=lambda: read_headers(spark, tables_dir),
            role_rules=lambda: read_role_rules(spark, tables_dir),
            type_rules=lambda: read_type_rules(spark, tables_dir),
        )

    def _open(self, name: str) -> DataFrame:
        if callable(self._tables[name]):
            self._tables[name] = self._tables[name]()
        return self._tables[name]

    @property
    def answers(self) -> DataFrame:
        return self._open("answers")

    @property
    def headers(self) -> DataFrame:
        return self._open("headers")

    @property
    def role_rules(self) -> DataFrame:
        return self._open("role_rules")

    @property
    def type_rules(self) -> DataFrame:
        return self._open("type_rules")

    def replaced(self, **tables: Table) -> "FormTables":
        """The same inputs but for the named ``tables``."""
        return FormTables(**self._tables | tables)

    def with_rules(self, role_rules: Table, type_rules: Table) -> "FormTables":
        """The same inputs with other rule tables, e.g. read from JSON rule files."""
        return self.replaced(role_rules=role_rules, type_rules=type_rules)

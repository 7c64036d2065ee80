"""Declared schemas of the input tables and of the result table.

Reading with a declared schema keeps a job from silently accepting a source
whose column types drifted, and lets the parquet reader prune columns.
"""

from pyspark.sql import types as T

FORM_ANSWERS = T.StructType([
    T.StructField("webform_id", T.StringType()),
    T.StructField("sid", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("property", T.StringType()),
    T.StructField("delta", T.IntegerType()),
    T.StructField("value", T.StringType()),
])

FORM_SUBMISSIONS = T.StructType([
    T.StructField("sid", T.LongType()),
    T.StructField("webform_id", T.StringType()),
    T.StructField("uid", T.LongType()),
    T.StructField("created", T.LongType()),
    T.StructField("changed", T.LongType()),
    T.StructField("in_draft", T.BooleanType()),
    T.StructField("langcode", T.StringType()),
])

SUBMISSION_LOG = T.StructType([
    T.StructField("sid", T.LongType()),
    T.StructField("webform_id", T.StringType()),
    T.StructField("uid", T.LongType()),
    T.StructField("changed", T.LongType()),
    T.StructField("arrived", T.TimestampType()),
])

ROLE_RULES = T.StructType([
    T.StructField("role", T.StringType()),
    T.StructField("pattern", T.StringType()),
])

TYPE_RULES = T.StructType([
    T.StructField("step_type", T.StringType()),
    T.StructField("short_name", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("branch", T.StringType()),
])

RESULTS = T.StructType([
    T.StructField("changed_date", T.TimestampType()),
    T.StructField("sid", T.LongType()),
    T.StructField("workflow_name", T.StringType()),
    T.StructField("submitted_by", T.StringType()),
    T.StructField("submitted_by_role", T.StringType()),
    T.StructField("decoded_data", T.BinaryType()),
    T.StructField("saved_path", T.StringType()),
    T.StructField("implemented", T.StringType()),
    T.StructField("load_timestamp", T.TimestampType()),
])

RESULT_COLUMNS = [f.name for f in RESULTS.fields]

DESIGN_VERSIONS = T.StructType([
    T.StructField("version_id", T.LongType()),
    T.StructField("sid", T.LongType()),
    T.StructField("changed_date", T.TimestampType()),
    T.StructField("steps", T.ArrayType(T.StructType([
        T.StructField("pos", T.IntegerType()),
        T.StructField("kind", T.StringType()),
        T.StructField("label", T.StringType()),
    ]))),
    T.StructField("links", T.ArrayType(T.StructType([
        T.StructField("src", T.IntegerType()),
        T.StructField("dst", T.IntegerType()),
        T.StructField("branch", T.StringType()),
    ]))),
])

REJECTS = T.StructType([
    T.StructField("sid", T.LongType()),
    T.StructField("reason", T.StringType()),
])

TABLE_SCHEMAS = {
    "form_answers": FORM_ANSWERS,
    "form_submissions": FORM_SUBMISSIONS,
    "submission_log": SUBMISSION_LOG,
    "role_rules": ROLE_RULES,
    "type_rules": TYPE_RULES,
    "flowchart_results": RESULTS,
    "design_versions": DESIGN_VERSIONS,
}

"""Reports and jobs over a folder of small tables, with results worked out by hand."""

import base64
import datetime as dt

import pytest
from pyspark.sql import functions as F

from formgraph import schemas
from formgraph.plans import jobs
from tests import shapes as S

RECENT = dt.datetime(2025, 6, 16)
DAY, OLD_DAY = dt.date(2025, 6, 16), dt.date(2025, 6, 10)
OLD = S.CHANGED - 6 * 86400
REJECTED = {100 + s: v for s, v in S.EXPECTED.items() if isinstance(v, str)}
ACCEPTED = [100 + s for s, v in S.EXPECTED.items() if not isinstance(v, str)]


def answer(sid, name, value, prop="", delta=0, form="create_workflow"):
    return form, sid, name, prop, delta, value


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Shapes 0 to 13 changed recently; 200 (shape 0), 201 (shape 8) and 202 (shape 11) changed days before; and odd ones."""
    answers = S.shape_answers(range(14))
    for sid, shape in ((200, 0), (201, 8), (202, 11)):
        answers += [(*a[:1], sid, *a[2:]) for a in S.shape_answers([shape])]
    answers += [answer(300, "workflow_name", "no header"), answer(100, "workflow_name", "A lesser name"), answer(100, "your_role_", "\u2003Senior\t Analyst "),
                answer(101, "implemented", "Yes"), answer(102, "implemented", "yes "), answer(400, "comment", "hi", form="contact"), answer(400, "comment", "hi", form="contact"),
                answer(103, None, None, None, -1), answer(103, "10_extra", " "), answer(103, "2_extra", None)]
    headers = S.headers_for([*range(100, 114), 301]) + S.headers_for([200, 201, 202], OLD) + [(400, "contact", 1, OLD, OLD, False, "en")]
    tables = S.tables(spark, answers, headers)
    stored = [(RECENT, 100, "kept", "u", "r", b"eA==", "/p/100.svg", "No", RECENT), (RECENT, 200, "kept", "u", "r", b"aGVs\r\nbG8=", "/p/200.svg", "No", RECENT),
              (RECENT, 900, "gone", "u", "r", b"no base64", "/p/900.svg", "No", RECENT)]
    path = tmp_path_factory.mktemp("tables")
    for name, table in (("form_answers", tables.answers), ("form_submissions", tables.headers), ("role_rules", tables.role_rules),
                        ("type_rules", tables.type_rules), ("flowchart_results", spark.createDataFrame(stored, schemas.RESULTS))):
        table.write.parquet(str(path / f"{name}.parquet"))
    return str(path)


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


def test_submission_status(spark, folder):
    found = {r.sid: (r.status, r.reason, r.changed_date) for r in jobs.submission_status(spark, folder).collect()}
    old = dt.datetime(2025, 6, 10)
    expected = {sid: ("rejected", reason, RECENT) for sid, reason in REJECTED.items()} | {sid: ("converted", None, RECENT) for sid in ACCEPTED}
    assert found == expected | {sid: ("not_recent", None, old) for sid in (200, 201, 202)} | {300: ("no_header", None, None), 301: ("no_answers", None, RECENT)}


def test_reject_reasons_by_day(spark, folder):
    found = {(r.day, r.reason): (r.n_submissions, r.share) for r in jobs.reject_reason_counts(spark, folder).collect()}
    expected = {(DAY, reason): ([*REJECTED.values()].count(reason), [*REJECTED.values()].count(reason) / 14) for reason in REJECTED.values()}
    assert found == expected | {(OLD_DAY, "unknown_type"): (1, 1 / 3), (OLD_DAY, "dangling_reference"): (1, 1 / 3)}


def test_step_types_of_the_whole_history(spark, folder):
    found = {r.step_type: (r.n_steps, r.n_submissions, r.known) for r in jobs.step_type_usage(spark, folder).collect()}
    assert found["loop"] == (2, 2, False) and found["para"] == (2, 1, True) and found["subroutine"] == (3, 3, True)
    assert found[None] == (1, 1, False)  # shape 13 names no type; the empty slot of shape 5 isn't a step


def test_quantiles_and_roles(spark, folder):
    sizes = sorted(jobs.submission_graph_stats(spark, folder).select("n_positions", "n_edges").collect())
    for r in jobs.graph_size_quantiles(spark, folder).collect():
        at = max(0, -int(-r.q * len(sizes) // 1) - 1)
        assert (r.positions, r.edges) == (sizes[at][0], sorted(s[1] for s in sizes)[at])
    # The greatest value of a repeated field counts, and the wide space sorts above letters.
    assert rows(jobs.role_implementation_rates(spark, folder), "role", "n_submissions", "n_implemented", "share") == [
        ("analyst", 7, 2, 2 / 7), ("senior analyst", 1, 0, 0.0)]


def test_submitters_and_labels(spark, folder):
    assert rows(jobs.approx_distinct_submitters_per_day(spark, folder), "day", "n_submitters") == [(OLD_DAY, 1), (DAY, 1)]
    labels = [a[5].strip().lower() for a in S.shape_answers(range(14)) + S.shape_answers([0, 8, 11]) if a[3] == "description" and a[5].strip()]
    expected = {label: labels.count(label) for label in labels}
    assert {r.label: r.approx_count for r in jobs.approx_top_step_labels(spark, folder).collect()} == expected


def test_wide_and_long_cells_agree(spark, folder):
    wide = {r.sid: r.asDict() for r in jobs.fetch_recent_submissions(spark, folder).collect()}
    assert [*wide] == [*range(100, 114)]  # in order
    long = jobs.recent_submission_cells(spark, folder).collect()
    assert {(r.sid, r.element): r.value for r in long} == {
        (sid, key): value for sid, row in wide.items() for key, value in row.items() if key not in ("sid", "changed_date")}
    assert wide[100]["workflow_name_"] == "Process 100" and wide[103]["10_extra_"] == " " and wide[103]["2_extra_"] == wide[100]["10_extra_"] == ""
    assert {r.changed_date for r in long} == {RECENT}


def test_role_lists(spark, folder):
    found = {(r.sid, r.role): [tuple(i) for i in r["items"]] for r in jobs.role_lists(spark, folder).collect()}
    # The first predecessor is 0 whatever was typed, a blank value is 0, and slots are in order as numbers.
    assert found[102, "element_order"] == [(1, "0"), (2, "1"), (3, "1"), (4, "2")]
    assert found[105, "element_description"] == [(1, "Open"), (2, "0"), (4, "Report"), (5, "Stray")]
    assert [slot for slot, _ in found[106, "element_type"]] == [*range(1, 13)]
    assert found[113, "element_order"] == [(1, "0")] and (113, "element_type") not in found


def test_decoded_payloads(spark, folder):
    found = {r.sid: (r.image, r.n_bytes) for r in jobs.decode_diagram_payloads(spark, folder).collect()}
    assert found == {100: (b"x", 1), 200: (b"hello", 5), 900: (None, None)}


def test_rule_tables_are_checked(spark, folder, tmp_path):
    assert jobs.load_rule_tables(spark, folder).where("not valid").isEmpty() and jobs.load_rule_tables(spark, folder).count() == 10
    roles = [("element_type", "("), ("element_order", "a"), ("element_order", "b"), ("Element_type", "a"), ("element_description", None)]
    types = [("a", "a", "operation", "yes"), ("b", "b", None, None), ("c", "c", "Operation", None), ("d", "d", None, "maybe"), ("e", "e", None, "no")]
    spark.createDataFrame(roles, schemas.ROLE_RULES).write.parquet(str(tmp_path / "role_rules.parquet"))
    spark.createDataFrame(types, schemas.TYPE_RULES).write.parquet(str(tmp_path / "type_rules.parquet"))
    assert rows(jobs.load_rule_tables(spark, str(tmp_path)).where("valid"), "rule_set", "name") == [("type", "e")]


def test_answer_rows_with_problems(spark, folder):
    found = {(r.sid, r.name): (r.copies, r.problems) for r in jobs.answer_row_quality(spark, folder).collect()}
    assert found == {(400, "comment"): (2, ["duplicate"]), (103, None): (1, ["negative_delta", "null_name", "null_property", "null_value"]),
                     (103, "2_extra"): (1, ["null_value"])}


def test_conversions_of_history_and_backlog(spark, folder):
    converted = jobs.convert_all_submissions(spark, folder)
    assert rows(converted, "sid") == [(sid,) for sid in sorted([*ACCEPTED, 200])]
    table = {r.sid: r for r in jobs.catch_up_conversions(spark, folder).collect()}
    assert sorted(table) == sorted([*ACCEPTED, 200, 900])
    # Stored results that are up to date stay as they are.
    assert table[100].workflow_name == table[200].workflow_name == "kept" and table[101].workflow_name == "Process 101"
    assert base64.b64decode(bytes(table[101].decoded_data)).startswith(b"<?xml")
    assert converted.where(F.col("saved_path").rlike(r"/workflow_\d+_25_06_16_00_03_00\.svg$")).count() == len(ACCEPTED) + 1

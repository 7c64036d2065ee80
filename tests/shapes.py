"""Hand-traced workflow shapes built as answer rows, with their expected graphs.

The submissions, labels and names are made up for the tests.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from formgraph import schemas

AS_OF_EPOCH = 1750032180
CHANGED = 1750032000

# (shape, slot name, step type, follows, label) for every step field.
SHAPE_STEPS = [
    (0, "1st", "operation", "", "Receive"), (0, "2nd", "subroutine", "1", "Check"), (0, "3rd", "io", "2", "Report"),
    (1, "1st", "operation", "", "Receive"), (1, "2nd", "condition", "1", "In stock?"), (1, "3rd", "condyes", "2", "yes"),
    (1, "4th", "operation", "3", "Ship"), (1, "5th", "condno", "2", "no"), (1, "6th", "io", "5", "Notify"),
    (2, "1st", "operation", "7", "Split"), (2, "2nd", "para", "1", "Pack"), (2, "3rd", "para", "1", "Bill"),
    (2, "4th", "io", "2", "Label"),
    (3, "1st", "condition", "", "Paid?"), (3, "2nd", "condyes", "1", "yes"), (3, "3rd", "condition", "2", "Local?"),
    (3, "4th", "condyes", "3", "yes"), (3, "5th", "operation", "4", "Courier"), (3, "6th", "condno", "3", "no"),
    (3, "7th", "subroutine", "6", "Export"), (3, "8th", "condno", "1", "no"), (3, "9th", "io", "8", "Remind"),
    (4, "1st", "operation", "", "Open"), (4, "2nd", "operation", "1", "Close"), (4, "3rd", "operation", "4", "Ping"),
    (4, "4th", "operation", "3", "Pong"),
    (5, "1st", "operation", "", "Open"), (5, "2nd", "operation", "1", " "), (5, "3rd", "", "", ""),
    (5, "4th", "io", "2", "Report"), (5, "5th", "operation", " ", "Stray"),
    (6, "1st", "operation", "", "A"), (6, "2nd", "operation", "1", "B"), (6, "3rd", "operation", "2", "C"),
    (6, "4th", "operation", "3", "D"), (6, "5th", "operation", "4", "E"), (6, "6th", "operation", "5", "F"),
    (6, "7th", "operation", "6", "G"), (6, "8th", "operation", "7", "H"), (6, "9th", "operation", "8", "I"),
    (6, "10th", "condition", "9", "Done?"), (6, "11th", "condyes", "10", "yes"), (6, "12th", "io", "11", "Report"),
    (7, "1st", "operation", "", "Buyer's <R&D> form"), (7, "2nd", "condition", "1", "Valid?"),
    (7, "3rd", "operation", "4", "Accept"), (7, "4th", "condyes", "2", ""), (7, "5th", "condno", "2", ""),
    (7, "6th", "io", "5", "Refuse"),
    (8, "1st", "operation", "", "Open"), (8, "2nd", "loop", "1", "Again"),
    (9, "1st", "operation", "", "Open"), (9, "2nd", "operation", "", "Lost"),
    (10, "1st", "operation", "", "Open"), (10, "2nd", "operation", "one", "Close"),
    (11, "1st", "operation", "", "Open"), (11, "2nd", "operation", "9", "Close"),
    (12, "1st", "operation", "", "Open"), (12, "2nd", "condyes", "1", "yes"), (12, "3rd", "io", "2", "Report"),
    (13, "1st", "", "", ""),
]

SHAPE_FINAL = {0: "3", 1: "4", 2: "4", 3: "5", 4: "2", 5: "3", 6: "12", 7: "3", 8: "2", 9: "2", 10: "2",
               11: "2", 12: "3", 13: "1"}

# Expected links (before pruning unreachable nodes), or the reject reason.
EXPECTED = {
    0: ["st>1", "1>2", "2>3", "3>e"],
    1: ["st>1", "1>2", "2(yes)>4", "2(no)>6", "4>e"],
    2: ["st>1", "1>2", "1>3", "2>4", "4>e"],
    3: ["st>1", "1(yes)>3", "1(no)>9", "3(yes)>5", "3(no)>7", "5>e"],
    4: ["st>1", "1>2", "2>e", "3>4", "4>3"],
    5: ["st>1", "1>2", "2>3", "3>e"],
    6: ["st>1", "1>2", "2>3", "3>4", "4>5", "5>6", "6>7", "7>8", "8>9", "9>10", "10(yes)>12", "12>e"],
    7: ["st>1", "1>2", "2(yes)>3", "2(no)>6", "3>e"],
    8: "unknown_type",
    9: "incomplete_step",
    10: "bad_number",
    11: "dangling_reference",
    12: "bad_marker",
    13: "incomplete_step",
}

UNREACHABLE = {4: {3, 4}, 5: {4}}

SHAPE_1_TEXT = "\n".join([
    "st=>start: Workflow",
    "n1=>operation: Receive",
    "n2=>condition: In stock?",
    "n4=>operation: Ship",
    "n6=>inputoutput: Notify",
    "e=>end: Workflow",
    "",
    "st->n1",
    "n1->n2",
    "n2(yes)->n4",
    "n2(no)->n6",
    "n4->e",
])


def shape_answers(shapes=range(14), base_sid: int = 100) -> list[tuple]:
    """Answer rows of one submission per shape (sid = base_sid + shape)."""
    rows = []
    for shape, slot, step_type, follows, label in SHAPE_STEPS:
        if shape not in shapes:
            continue
        sid = base_sid + shape
        for prop, value in (("element", step_type), ("follows", follows), ("description", label)):
            rows.append(("create_workflow", sid, f"{slot}_element", prop, 0, value))
    for shape in shapes:
        sid = base_sid + shape
        for name, value in (("workflow_name", f"Process {sid}"), ("submit_as", "user7"), ("your_role_", "analyst"),
                            ("final_element", SHAPE_FINAL[shape]), ("implemented", "No")):
            rows.append(("create_workflow", sid, name, "", 0, value))
    return rows


def headers_for(sids, changed: int = CHANGED) -> list[tuple]:
    return [(sid, "create_workflow", 7, changed - 10, changed, False, "en") for sid in sids]


def tables(spark: SparkSession, answers: list[tuple], headers: list[tuple]):
    from formgraph.sources.tables import FormTables

    role_rules = spark.createDataFrame(
        [("element_type", "._element$"), ("element_order", "._follows$"), ("element_description", "._description$")],
        schemas.ROLE_RULES)
    type_rules = spark.createDataFrame(
        [("operation", "op", "operation", None), ("condition", "cond", "condition", None),
         ("subroutine", "sub", "subroutine", None), ("io", "io", "inputoutput", None),
         ("condno", "condno", None, "no"), ("condyes", "condyes", None, "yes"), ("para", "para", "operation", None)],
        schemas.TYPE_RULES)
    return FormTables(
        answers=spark.createDataFrame(answers, schemas.FORM_ANSWERS),
        headers=spark.createDataFrame(headers, schemas.FORM_SUBMISSIONS),
        role_rules=role_rules,
        type_rules=type_rules,
    )


def edge_labels(rows, n_by_sid) -> dict[int, list[str]]:
    out: dict[int, list[str]] = {}
    for r in rows:
        end = n_by_sid[r.sid] + 1

        def name(x):
            return "st" if x == 0 else ("e" if x == end else str(x))

        label = f"{name(r.src)}({r.branch})>{name(r.dst)}" if r.branch else f"{name(r.src)}>{name(r.dst)}"
        out.setdefault(r.sid, []).append(label)
    return {k: sorted(v) for k, v in out.items()}

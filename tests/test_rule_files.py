"""Rule tables read from JSON object files equal the stored rule tables."""

import json
import os
import tempfile

from formgraph.sources.tables import (NODE_KIND_BY_CONSTRUCTOR, read_role_rules, read_role_rules_json,
                                      read_type_rules, read_type_rules_json)

CONSTRUCTOR_BY_KIND = {kind: name for name, kind in NODE_KIND_BY_CONSTRUCTOR.items()}


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_rule_files_round_trip(spark, sf001):
    folder = tempfile.mkdtemp(prefix="rule-files-")
    roles = read_role_rules(spark, sf001)
    types = read_type_rules(spark, sf001).select("step_type", "short_name", "kind", "branch")
    role_file = os.path.join(folder, "roles.json")
    with open(role_file, "w", encoding="utf-8") as out:
        json.dump({r.role: r.pattern for r in roles.collect()}, out, indent=2)
    type_file = os.path.join(folder, "types.json")
    with open(type_file, "w", encoding="utf-8") as out:
        json.dump({r.step_type: {"name": r.short_name,
                                 "function": "skip" if r.kind is None else CONSTRUCTOR_BY_KIND[r.kind] + "("}
                   for r in types.collect()}, out, indent=2)
    assert _rows(read_role_rules_json(spark, role_file)) == _rows(roles.select("role", "pattern"))
    assert _rows(read_type_rules_json(spark, type_file)) == _rows(types)


def test_type_rule_file_with_arguments(spark):
    folder = tempfile.mkdtemp(prefix="rule-files-")
    path = os.path.join(folder, "types.json")
    with open(path, "w", encoding="utf-8") as out:
        json.dump({"io": {"name": "io", "function": "InputOutputNode(InputOutputNode.OUTPUT, "},
                   "odd": {"name": "odd", "function": "UnknownNode("},
                   "condno": {"name": "condno", "function": "skip"}}, out)
    got = {r.step_type: (r.short_name, r.kind, r.branch) for r in read_type_rules_json(spark, path).collect()}
    assert got == {"io": ("io", "inputoutput", None), "odd": ("odd", None, None), "condno": ("condno", None, "no")}

"""The same results stated as DuckDB SQL over tables registered by name.

These statements restate what several jobs compute, written independently as
plain SQL, so tests can run both engines over one folder and compare. They
use the bundled reporting instant (cutoff epoch 1750032000) and the default
base folder.
"""

# Unicode White_Space characters, as a RE2 character class.
_WS = r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

WORKFLOW_FORM_ANSWERS_SQL = """
SELECT sid, name || '_' || property AS element, value
FROM form_answers WHERE webform_id = 'create_workflow'
"""

RECENT_HEADERS_SQL = """
SELECT sid, webform_id, uid, changed, make_timestamp(changed * 1000000) AS changed_date
FROM form_submissions WHERE changed >= 1750032000
"""

DISTINCT_ANSWER_KEYS_SQL = """
SELECT name || '_' || property AS element, count(*) AS n_rows, count(DISTINCT sid) AS n_submissions
FROM form_answers WHERE webform_id = 'create_workflow' AND name || '_' || property IS NOT NULL
GROUP BY 1
"""

ANSWERS_WITH_HEADERS_SQL = """
SELECT a.sid, a.name || '_' || a.property AS element, a.value, h.uid, h.changed,
       make_timestamp(h.changed * 1000000) AS changed_date
FROM form_answers a JOIN form_submissions h ON a.sid = h.sid
WHERE a.webform_id = 'create_workflow'
"""

DUPLICATE_ANSWER_ROWS_SQL = """
SELECT webform_id, sid, name, property, delta, value, count(*) AS copies
FROM form_answers GROUP BY ALL HAVING count(*) > 1
"""

FORM_FIELD_CATALOG_SQL = f"""
SELECT webform_id, name || '_' || property AS element, count(*) AS n_rows, count(DISTINCT sid) AS n_submissions,
       sum(CASE WHEN value IS NULL OR value = '' OR regexp_matches(value, '^{_WS}+$') THEN 1 ELSE 0 END) AS n_empty,
       CAST(max(length(value)) AS INTEGER) AS max_length
FROM form_answers GROUP BY 1, 2
"""

REPEATED_FIELD_CONFLICTS_SQL = """
SELECT sid, name || '_' || property AS element, count(*) AS n_rows, count(DISTINCT value) AS n_values,
       max(value) AS kept_value
FROM form_answers
WHERE webform_id = 'create_workflow' AND name || '_' || property IS NOT NULL AND value IS NOT NULL
GROUP BY 1, 2 HAVING count(DISTINCT value) >= 2
"""

TOP_SUBMISSIONS_BY_ANSWER_ROWS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n_rows DESC, sid) AS INTEGER) AS rank, sid, n_rows, n_elements
FROM (SELECT sid, count(*) AS n_rows, count(DISTINCT name || '_' || property) AS n_elements
      FROM form_answers GROUP BY sid)
ORDER BY n_rows DESC, sid LIMIT 20
"""

HEADER_CLOCK_SKEW_SQL = """
SELECT sid, webform_id, uid, make_timestamp(created * 1000000) AS created_at,
       make_timestamp(changed * 1000000) AS changed_at, created - changed AS skew_seconds
FROM form_submissions WHERE changed < created
"""

DRAFT_COMPLETION_RATES_SQL = """
SELECT webform_id, CAST(to_timestamp(created) AT TIME ZONE 'UTC' AS DATE) AS day,
       count(*) AS n_submissions, count(*) FILTER (WHERE in_draft) AS n_drafts,
       count(*) FILTER (WHERE NOT in_draft) AS n_completed,
       (count(*) FILTER (WHERE in_draft)) / count(*) AS draft_share
FROM form_submissions GROUP BY 1, 2
"""

ORPHAN_RESULTS_SQL = """
SELECT r.sid, r.changed_date, r.saved_path, r.load_timestamp,
       EXISTS (SELECT 1 FROM form_answers a WHERE a.sid = r.sid) AS has_answers
FROM flowchart_results r
WHERE NOT EXISTS (SELECT 1 FROM form_submissions h WHERE h.sid = r.sid)
"""

SAVED_PATH_COLLISIONS_SQL = """
SELECT saved_path, count(*) AS n_rows, list_sort(list(sid)) AS sids
FROM flowchart_results GROUP BY saved_path HAVING count(*) >= 2
"""

CONVERSION_LAG_SQL = """
SELECT r.sid,
       CAST(trunc((epoch_us(r.load_timestamp) - epoch_us(r.changed_date)) / 1000000.0) AS BIGINT) AS load_lag_seconds,
       h.changed - CAST(floor(epoch_us(r.changed_date) / 1000000.0) AS BIGINT) AS behind_seconds
FROM flowchart_results r JOIN form_submissions h ON r.sid = h.sid
"""

PENDING_CONVERSIONS_SQL = """
SELECT h.sid,
       CASE WHEN r.sid IS NULL THEN 'missing' ELSE 'outdated' END AS state,
       make_timestamp(h.changed * 1000000) AS changed_date,
       r.changed_date AS stored_changed_date
FROM form_submissions h
LEFT JOIN flowchart_results r ON r.sid = h.sid
WHERE h.sid IN (SELECT sid FROM form_answers WHERE webform_id = 'create_workflow')
  AND (r.sid IS NULL OR make_timestamp(h.changed * 1000000) > r.changed_date)
"""

AUDIT_RESULTS_TABLE_SQL = """
SELECT DISTINCT * FROM (
  SELECT sid, 'submitted_by' AS column_name, 'null' AS violation FROM flowchart_results WHERE submitted_by IS NULL
  UNION ALL SELECT sid, 'submitted_by_role', 'null' FROM flowchart_results WHERE submitted_by_role IS NULL
  UNION ALL SELECT sid, 'decoded_data', 'null' FROM flowchart_results WHERE decoded_data IS NULL
  UNION ALL SELECT sid, 'saved_path', 'null' FROM flowchart_results WHERE saved_path IS NULL
  UNION ALL SELECT sid, 'implemented', 'null' FROM flowchart_results WHERE implemented IS NULL
  UNION ALL SELECT sid, 'workflow_name', 'too_long' FROM flowchart_results WHERE length(workflow_name) > 45
  UNION ALL SELECT sid, 'submitted_by', 'too_long' FROM flowchart_results WHERE length(submitted_by) > 45
  UNION ALL SELECT sid, 'submitted_by_role', 'too_long' FROM flowchart_results WHERE length(submitted_by_role) > 25
  UNION ALL SELECT sid, 'saved_path', 'too_long' FROM flowchart_results WHERE length(saved_path) > 255
  UNION ALL SELECT sid, 'implemented', 'too_long' FROM flowchart_results WHERE length(implemented) > 5
  UNION ALL SELECT sid, 'sid', 'duplicate_key' FROM flowchart_results WHERE sid IS NOT NULL GROUP BY sid HAVING count(*) > 1
)
"""

# Shared prefix: the recent conversion, from cells to verdicts and graphs.
_CONVERSION = f"""
WITH RECURSIVE
wa AS (SELECT sid, name || '_' || property AS element, value FROM form_answers WHERE webform_id = 'create_workflow'),
hdr AS (SELECT sid, max(changed) AS changed FROM form_submissions GROUP BY sid),
cells AS (
  SELECT wa.sid, h.changed, make_timestamp(h.changed * 1000000) AS changed_date, wa.element, max(wa.value) AS value
  FROM wa JOIN hdr h ON wa.sid = h.sid WHERE h.changed >= 1750032000
  GROUP BY wa.sid, h.changed, wa.element),
recent AS (SELECT DISTINCT sid, changed, changed_date FROM cells),
meta AS (
  SELECT sid, changed_date,
    nullif(max(CASE WHEN element = 'workflow_name_' THEN value END), '') AS workflow_name,
    nullif(max(CASE WHEN element = 'submit_as_' THEN value END), '') AS submit_as,
    nullif(max(CASE WHEN element = 'your_role__' THEN value END), '') AS your_role,
    nullif(max(CASE WHEN element = 'final_element_' THEN value END), '') AS final_element,
    nullif(max(CASE WHEN element = 'implemented_' THEN value END), '') AS implemented
  FROM cells GROUP BY sid, changed_date),
prepared AS (
  SELECT sid, changed_date, element, value FROM cells
  WHERE element IS NOT NULL AND element <> '1st_element_follows' AND value IS NOT NULL AND value <> ''
  UNION ALL SELECT sid, changed_date, '1st_element_follows', '0' FROM recent),
classified AS (
  SELECT p.sid, p.element, r.role,
    TRY_CAST(nullif(regexp_extract(p.element, '^([0-9]+)', 1), '') AS INTEGER) AS slot,
    CASE WHEN regexp_matches(p.value, '^{_WS}+$') THEN '0' ELSE p.value END AS value
  FROM prepared p JOIN role_rules r ON regexp_matches(p.element, r.pattern)),
steps0 AS (
  SELECT sid, slot,
    max(CASE WHEN role = 'element_type' THEN value END) AS step_type,
    max(CASE WHEN role = 'element_order' THEN value END) AS follows_text,
    max(CASE WHEN role = 'element_description' THEN value END) AS label
  FROM classified GROUP BY sid, slot),
steps AS (
  SELECT s.sid, s.slot,
    CASE WHEN s.slot IS NOT NULL THEN CAST(row_number() OVER (PARTITION BY s.sid ORDER BY s.slot NULLS LAST) AS INTEGER) END AS pos,
    s.step_type, s.follows_text,
    CASE WHEN regexp_matches(s.follows_text, '^ *[+-]?[0-9]+ *$') THEN TRY_CAST(trim(s.follows_text) AS INTEGER) END AS follows,
    s.label, t.kind, t.branch
  FROM steps0 s LEFT JOIN type_rules t ON t.step_type = s.step_type),
sflags AS (
  SELECT sid, CAST(count(pos) AS INTEGER) AS n,
    bool_or(slot IS NULL OR step_type IS NULL OR follows_text IS NULL OR (branch IS NULL AND label IS NULL)) AS incomplete,
    bool_or(kind IS NULL AND branch IS NULL) AS unknown,
    bool_or(follows IS NULL) AS bad_follows
  FROM steps GROUP BY sid),
sflags2 AS (
  SELECT s.sid, bool_or(s.follows < 0 OR s.follows > f.n) AS dangling,
    bool_or(s.branch IS NOT NULL AND NOT EXISTS (
      SELECT 1 FROM steps t WHERE t.sid = s.sid AND t.pos = s.follows AND t.step_type = 'condition')) AS bad_marker
  FROM steps s JOIN sflags f ON f.sid = s.sid GROUP BY s.sid),
verdict AS (
  SELECT m.*, f.n,
    CASE WHEN regexp_matches(m.final_element, '^ *[+-]?[0-9]+ *$') THEN TRY_CAST(trim(m.final_element) AS INTEGER) END AS fp,
    f.incomplete, f.unknown, f.bad_follows, g.dangling, g.bad_marker
  FROM meta m LEFT JOIN sflags f ON f.sid = m.sid LEFT JOIN sflags2 g ON g.sid = m.sid),
judged AS (
  SELECT *, CASE
    WHEN workflow_name IS NULL OR submit_as IS NULL OR your_role IS NULL OR final_element IS NULL OR implemented IS NULL THEN 'missing_metadata'
    WHEN coalesce(incomplete, false) THEN 'incomplete_step'
    WHEN coalesce(unknown, false) THEN 'unknown_type'
    WHEN coalesce(bad_follows, false) OR fp IS NULL THEN 'bad_number'
    WHEN coalesce(dangling, false) OR fp < 1 OR fp > n THEN 'dangling_reference'
    WHEN coalesce(bad_marker, false) THEN 'bad_marker'
    WHEN length(workflow_name) > 45 OR length(submit_as) > 45 OR length(your_role) > 25 OR length(implemented) > 5 THEN 'too_long'
  END AS reason FROM verdict),
acc AS (SELECT * FROM judged WHERE reason IS NULL),
asteps AS (SELECT s.* FROM steps s WHERE s.sid IN (SELECT sid FROM acc)),
nodes AS (
  SELECT sid, 0 AS node_id, 'start' AS kind, 'Workflow' AS label FROM acc
  UNION ALL SELECT sid, n + 1, 'end', 'Workflow' FROM acc
  UNION ALL SELECT sid, pos, kind, label FROM asteps WHERE branch IS NULL),
edges AS (
  SELECT DISTINCT sid, CAST(src AS INTEGER) AS src, CAST(dst AS INTEGER) AS dst, branch FROM (
    SELECT sid, 0 AS src, 1 AS dst, CAST(NULL AS VARCHAR) AS branch FROM acc
    UNION ALL
    SELECT c.sid, CASE WHEN p.branch IS NULL THEN c.follows ELSE p.follows END, c.pos, p.branch
    FROM asteps c JOIN asteps p ON p.sid = c.sid AND p.pos = c.follows
    WHERE c.branch IS NULL AND c.follows >= 1
    UNION ALL
    SELECT a.sid, CASE WHEN p.branch IS NULL THEN a.fp ELSE p.follows END, a.n + 1, NULL
    FROM acc a JOIN asteps p ON p.sid = a.sid AND p.pos = a.fp)),
walk(sid, node_id, depth) AS (
  SELECT sid, 0, 0 FROM acc
  UNION
  SELECT e.sid, e.dst, w.depth + 1 FROM walk w JOIN edges e ON e.sid = w.sid AND e.src = w.node_id
  WHERE w.depth < 100),
reach AS (SELECT sid, node_id, CAST(min(depth) AS INTEGER) AS depth FROM walk GROUP BY sid, node_id)
"""

SUBMISSION_METADATA_SQL = _CONVERSION + """
SELECT sid, changed_date, workflow_name, submit_as, your_role, final_element, implemented FROM meta
"""

PREPARED_RECENT_CELLS_SQL = _CONVERSION + "SELECT sid, changed_date, element, value FROM prepared"

CLASSIFIED_STEP_FIELDS_SQL = _CONVERSION + "SELECT sid, element, role, slot, value FROM classified"

STEP_RECORDS_SQL = _CONVERSION + """
SELECT sid, slot, pos, step_type, follows_text, follows, label, kind, branch FROM steps
"""

DANGLING_STEP_REFERENCES_SQL = _CONVERSION + """
SELECT s.sid, s.slot, s.pos, s.follows, cnt.n_positions
FROM steps s JOIN (SELECT sid, CAST(count(pos) AS INTEGER) AS n_positions FROM steps GROUP BY sid) cnt USING (sid)
WHERE s.follows < 0 OR s.follows > cnt.n_positions
"""

REJECTED_SUBMISSIONS_SQL = _CONVERSION + "SELECT sid, reason FROM judged WHERE reason IS NOT NULL"

GRAPH_NODES_SQL = _CONVERSION + "SELECT sid, CAST(node_id AS INTEGER) AS node_id, kind, label FROM nodes"

GRAPH_EDGES_SQL = _CONVERSION + "SELECT sid, src, dst, branch FROM edges"

REACHABLE_NODES_SQL = _CONVERSION + "SELECT sid, CAST(node_id AS INTEGER) AS node_id, depth FROM reach"

STEP_NODE_IDS_SQL = _CONVERSION + """
SELECT sid, pos, step_type, branch IS NOT NULL AS is_marker, branch,
       CAST(CASE WHEN branch IS NOT NULL THEN follows ELSE pos END AS INTEGER) AS node_id
FROM asteps
"""

EDGE_VISIT_ORDER_SQL = _CONVERSION + """
SELECT sid, CAST(row_number() OVER (PARTITION BY sid ORDER BY follows, pos) AS INTEGER) AS visit_order, follows, pos
FROM asteps
"""

UNREACHABLE_NODES_SQL = _CONVERSION + """
SELECT n.sid, CAST(n.node_id AS INTEGER) AS node_id, n.kind, n.label FROM nodes n
WHERE NOT EXISTS (SELECT 1 FROM reach r WHERE r.sid = n.sid AND r.node_id = n.node_id)
"""

OPEN_LEAVES_SQL = _CONVERSION + """
SELECT r.sid, CAST(r.node_id AS INTEGER) AS node_id, n.kind, n.label, r.depth
FROM reach r JOIN nodes n ON n.sid = r.sid AND n.node_id = r.node_id JOIN acc a ON a.sid = r.sid
WHERE r.node_id <> a.n + 1
  AND NOT EXISTS (SELECT 1 FROM edges e WHERE e.sid = r.sid AND e.src = r.node_id)
"""

FLOWCHART_TEXT_SQL = _CONVERSION + """,
named AS (
  SELECT a.sid, x.node_id,
    CASE WHEN x.node_id = 0 THEN 'st' WHEN x.node_id = a.n + 1 THEN 'e' ELSE 'n' || CAST(x.node_id AS VARCHAR) END AS name
  FROM acc a JOIN nodes x ON x.sid = a.sid),
node_lines AS (
  SELECT x.sid, string_agg(m.name || '=>' || x.kind || ': ' || regexp_replace(x.label, '\\r\\n|\\r|\\n', ' ', 'g'),
                           chr(10) ORDER BY x.node_id) AS block
  FROM nodes x JOIN named m ON m.sid = x.sid AND m.node_id = x.node_id
  WHERE EXISTS (SELECT 1 FROM reach r WHERE r.sid = x.sid AND r.node_id = x.node_id)
  GROUP BY x.sid),
edge_lines AS (
  SELECT e.sid, string_agg(s.name || coalesce('(' || e.branch || ')', '') || '->' || d.name,
                           chr(10) ORDER BY e.src, e.dst, e.branch NULLS FIRST) AS block
  FROM edges e JOIN named s ON s.sid = e.sid AND s.node_id = e.src JOIN named d ON d.sid = e.sid AND d.node_id = e.dst
  WHERE EXISTS (SELECT 1 FROM reach r WHERE r.sid = e.sid AND r.node_id = e.src)
  GROUP BY e.sid)
SELECT n.sid, n.block || chr(10) || chr(10) || e.block AS text FROM node_lines n JOIN edge_lines e ON e.sid = n.sid
"""

CHECK_RESULT_CANDIDATES_SQL = _CONVERSION + """
SELECT * FROM (
  SELECT sid, 'submitted_by' AS column_name, 'null' AS violation FROM meta WHERE submit_as IS NULL
  UNION ALL SELECT sid, 'submitted_by_role', 'null' FROM meta WHERE your_role IS NULL
  UNION ALL SELECT sid, 'implemented', 'null' FROM meta WHERE implemented IS NULL
  UNION ALL SELECT sid, 'workflow_name', 'too_long' FROM meta WHERE length(workflow_name) > 45
  UNION ALL SELECT sid, 'submitted_by', 'too_long' FROM meta WHERE length(submit_as) > 45
  UNION ALL SELECT sid, 'submitted_by_role', 'too_long' FROM meta WHERE length(your_role) > 25
  UNION ALL SELECT sid, 'implemented', 'too_long' FROM meta WHERE length(implemented) > 5)
"""

RESULT_METADATA_SQL = _CONVERSION + """
SELECT changed_date, sid, workflow_name, submit_as AS submitted_by, your_role AS submitted_by_role,
       '/data/flowcharts/workflow_' || CAST(sid AS VARCHAR) || '_25_06_16_00_03_00.svg' AS saved_path,
       implemented, make_timestamp(CAST(1750032180 AS BIGINT) * 1000000) AS load_timestamp
FROM acc
"""

#: Query name -> DuckDB statement of the same result.
STATEMENTS = {
    "workflow_form_answers": WORKFLOW_FORM_ANSWERS_SQL,
    "recent_headers": RECENT_HEADERS_SQL,
    "distinct_answer_keys": DISTINCT_ANSWER_KEYS_SQL,
    "answers_with_headers": ANSWERS_WITH_HEADERS_SQL,
    "duplicate_answer_rows": DUPLICATE_ANSWER_ROWS_SQL,
    "form_field_catalog": FORM_FIELD_CATALOG_SQL,
    "repeated_field_conflicts": REPEATED_FIELD_CONFLICTS_SQL,
    "top_submissions_by_answer_rows": TOP_SUBMISSIONS_BY_ANSWER_ROWS_SQL,
    "header_clock_skew": HEADER_CLOCK_SKEW_SQL,
    "draft_completion_rates": DRAFT_COMPLETION_RATES_SQL,
    "orphan_results": ORPHAN_RESULTS_SQL,
    "saved_path_collisions": SAVED_PATH_COLLISIONS_SQL,
    "conversion_lag": CONVERSION_LAG_SQL,
    "pending_conversions": PENDING_CONVERSIONS_SQL,
    "audit_results_table": AUDIT_RESULTS_TABLE_SQL,
    "submission_metadata": SUBMISSION_METADATA_SQL,
    "prepared_recent_cells": PREPARED_RECENT_CELLS_SQL,
    "classified_step_fields": CLASSIFIED_STEP_FIELDS_SQL,
    "step_records": STEP_RECORDS_SQL,
    "rejected_submissions": REJECTED_SUBMISSIONS_SQL,
    "dangling_step_references": DANGLING_STEP_REFERENCES_SQL,
    "graph_nodes": GRAPH_NODES_SQL,
    "graph_edges": GRAPH_EDGES_SQL,
    "reachable_nodes": REACHABLE_NODES_SQL,
    "step_node_ids": STEP_NODE_IDS_SQL,
    "edge_visit_order": EDGE_VISIT_ORDER_SQL,
    "unreachable_nodes": UNREACHABLE_NODES_SQL,
    "open_leaves": OPEN_LEAVES_SQL,
    "flowchart_text": FLOWCHART_TEXT_SQL,
    "check_result_candidates": CHECK_RESULT_CANDIDATES_SQL,
}

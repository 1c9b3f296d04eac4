"""Reference SQL for the configuration and anchor jobs, over the landed tables as views."""

RULES_LONG = """
rules_long AS (
  SELECT rule_id, dataset_id, field_id, 'Type' AS rule_type, type_rule AS keyword FROM rule_matrix WHERE type_rule IS NOT NULL
  UNION ALL SELECT rule_id, dataset_id, field_id, 'Null', null_rule FROM rule_matrix WHERE null_rule IS NOT NULL
  UNION ALL SELECT rule_id, dataset_id, field_id, 'Lookup', lookup_rule FROM rule_matrix WHERE lookup_rule IS NOT NULL
  UNION ALL SELECT rule_id, dataset_id, field_id, 'Range', range_rule FROM rule_matrix WHERE range_rule IS NOT NULL
  UNION ALL SELECT rule_id, dataset_id, field_id, 'Review', review_rule FROM rule_matrix WHERE review_rule IS NOT NULL
),
resolved AS (
  SELECT rule_id, dataset_id, field_id, rule_type, CASE WHEN keyword = 'N' THEN rule_type ELSE keyword END AS keyword
  FROM rules_long
),
lists AS (
  SELECT list_name, list(value ORDER BY position) FILTER (WHERE value IS NOT NULL) AS allowed
  FROM picklist_values GROUP BY list_name
),
with_lists AS (
  SELECT r.*, l.allowed FROM resolved r LEFT JOIN lists l ON l.list_name = r.keyword
),
bound AS (
  SELECT rule_id, dataset_id, field_id, rule_type,
         CASE WHEN allowed IS NOT NULL THEN 'PickList' ELSE keyword END AS keyword, allowed
  FROM with_lists w
  WHERE EXISTS (SELECT 1 FROM field_specs f WHERE f.dataset_id = w.dataset_id AND f.field_id = w.field_id)
)
"""

UNPIVOT_RULES_SQL = "WITH " + RULES_LONG + "SELECT * FROM rules_long"
RESOLVE_FLAG_KEYWORDS_SQL = "WITH " + RULES_LONG + "SELECT * FROM resolved"
ATTACH_PICKLISTS_SQL = "WITH " + RULES_LONG + "SELECT * FROM with_lists"
BIND_RULES_SQL = "WITH " + RULES_LONG + "SELECT * FROM bound"
ATTACH_PALETTE_SQL = "WITH " + RULES_LONG + """
SELECT b.rule_id, b.dataset_id, b.field_id, b.rule_type, b.keyword, b.allowed, p.check_performed, p.python_formula, p.formula
FROM bound b JOIN palette p ON p.keyword = b.keyword
"""
DISTINCT_KEYWORDS_SQL = "WITH " + RULES_LONG + """
SELECT keyword, count(*), bool_or(keyword IN (SELECT keyword FROM palette)) FROM resolved GROUP BY keyword
"""

PALETTE_RESOLUTION_SQL = """
SELECT keyword, CASE WHEN formula IS NOT NULL THEN 'sql' WHEN python_formula IS NULL THEN 'passes'
                     WHEN keyword IN ('Text', 'Number', 'Date', 'Null', 'PickList') THEN 'builtin' ELSE 'error' END
FROM palette
"""

ANCHOR_SPECS_SQL = "SELECT DISTINCT dataset_id, sheet_name, start_text, end_text FROM field_specs"

ANCHORS = """
cells AS (SELECT DISTINCT upload_id, sheet_name, row_id, column_id, value FROM sheet_cells),
starts AS (
  SELECT DISTINCT c.upload_id, s.dataset_id, c.sheet_name, c.row_id AS anchor_row, c.column_id AS anchor_column
  FROM cells c JOIN (SELECT DISTINCT dataset_id, sheet_name, start_text FROM field_specs WHERE start_text <> '') s
    ON c.sheet_name = s.sheet_name AND c.value = s.start_text
),
ends AS (
  SELECT DISTINCT c.upload_id, s.dataset_id, c.sheet_name, c.row_id AS end_row, c.column_id AS end_column
  FROM cells c JOIN (SELECT DISTINCT dataset_id, sheet_name, end_text FROM field_specs WHERE end_text <> '') s
    ON c.sheet_name = s.sheet_name AND c.value = s.end_text
),
pairs AS (
  SELECT s.upload_id, s.dataset_id, s.sheet_name, s.anchor_row, s.anchor_column, e.end_row
  FROM starts s LEFT JOIN ends e ON e.upload_id = s.upload_id AND e.dataset_id = s.dataset_id
),
uploads_landed AS (SELECT DISTINCT upload_id FROM sheet_cells)
"""

FIND_START_ANCHORS_SQL = "WITH " + ANCHORS + """
SELECT upload_id, dataset_id, sheet_name, anchor_row, anchor_column,
       count(*) OVER (PARTITION BY upload_id, dataset_id) FROM starts
"""
FIND_END_ANCHORS_SQL = "WITH " + ANCHORS + "SELECT * FROM ends"
PAIR_ANCHORS_SQL = "WITH " + ANCHORS + "SELECT * FROM pairs"

BUILD_FIELD_MAP_SQL = "WITH " + ANCHORS + """,
grid AS (SELECT u.upload_id, f.* FROM uploads_landed u, field_specs f)
SELECT g.upload_id, g.dataset_id, g.sheet_name, g.field_id, g.field_position, p.anchor_row, p.anchor_column,
       p.anchor_row + g.row_offset, p.anchor_column + g.column_offset, p.end_row
FROM grid g LEFT JOIN pairs p ON p.upload_id = g.upload_id AND p.dataset_id = g.dataset_id
"""

BUILD_PUBLISH_MAP_SQL = "WITH " + ANCHORS + """,
grid AS (SELECT u.upload_id, m.* FROM uploads_landed u, data_map m)
SELECT g.upload_id, g.dataset_id, g.sheet_name, g.field_id, g.column_name, g.column_type, p.anchor_row, p.anchor_column,
       p.anchor_row + g.row_offset, p.anchor_column + g.column_offset, p.end_row
FROM grid g LEFT JOIN pairs p ON p.upload_id = g.upload_id AND p.dataset_id = g.dataset_id
"""

ANCHOR_PROBLEMS_SQL = "WITH " + ANCHORS + """,
base AS (
  SELECT DISTINCT s.upload_id, d.dataset_id FROM (SELECT DISTINCT upload_id, sheet_name FROM sheet_cells) s
  JOIN (SELECT DISTINCT dataset_id, sheet_name FROM field_specs) d ON d.sheet_name = s.sheet_name
),
sc AS (SELECT upload_id, dataset_id, count(*) AS n, min(anchor_row) AS r FROM starts GROUP BY ALL),
ec AS (SELECT upload_id, dataset_id, count(*) AS n, min(end_row) AS r FROM ends GROUP BY ALL)
SELECT b.upload_id, b.dataset_id, coalesce(sc.n, 0), coalesce(ec.n, 0),
       CASE WHEN coalesce(sc.n, 0) = 0 THEN 'missing_start' WHEN sc.n > 1 THEN 'repeated_start'
            WHEN coalesce(ec.n, 0) > 1 THEN 'repeated_end' WHEN ec.n = 1 AND ec.r <= sc.r THEN 'end_not_below_start'
            ELSE 'ok' END
FROM base b LEFT JOIN sc USING (upload_id, dataset_id) LEFT JOIN ec USING (upload_id, dataset_id)
"""

"""Reference SQL for validation, written straight from the source tables.

These statements restate what the validation jobs return, in plain SQL over
the landed tables registered as views under their own names. Tests run them
on DuckDB and compare with the Spark jobs. The check CASE spells out the
shared palette's keywords.
"""

RESULTS_CTE = r"""
WITH cells AS (
  SELECT DISTINCT upload_id, sheet_name, row_id, column_id, value, native_type, error FROM sheet_cells
),
start_hits AS (
  SELECT DISTINCT c.upload_id, s.dataset_id, c.sheet_name, c.row_id AS anchor_row, c.column_id AS anchor_column
  FROM cells c
  JOIN (SELECT DISTINCT dataset_id, sheet_name, start_text FROM field_specs WHERE start_text <> '') s
    ON c.sheet_name = s.sheet_name AND c.value = s.start_text
),
end_hits AS (
  SELECT DISTINCT c.upload_id, s.dataset_id, c.row_id AS end_row, c.column_id AS end_column
  FROM cells c
  JOIN (SELECT DISTINCT dataset_id, sheet_name, end_text FROM field_specs WHERE end_text <> '') s
    ON c.sheet_name = s.sheet_name AND c.value = s.end_text
),
pairings AS (
  SELECT DISTINCT s.upload_id, s.dataset_id, s.anchor_row, s.anchor_column, e.end_row
  FROM start_hits s LEFT JOIN end_hits e ON s.upload_id = e.upload_id AND s.dataset_id = e.dataset_id
),
placed AS (
  SELECT p.upload_id, f.dataset_id, f.sheet_name, f.field_id, p.anchor_row, p.anchor_column, p.end_row,
         p.anchor_row + f.row_offset AS start_row, p.anchor_column + f.column_offset AS field_column
  FROM pairings p JOIN field_specs f ON f.dataset_id = p.dataset_id
),
extracted AS (
  SELECT m.upload_id, m.sheet_name, m.dataset_id, m.field_id, m.anchor_row, m.anchor_column, m.end_row,
         c.row_id, c.column_id, c.value, c.native_type
  FROM placed m
  JOIN cells c ON c.upload_id = m.upload_id AND c.sheet_name = m.sheet_name AND c.column_id = m.field_column
   AND c.row_id >= m.start_row AND (m.end_row IS NULL OR c.row_id < m.end_row)
  WHERE c.error IS NULL
),
parts AS (
  SELECT *,
    regexp_extract(value, '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})[\s\x{1c}-\x{1f}\x{85}\p{Z}]+([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})$',
                   ['y', 'mo', 'd', 'h', 'mi', 's']) AS dt
  FROM extracted
),
typed AS (
  SELECT upload_id, sheet_name, dataset_id, field_id, anchor_row, anchor_column, end_row, row_id, column_id, value,
    CASE
      WHEN coalesce(dt.y <> '' AND TRY_CAST(dt.y AS INT) >= 1 AND TRY_CAST(dt.mo AS INT) BETWEEN 1 AND 12 AND TRY_CAST(dt.d AS INT) >= 1
       AND TRY_CAST(dt.d AS INT) <= CASE WHEN TRY_CAST(dt.mo AS INT) = 2 THEN
              CASE WHEN (TRY_CAST(dt.y AS INT) % 4 = 0 AND TRY_CAST(dt.y AS INT) % 100 <> 0) OR TRY_CAST(dt.y AS INT) % 400 = 0 THEN 29 ELSE 28 END
            WHEN TRY_CAST(dt.mo AS INT) IN (4, 6, 9, 11) THEN 30 ELSE 31 END
       AND TRY_CAST(dt.h AS INT) < 24 AND TRY_CAST(dt.mi AS INT) < 60 AND TRY_CAST(dt.s AS INT) < 60, FALSE) THEN 'Date'
      WHEN regexp_full_match(value, '\p{N}+') THEN 'Number'
      ELSE 'Text'
    END AS cell_type,
    CASE
      WHEN native_type = 'bool' AND value = 'True' THEN 1.0
      WHEN native_type = 'bool' AND value = 'False' THEN 0.0
      WHEN regexp_full_match(value, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(value AS DOUBLE)
    END AS value_number
  FROM parts
),
rules_long AS (
  SELECT rule_id, dataset_id, field_id, 'Type' AS rule_type, type_rule AS keyword FROM rule_matrix WHERE type_rule IS NOT NULL
  UNION ALL SELECT rule_id, dataset_id, field_id, 'Null', null_rule FROM rule_matrix WHERE null_rule IS NOT NULL
  UNION ALL SELECT rule_id, dataset_id, field_id, 'Lookup', lookup_rule FROM rule_matrix WHERE lookup_rule IS NOT NULL
  UNION ALL SELECT rule_id, dataset_id, field_id, 'Range', range_rule FROM rule_matrix WHERE range_rule IS NOT NULL
  UNION ALL SELECT rule_id, dataset_id, field_id, 'Review', review_rule FROM rule_matrix WHERE review_rule IS NOT NULL
),
lists AS (
  SELECT list_name, list(value ORDER BY position) FILTER (WHERE value IS NOT NULL) AS allowed
  FROM picklist_values GROUP BY list_name
),
bound AS (
  SELECT r.rule_id, r.dataset_id, r.field_id, r.rule_type,
         CASE WHEN l.allowed IS NOT NULL THEN 'PickList' WHEN r.keyword = 'N' THEN r.rule_type ELSE r.keyword END AS keyword,
         l.allowed
  FROM rules_long r
  LEFT JOIN lists l ON l.list_name = CASE WHEN r.keyword = 'N' THEN r.rule_type ELSE r.keyword END
  WHERE EXISTS (SELECT 1 FROM field_specs f WHERE f.dataset_id = r.dataset_id AND f.field_id = r.field_id)
),
rule_checks AS (
  SELECT b.*, p.check_performed, p.formula FROM bound b JOIN palette p ON p.keyword = b.keyword
),
results AS (
  SELECT t.upload_id, t.sheet_name, t.dataset_id, t.field_id, t.anchor_row, t.anchor_column, t.end_row,
         t.row_id, t.column_id, t.value, t.cell_type, k.rule_id, k.rule_type, k.keyword, k.check_performed,
         CASE WHEN coalesce(CASE k.keyword
            WHEN 'Text' THEN t.cell_type = 'Text'
            WHEN 'Number' THEN t.cell_type = 'Number'
            WHEN 'Date' THEN t.cell_type = 'Date'
            WHEN 'Null' THEN t.value IS NOT NULL
            WHEN 'PickList' THEN list_contains(k.allowed, t.value)
            WHEN 'Hours' THEN t.value_number BETWEEN 0 AND 80
            WHEN 'AgeRange' THEN t.value_number BETWEEN 16 AND 100
            ELSE TRUE END, FALSE) THEN 1 ELSE 0 END AS result
  FROM typed t JOIN rule_checks k ON k.dataset_id = t.dataset_id AND k.field_id = t.field_id
)
"""

VALIDATE_WORKBOOKS_SQL = RESULTS_CTE + "SELECT * FROM results"

VALIDATION_REPORT_SQL = RESULTS_CTE + """
SELECT dataset_id, field_id, check_performed,
       count(*) FILTER (WHERE result = 0) AS failed, count(*) FILTER (WHERE result = 1) AS passed
FROM results GROUP BY ALL
"""

SUMMARIZE_RESULTS_SQL = RESULTS_CTE + """
SELECT upload_id, dataset_id, field_id, check_performed, count(*) AS checks,
       count(*) FILTER (WHERE result = 0) AS failed, count(*) FILTER (WHERE result = 1) AS passed
FROM results GROUP BY ALL
"""

NUMBER_RESULTS_SQL = RESULTS_CTE + """
SELECT upload_id,
       row_number() OVER (PARTITION BY upload_id ORDER BY sheet_name, dataset_id, field_id, row_id, column_id,
                          rule_id, rule_type, anchor_row, anchor_column, end_row NULLS LAST) - 1 AS result_id,
       dataset_id, field_id, anchor_row, anchor_column, end_row, row_id, rule_id, rule_type, result
FROM results
"""

RESULT_DETAIL_SQL = RESULTS_CTE + """
SELECT upload_id, sheet_name, dataset_id, field_id, row_id, column_id, value, cell_type, check_performed, result
FROM results
"""

EXTRACT_FIELD_CELLS_SQL = RESULTS_CTE + """
SELECT DISTINCT upload_id, sheet_name, dataset_id, field_id, anchor_row, anchor_column, end_row, row_id, column_id,
       value, native_type
FROM extracted
"""

PLAN_CHECKS_SQL = RESULTS_CTE + """
SELECT t.upload_id, t.sheet_name, t.dataset_id, t.field_id, t.anchor_row, t.anchor_column, t.end_row, t.row_id,
       t.column_id, t.value, k.rule_id, k.rule_type, k.keyword, k.formula, k.allowed
FROM typed t JOIN rule_checks k ON k.dataset_id = t.dataset_id AND k.field_id = t.field_id
"""

EVALUATE_CHECKS_SQL = RESULTS_CTE + """
SELECT upload_id, dataset_id, field_id, anchor_row, anchor_column, end_row, row_id, rule_id, rule_type, keyword, result
FROM results
"""

CHECK_TYPE_SQL = RESULTS_CTE + """
SELECT upload_id, dataset_id, field_id, anchor_row, anchor_column, end_row, row_id, rule_id, keyword, cell_type,
       CASE WHEN cell_type = keyword THEN 1 ELSE 0 END
FROM results WHERE keyword IN ('Text', 'Number', 'Date')
"""

CHECK_PICKLIST_SQL = RESULTS_CTE + """
SELECT upload_id, dataset_id, field_id, anchor_row, anchor_column, end_row, row_id, rule_id, value, result
FROM results WHERE keyword = 'PickList'
"""

CHECK_NOT_NULL_SQL = RESULTS_CTE + """
SELECT upload_id, dataset_id, field_id, anchor_row, anchor_column, end_row, row_id, rule_id, value,
       CASE WHEN value IS NOT NULL THEN 1 ELSE 0 END
FROM results WHERE keyword = 'Null'
"""

DISTINCT_FORMULAS_SQL = RESULTS_CTE + """
SELECT DISTINCT r.keyword, p.formula FROM results r LEFT JOIN palette p ON p.keyword = r.keyword
"""

FAILURE_RATE_BY_SUBMITTER_SQL = RESULTS_CTE + """
SELECT u.submitter_id, trim(s.org_name), count(*), count(*) FILTER (WHERE r.result = 0),
       count(*) FILTER (WHERE r.result = 0) / count(*)
FROM results r LEFT JOIN uploads u ON u.upload_id = r.upload_id LEFT JOIN submitters s ON s.submitter_id = u.submitter_id
GROUP BY u.submitter_id, trim(s.org_name)
"""

FIELD_PROFILE_SQL = RESULTS_CTE + """, per_cell AS (
  SELECT DISTINCT upload_id, dataset_id, field_id, row_id, column_id, value, cell_type FROM typed
)
SELECT dataset_id, field_id, count(*), count(*) FILTER (WHERE value IS NULL), count(DISTINCT value),
       count(*) FILTER (WHERE cell_type = 'Text'), count(*) FILTER (WHERE cell_type = 'Number'),
       count(*) FILTER (WHERE cell_type = 'Date'), CAST(max(length(value)) AS INT)
FROM per_cell GROUP BY ALL
"""

INVALID_VALUE_TOP_K_SQL = RESULTS_CTE + """, counted AS (
  SELECT dataset_id, field_id, check_performed, value, count(*) AS failures FROM results WHERE result = 0 GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY dataset_id, field_id, check_performed
                               ORDER BY failures DESC, value ASC NULLS LAST) AS rank FROM counted
)
SELECT dataset_id, field_id, check_performed, CAST(rank AS INT), value, failures FROM ranked WHERE rank <= 10
"""

STAFF_PIVOT = """, staff AS (
  SELECT upload_id, sheet_name, row_id,
         max(value) FILTER (WHERE field_id = 'StaffRef') AS StaffRef,
         max(value) FILTER (WHERE field_id = 'Name') AS Name,
         max(value) FILTER (WHERE field_id = 'Age') AS Age,
         max(value) FILTER (WHERE field_id = 'Role') AS Role,
         max(value) FILTER (WHERE field_id = 'StartDate') AS StartDate,
         max(value) FILTER (WHERE field_id = 'WeeklyHours') AS WeeklyHours
  FROM extracted WHERE dataset_id = 'Staff' GROUP BY ALL HAVING count(value) > 0
)
"""

PIVOT_DATASET_SQL = RESULTS_CTE + STAFF_PIVOT + "SELECT * FROM staff"

DUPLICATE_RECORDS_SQL = RESULTS_CTE + STAFF_PIVOT + """
SELECT upload_id, StaffRef, count(*), list(row_id ORDER BY row_id) FROM staff WHERE StaffRef IS NOT NULL
GROUP BY ALL HAVING count(*) >= 2
"""

RESUBMISSION_DIFF_SQL = RESULTS_CTE + STAFF_PIVOT + """, landed AS (
  SELECT u.* FROM uploads u WHERE u.submitter_id IS NOT NULL AND u.upload_id IN (SELECT upload_id FROM sheet_cells)
), pairs AS (
  SELECT upload_id, lag(upload_id) OVER (PARTITION BY submitter_id, period ORDER BY submitted_at, upload_id) AS prev
  FROM landed
), rec AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY upload_id, StaffRef ORDER BY row_id) AS rn
                 FROM staff WHERE StaffRef IS NOT NULL) WHERE rn = 1
), n AS (SELECT p.upload_id, p.prev, r.* EXCLUDE (upload_id) FROM pairs p JOIN rec r ON r.upload_id = p.upload_id WHERE p.prev IS NOT NULL),
o AS (SELECT p.upload_id, p.prev, r.* EXCLUDE (upload_id) FROM pairs p JOIN rec r ON r.upload_id = p.prev WHERE p.prev IS NOT NULL)
SELECT coalesce(n.upload_id, o.upload_id), coalesce(n.prev, o.prev), coalesce(n.StaffRef, o.StaffRef),
       CASE WHEN o.StaffRef IS NULL THEN 'added' WHEN n.StaffRef IS NULL THEN 'removed' ELSE 'changed' END
FROM n FULL OUTER JOIN o ON n.upload_id = o.upload_id AND n.prev = o.prev AND n.StaffRef = o.StaffRef
WHERE o.StaffRef IS NULL OR n.StaffRef IS NULL
   OR n.Name IS DISTINCT FROM o.Name OR n.Age IS DISTINCT FROM o.Age OR n.Role IS DISTINCT FROM o.Role
   OR n.StartDate IS DISTINCT FROM o.StartDate OR n.WeeklyHours IS DISTINCT FROM o.WeeklyHours
"""

HEADER_CONFORMANCE_SQL = RESULTS_CTE + """, single AS (
  SELECT upload_id, dataset_id FROM start_hits GROUP BY ALL HAVING count(*) = 1
), fm AS (
  SELECT s.upload_id, s.dataset_id, f.field_id, f.sheet_name, s.anchor_row + f.row_offset - 1 AS hrow,
         s.anchor_column + f.column_offset AS hcol
  FROM start_hits s JOIN single USING (upload_id, dataset_id) JOIN field_specs f ON f.dataset_id = s.dataset_id
  LEFT JOIN end_hits e ON e.upload_id = s.upload_id AND e.dataset_id = s.dataset_id
), h AS (
  SELECT fm.*, c.value AS header FROM fm
  LEFT JOIN cells c ON c.upload_id = fm.upload_id AND c.sheet_name = fm.sheet_name AND c.row_id = fm.hrow AND c.column_id = fm.hcol
)
SELECT upload_id, dataset_id, field_id, header,
       CASE WHEN header IS NULL THEN 'missing' WHEN header = field_id THEN 'exact'
            WHEN lower(regexp_replace(header, '[\\s\\x{1c}-\\x{1f}\\x{85}\\p{Z}]+', '', 'g'))
               = lower(regexp_replace(field_id, '[\\s\\x{1c}-\\x{1f}\\x{85}\\p{Z}]+', '', 'g')) THEN 'loose'
            ELSE 'mismatch' END
FROM h
"""

INFER_COLUMN_TYPES_SQL = RESULTS_CTE.replace(
    "JOIN field_specs f ON f.dataset_id = p.dataset_id", "JOIN data_map f ON f.dataset_id = p.dataset_id"
) + """, found AS (
  SELECT dataset_id, field_id, list_sort(list(DISTINCT native_type) FILTER (WHERE native_type IS NOT NULL)) AS nts
  FROM extracted WHERE value IS NOT NULL GROUP BY ALL
)
SELECT m.dataset_id, m.field_id, coalesce(f.nts, []::VARCHAR[]),
       CASE WHEN f.nts = ['int'] THEN 'bigint' WHEN f.nts = ['float', 'int'] OR f.nts = ['float'] THEN 'double'
            WHEN f.nts = ['datetime'] THEN 'timestamp' WHEN f.nts = ['bool'] THEN 'boolean' ELSE 'string' END
FROM (SELECT DISTINCT dataset_id, field_id FROM data_map) m LEFT JOIN found f USING (dataset_id, field_id)
"""

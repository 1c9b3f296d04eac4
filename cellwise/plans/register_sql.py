"""Reference SQL for the upload-register jobs, over the landed tables as views."""

from cellwise.plans.validate_sql import RESULTS_CTE

CURRENT_RETURN_PER_PERIOD_SQL = """
SELECT submitter_id, period, arg_max(upload_id, (submitted_at, upload_id)), count(*), min(submitted_at), max(submitted_at)
FROM uploads WHERE submitter_id IS NOT NULL GROUP BY ALL
"""

CHECK_UPLOAD_REGISTER_SQL = """
WITH p AS (
  SELECT u.upload_id, list_sort(list_filter([
      CASE WHEN u.submitter_id IS NULL THEN 'no_submitter' END,
      CASE WHEN u.submitter_id IS NOT NULL AND s.submitter_id IS NULL THEN 'unknown_submitter' END,
      CASE WHEN NOT coalesce(regexp_full_match(u.period, '[0-9]{4}-Q[1-4]'), FALSE) THEN 'bad_period' END
    ], lambda x: x IS NOT NULL)) AS problems
  FROM uploads u LEFT JOIN (SELECT DISTINCT submitter_id FROM submitters) s ON s.submitter_id = u.submitter_id
)
SELECT upload_id, problems FROM p WHERE len(problems) > 0
"""

READ_COVER_SHEETS_SQL = """
WITH c AS (SELECT DISTINCT upload_id, sheet_name, row_id, column_id, value, error FROM sheet_cells WHERE sheet_name = 'Cover'),
pairs AS (
  SELECT upload_id, row_id, max(value) FILTER (WHERE column_id = 1) AS label, max(value) FILTER (WHERE column_id = 2) AS v
  FROM c WHERE error IS NULL GROUP BY ALL
),
folded AS (
  SELECT upload_id,
         max(v) FILTER (WHERE label = 'Organisation') AS organisation,
         max(v) FILTER (WHERE label = 'Period') AS period,
         max(v) FILTER (WHERE label = 'Submitted by') AS submitted_by,
         max(v) FILTER (WHERE label = 'Prepared on') AS prepared_on,
         max(v) FILTER (WHERE label = 'Template') AS template
  FROM pairs GROUP BY ALL
)
SELECT p.upload_id, f.organisation, f.period, f.submitted_by, f.prepared_on, f.template,
       coalesce(upper(trim(f.period)) = u.period, FALSE)
FROM (SELECT DISTINCT upload_id FROM c) p LEFT JOIN folded f USING (upload_id) LEFT JOIN uploads u USING (upload_id)
"""

SUBMISSION_COMPLETENESS_SQL_TAIL = """
, cur AS (
  SELECT submitter_id, period, arg_max(upload_id, (submitted_at, upload_id)) AS current_upload_id
  FROM uploads WHERE submitter_id IS NOT NULL GROUP BY ALL
), counts AS (
  SELECT upload_id, count(DISTINCT row_id) FILTER (WHERE dataset_id = 'Staff') AS s,
         count(DISTINCT row_id) FILTER (WHERE dataset_id = 'Vacancies') AS v,
         count(DISTINCT row_id) FILTER (WHERE dataset_id = 'Incidents') AS i
  FROM extracted WHERE value IS NOT NULL GROUP BY ALL
)
SELECT c.submitter_id, c.period, c.current_upload_id, coalesce(n.s, 0), coalesce(n.v, 0), coalesce(n.i, 0)
FROM cur c LEFT JOIN counts n ON n.upload_id = c.current_upload_id
"""

PICKLIST_DRIFT_SQL = """
WITH pl AS (SELECT DISTINCT upload_id, row_id, column_id, value FROM sheet_cells WHERE sheet_name = 'PickList'),
names AS (SELECT upload_id, column_id, value AS list_name FROM pl WHERE row_id = 1 AND value IS NOT NULL),
emb AS (
  SELECT DISTINCT n.upload_id, n.list_name, p.value FROM names n
  JOIN pl p ON p.upload_id = n.upload_id AND p.column_id = n.column_id AND p.row_id > 1 AND p.value IS NOT NULL
),
ups AS (SELECT DISTINCT upload_id FROM names),
shr AS (SELECT DISTINCT u.upload_id, s.list_name, s.value FROM ups u, picklist_values s WHERE s.value IS NOT NULL)
SELECT upload_id, list_name, value, 'embedded_only' FROM (SELECT * FROM emb EXCEPT SELECT * FROM shr)
UNION ALL
SELECT upload_id, list_name, value, 'shared_only' FROM (SELECT * FROM shr EXCEPT SELECT * FROM emb)
"""

SUBMISSION_COMPLETENESS_SQL = RESULTS_CTE + SUBMISSION_COMPLETENESS_SQL_TAIL

RETURN_SCORECARD_SQL = RESULTS_CTE + """, base AS (
  SELECT DISTINCT s.upload_id, d.dataset_id FROM (SELECT DISTINCT upload_id, sheet_name FROM sheet_cells) s
  JOIN (SELECT DISTINCT dataset_id, sheet_name FROM field_specs) d ON d.sheet_name = s.sheet_name
), sc AS (SELECT upload_id, dataset_id, count(*) AS n, min(anchor_row) AS r FROM start_hits GROUP BY ALL),
ec AS (SELECT upload_id, dataset_id, count(*) AS n, min(end_row) AS r FROM end_hits GROUP BY ALL),
probs AS (
  SELECT b.upload_id,
         count(*) FILTER (WHERE coalesce(sc.n, 0) <> 1 OR coalesce(ec.n, 0) > 1 OR (ec.n = 1 AND ec.r <= sc.r)) AS n
  FROM base b LEFT JOIN sc USING (upload_id, dataset_id) LEFT JOIN ec USING (upload_id, dataset_id) GROUP BY ALL
),
bad AS (SELECT upload_id, count(DISTINCT sheet_name) AS n FROM sheet_cells WHERE error IS NOT NULL GROUP BY ALL),
chk AS (SELECT upload_id, count(*) AS checks, count(*) FILTER (WHERE result = 0) AS failed FROM results GROUP BY ALL),
landed AS (SELECT DISTINCT upload_id FROM sheet_cells)
SELECT l.upload_id, u.submitter_id, u.period, coalesce(chk.checks, 0), coalesce(chk.failed, 0),
       chk.failed / chk.checks, coalesce(probs.n, 0), coalesce(bad.n, 0)
FROM landed l LEFT JOIN uploads u USING (upload_id) LEFT JOIN chk USING (upload_id)
LEFT JOIN probs USING (upload_id) LEFT JOIN bad USING (upload_id)
"""

"""Reference SQL for the cell-table jobs, over the landed tables as views."""

DISTINCT_CELLS = "(SELECT DISTINCT * EXCLUDE (loaded_at) FROM sheet_cells)"

DATE_TIME_TEST = r"""coalesce(
  regexp_full_match(value, '([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})[\s\x{1c}-\x{1f}\x{85}\p{Z}]+([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})')
  AND TRY_CAST(regexp_extract(value, '^([0-9]{4})', 1) AS INT) >= 1
  AND TRY_CAST(regexp_extract(value, '^[0-9]{4}-([0-9]{1,2})', 1) AS INT) BETWEEN 1 AND 12
  AND TRY_CAST(regexp_extract(value, '^[0-9]{4}-[0-9]{1,2}-([0-9]{1,2})', 1) AS INT) BETWEEN 1 AND
      CASE WHEN TRY_CAST(regexp_extract(value, '^[0-9]{4}-([0-9]{1,2})', 1) AS INT) = 2 THEN
        CASE WHEN (TRY_CAST(regexp_extract(value, '^([0-9]{4})', 1) AS INT) % 4 = 0
                   AND TRY_CAST(regexp_extract(value, '^([0-9]{4})', 1) AS INT) % 100 <> 0)
                  OR TRY_CAST(regexp_extract(value, '^([0-9]{4})', 1) AS INT) % 400 = 0 THEN 29 ELSE 28 END
      WHEN TRY_CAST(regexp_extract(value, '^[0-9]{4}-([0-9]{1,2})', 1) AS INT) IN (4, 6, 9, 11) THEN 30 ELSE 31 END
  AND TRY_CAST(regexp_extract(value, '([0-9]{1,2}):[0-9]{1,2}:[0-9]{1,2}$', 1) AS INT) < 24
  AND TRY_CAST(regexp_extract(value, ':([0-9]{1,2}):[0-9]{1,2}$', 1) AS INT) < 60
  AND TRY_CAST(regexp_extract(value, ':([0-9]{1,2})$', 1) AS INT) < 60, FALSE)"""

CELL_TYPE = (
    "CASE WHEN error IS NOT NULL THEN 'unknown' WHEN " + DATE_TIME_TEST
    + r" THEN 'Date' WHEN regexp_full_match(value, '\p{N}+') THEN 'Number' ELSE 'Text' END"
)

VALUE_NUMBER = r"""CASE
  WHEN native_type = 'bool' AND value = 'True' THEN 1.0
  WHEN native_type = 'bool' AND value = 'False' THEN 0.0
  WHEN regexp_full_match(value, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(value AS DOUBLE)
END"""

CLASSIFY_CELLS_SQL = f"SELECT upload_id, sheet_name, row_id, column_id, value, {CELL_TYPE} FROM {DISTINCT_CELLS}"

COERCE_NUMBERS_SQL = f"SELECT upload_id, sheet_name, row_id, column_id, value, {VALUE_NUMBER} FROM {DISTINCT_CELLS}"

FLAG_DATE_FORMATS_SQL = r"""
SELECT upload_id, sheet_name, row_id, column_id, number_format,
       regexp_matches(lower(number_format), '[dmy]'),
       regexp_matches(lower(regexp_replace(number_format, '"[^"]*"|\[[^\]]*\]|\\.', '', 'g')), '[dmy]')
FROM (SELECT DISTINCT upload_id, sheet_name, row_id, column_id, number_format FROM sheet_cells)
WHERE number_format IS NOT NULL
"""

DROP_BLANK_CELLS_SQL = """
SELECT DISTINCT upload_id, sheet_name, row_id, column_id, value, native_type FROM sheet_cells WHERE value IS NOT NULL
"""

DATA_CELLS_SQL = """
SELECT DISTINCT upload_id, sheet_name, row_id, column_id, value FROM sheet_cells
WHERE sheet_name NOT IN ('DataSet', 'DataMap', 'Rules', 'Palette', 'PickList', 'MetaData', 'TemplateValidationMap')
"""

SELECT_CELLS_SQL = """
SELECT DISTINCT upload_id, column_id, value FROM sheet_cells WHERE sheet_name = 'Staff' AND row_id = 4
"""

PREVIEW_CELLS_SQL = """
SELECT DISTINCT upload_id, sheet_name, row_id, column_id, value FROM sheet_cells
ORDER BY upload_id, sheet_name, row_id, column_id LIMIT 5
"""

STAMP_RUN_SQL = """
SELECT DISTINCT upload_id, sheet_name, row_id, column_id, 'R20260301123456789012' FROM sheet_cells
"""

SHEET_DIMENSIONS_SQL = """
SELECT upload_id, sheet_name, max(row_id), max(column_id), count(*), count(value), bool_or(error IS NOT NULL)
FROM (SELECT DISTINCT upload_id, sheet_name, row_id, column_id, value, error FROM sheet_cells) GROUP BY ALL
"""

ERROR_CELL_SUMMARY_SQL = """
SELECT upload_id,
       count(*) FILTER (WHERE native_type = 'error'),
       count(*) FILTER (WHERE value IN ('N/A', '#N/A', 'NA', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>')),
       count(*) FILTER (WHERE cell_formula IS NOT NULL)
FROM (SELECT DISTINCT upload_id, sheet_name, row_id, column_id, value, native_type, cell_formula FROM sheet_cells)
GROUP BY ALL
"""

LATE_LANDED_SHEETS_SQL = """
WITH s AS (SELECT upload_id, sheet_name, min(loaded_at) AS sl FROM sheet_cells GROUP BY ALL),
     u AS (SELECT upload_id, min(sl) AS fl FROM s GROUP BY ALL)
SELECT s.upload_id, sheet_name, fl, sl, (epoch_us(sl) - epoch_us(fl)) / 3600000000.0
FROM s JOIN u USING (upload_id) WHERE (epoch_us(sl) - epoch_us(fl)) / 3600000000.0 > 24
"""

MARK_FAILED_SHEETS_SQL = """
SELECT DISTINCT upload_id, sheet_name, row_id, column_id, 'unknown', error FROM sheet_cells WHERE error IS NOT NULL
"""

DEDUPE_LANDED_CELLS_SQL = "SELECT DISTINCT * FROM sheet_cells"

TABLE_TO_CELLS_SQL = """
WITH t AS (
  SELECT row_number() OVER (ORDER BY submitter_id) + 1 AS row_id,
         [CAST(submitter_id AS VARCHAR), org_name, sector, region_code, contact_email,
          strftime(registered_at AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S')] AS vals
  FROM submitters
)
SELECT row_id, CAST(i AS INT), vals[i] FROM t, range(1, 7) r(i)
"""


NORMALIZE_DATES_SQL = r"""
WITH c AS (
  SELECT DISTINCT upload_id, sheet_name, row_id, column_id, value, native_type, number_format
  FROM sheet_cells WHERE value IS NOT NULL
), j AS (
  SELECT c.*, coalesce(u.date1904, FALSE) AS d1904,
         coalesce(regexp_matches(lower(regexp_replace(number_format, '"[^"]*"|\[[^\]]*\]|\\.', '', 'g')), '[dmy]'), FALSE) AS strict,
         CASE WHEN regexp_full_match(value, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(value AS DOUBLE) END AS x
  FROM c LEFT JOIN uploads u USING (upload_id)
), k AS (
  SELECT *, CASE WHEN native_type IN ('int', 'float') AND strict AND x >= 0 AND x < 3000000 THEN
              CASE WHEN x < 1 THEN TIMESTAMP '1899-12-30' WHEN d1904 THEN TIMESTAMP '1904-01-01' WHEN x < 60 THEN TIMESTAMP '1899-12-31'
                   ELSE TIMESTAMP '1899-12-30' END + to_seconds(CAST(round(x * 86400) AS BIGINT)) END AS ts
  FROM j
), m AS (
  SELECT *, ts IS NOT NULL AND ts < TIMESTAMP '9999-12-31 23:59:59' + INTERVAL 1 SECOND AS conv FROM k
)
SELECT upload_id, sheet_name, row_id, column_id,
       CASE WHEN native_type = 'datetime' THEN regexp_replace(value, '^(\S+)\s+', '\1T')
            WHEN conv THEN strftime(ts, '%Y-%m-%dT%H:%M:%S') ELSE value END,
       CASE WHEN native_type <> 'datetime' AND conv THEN 'datetime' ELSE native_type END
FROM m
"""

FORMAT_SCIENTIFIC_SQL = r"""
SELECT upload_id, sheet_name, row_id, column_id,
       CASE WHEN x <> 0 AND (abs(x) < 1e-4 OR abs(x) >= 1e16) THEN printf('%.8e', x) ELSE value END
FROM (
  SELECT DISTINCT upload_id, sheet_name, row_id, column_id, value, native_type,
         CASE WHEN regexp_full_match(value, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(value AS DOUBLE) END AS x
  FROM sheet_cells
) WHERE native_type = 'float' AND x IS NOT NULL
"""

CELLS_TO_TABLE_SQL = """
WITH s AS (SELECT DISTINCT upload_id, row_id, column_id, value FROM sheet_cells WHERE sheet_name = 'DataSet'),
h AS (SELECT upload_id, column_id, value AS header FROM s WHERE row_id = 1 AND value IS NOT NULL),
bad AS (SELECT DISTINCT upload_id FROM h GROUP BY upload_id, lower(header) HAVING count(*) > 1),
b AS (
  SELECT s.upload_id, s.row_id, h.header, s.value FROM s JOIN h USING (upload_id, column_id)
  WHERE s.row_id > 1 AND s.upload_id NOT IN (SELECT upload_id FROM bad)
)
SELECT upload_id, row_id,
       max(value) FILTER (WHERE header = 'DataSetID'), max(value) FILTER (WHERE header = 'SheetName'),
       max(value) FILTER (WHERE header = 'FieldID'), max(value) FILTER (WHERE header = 'ReferenceTextStart'),
       max(value) FILTER (WHERE header = 'ReferenceTextEnd'), max(value) FILTER (WHERE header = 'RowFromReferenceText'),
       max(value) FILTER (WHERE header = 'ColumnFromReferenceText'), max(value) FILTER (WHERE header = 'FieldPosition')
FROM b GROUP BY ALL HAVING count(value) > 0
"""

BUILD_PICKLISTS_SQL = """
WITH pl AS (SELECT DISTINCT upload_id, row_id, column_id, value FROM sheet_cells WHERE sheet_name = 'PickList'),
names AS (SELECT upload_id, column_id, value AS keyword FROM pl WHERE row_id = 1 AND value IS NOT NULL)
SELECT n.upload_id, n.column_id, n.keyword,
       coalesce(list(p.value ORDER BY p.row_id) FILTER (WHERE p.value IS NOT NULL), [])
FROM names n LEFT JOIN pl p ON p.upload_id = n.upload_id AND p.column_id = n.column_id AND p.row_id > 1
GROUP BY ALL
"""

FILL_MERGED_CELLS_SQL = """
WITH c AS (SELECT DISTINCT upload_id, sheet_name, row_id, column_id, value, native_type, number_format FROM sheet_cells),
r AS (SELECT DISTINCT * FROM merged_ranges),
pos AS (
  SELECT r.upload_id, r.sheet_name, r.min_row, r.min_col, t.rr AS row_id, CAST(u.cc AS INT) AS column_id
  FROM r, range(r.min_row, r.max_row + 1) t(rr), range(r.min_col, r.max_col + 1) u(cc)
),
own AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY upload_id, sheet_name, row_id, column_id
                                             ORDER BY min_row, min_col) AS rn FROM pos) WHERE rn = 1
),
filled AS (
  SELECT o.upload_id, o.sheet_name, o.row_id, o.column_id, t.value, t.native_type, t.number_format
  FROM own o LEFT JOIN c t
    ON t.upload_id = o.upload_id AND t.sheet_name = o.sheet_name AND t.row_id = o.min_row AND t.column_id = o.min_col
)
SELECT c.upload_id, c.sheet_name, c.row_id, c.column_id,
       CASE WHEN f.row_id IS NOT NULL THEN f.value ELSE c.value END,
       CASE WHEN f.row_id IS NOT NULL THEN f.native_type ELSE c.native_type END,
       CASE WHEN f.row_id IS NOT NULL THEN f.number_format ELSE c.number_format END
FROM c LEFT JOIN filled f
  ON f.upload_id = c.upload_id AND f.sheet_name = c.sheet_name AND f.row_id = c.row_id AND f.column_id = c.column_id
UNION ALL
SELECT f.* FROM filled f
WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.upload_id = f.upload_id AND c.sheet_name = f.sheet_name
                                    AND c.row_id = f.row_id AND c.column_id = f.column_id)
"""

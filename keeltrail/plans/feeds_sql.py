"""Independent SQL for the file-feed jobs, over tables named as inputs.

Workbook rows come decoded, so their jobs state fully in SQL. Delimited
headers are read as the first line after the skipped lines, split on the
delimiter (the feeds' header lines hold no quoted fields).
"""

from __future__ import annotations

_LISTED = """
listed AS (
  SELECT d.dataset_id, d.source_type, coalesce(d.skip_rows, 0) AS skip, coalesce(d.delimiter, '|') AS delim,
         d.archive_file, d.archive_file_path, d.delete_file, d.primary_key,
         f.file_id, f.file_name, f.body,
         row_number() OVER (PARTITION BY d.dataset_id ORDER BY f.file_name) AS seq
  FROM job_datasets d JOIN feed_files f ON f.folder = d.path
  WHERE (d.source_type = 'csv' AND regexp_extract(f.file_name, '\\.([^.]*)$', 1) IN ('txt', 'csv'))
     OR (d.source_type = 'excel' AND regexp_extract(f.file_name, '\\.([^.]*)$', 1) IN ('xls', 'xlsx', 'xlsm', 'xlsb', 'ods'))
)"""

_HEADERS = """
headers AS (
  SELECT l.dataset_id, l.file_id, b.cells AS header
  FROM listed l JOIN book_rows b ON b.file_id = l.file_id AND b.sheet_pos = 0
   AND b.row_no = CASE WHEN l.skip > 0 THEN l.skip ELSE 0 END
  WHERE l.source_type = 'excel'
  UNION ALL
  SELECT dataset_id, file_id,
         string_split(regexp_replace(string_split(regexp_replace(body, '^' || chr(65279), ''), chr(10))[greatest(skip, 0) + 1], '\\r$', ''), delim)
  FROM listed WHERE source_type = 'csv'
),
names AS (
  SELECT h.dataset_id, h.file_id, CAST(p - 1 AS INTEGER) AS position, h.header[p] AS raw_name,
    CASE WHEN h.header[p] IS NULL OR h.header[p] = '' THEN 'Unnamed: ' || (p - 1)
         WHEN len(list_filter(h.header[1:p - 1], lambda x: x = h.header[p])) > 0
           THEN h.header[p] || '.' || len(list_filter(h.header[1:p - 1], lambda x: x = h.header[p]))
         ELSE h.header[p] END AS column_name
  FROM headers h, generate_series(1, len(h.header)) AS t(p)
),
name_lists AS (
  SELECT dataset_id, file_id, list(column_name ORDER BY position) AS names FROM names GROUP BY dataset_id, file_id
)"""

_BOOK_CELLS = """
data_rows AS (
  SELECT * FROM (
    SELECT l.dataset_id, l.file_id, l.skip, b.row_no, b.cells,
           row_number() OVER (PARTITION BY b.file_id ORDER BY b.row_no DESC) AS from_end
    FROM listed l JOIN book_rows b ON b.file_id = l.file_id AND b.sheet_pos = 0
    WHERE l.source_type = 'excel' AND b.row_no > CASE WHEN l.skip > 0 THEN l.skip ELSE 0 END)
  WHERE from_end > CASE WHEN skip < 0 THEN -skip ELSE 0 END
),
book_cells AS (
  SELECT d.dataset_id, d.file_id, d.row_no, n.column_name, d.cells[n.position + 1] AS raw
  FROM data_rows d JOIN names n ON n.file_id = d.file_id
),
valued AS (
  SELECT *, CASE WHEN raw IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
                              '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE raw END AS value
  FROM book_cells
)"""


def _parse_dt(col: str) -> str:
    return (
        f"CASE WHEN regexp_matches(trim({col}), '^\\d{{4}}-\\d{{2}}-\\d{{2}}( \\d{{2}}:\\d{{2}}:\\d{{2}})?$') THEN "
        f"CASE WHEN length(trim({col})) = 10 THEN try_strptime(trim({col}), '%Y-%m-%d') "
        f"ELSE try_strptime(trim({col}), '%Y-%m-%d %H:%M:%S') END END"
    )


SCAN_WORKBOOK = f"""
WITH {_LISTED}, {_HEADERS}, {_BOOK_CELLS}
SELECT dataset_id, file_id, row_no, column_name, value FROM valued
"""

SKIP_LEADING_ROWS = f"""
WITH {_LISTED}
SELECT l.file_id,
       (SELECT b.cells FROM book_rows b WHERE b.file_id = l.file_id AND b.sheet_pos = 0 AND b.row_no = 2) AS header,
       (SELECT count(*) FROM book_rows b WHERE b.file_id = l.file_id AND b.sheet_pos = 0 AND b.row_no > 2) AS data_rows
FROM listed l WHERE l.dataset_id = 7
"""

SKIP_TRAILING_ROWS = f"""
WITH {_LISTED}, r AS (
  SELECT l.file_id, count(b.row_no) AS n, max(b.row_no) AS top
  FROM listed l LEFT JOIN book_rows b ON b.file_id = l.file_id AND b.sheet_pos = 0 AND b.row_no > 0
  WHERE l.dataset_id = 8 GROUP BY l.file_id
)
SELECT r.file_id, greatest(r.n - 1, 0) AS data_rows,
       (SELECT max(b.row_no) FROM book_rows b WHERE b.file_id = r.file_id AND b.sheet_pos = 0 AND b.row_no > 0 AND b.row_no < r.top) AS last_row_no
FROM r
"""

NORMALIZE_HEADER_NAMES = f"""
WITH {_LISTED}, {_HEADERS}
SELECT file_id, position, raw_name, column_name FROM names
"""

FEED_HEADER_VARIANTS = f"""
WITH {_LISTED}, {_HEADERS}
SELECT n.dataset_id, n.names AS header, count(*) AS files, min(l.file_name) AS first_file, max(l.file_name) AS last_file
FROM name_lists n JOIN listed l ON l.file_id = n.file_id
GROUP BY n.dataset_id, n.names
"""

_CONFORM = """
conform AS (
  SELECT n.dataset_id, n.file_id,
         list_sort(list_filter(t.names, lambda x: NOT list_contains(n.names, x))) AS missing_columns,
         list_sort(list_filter(n.names, lambda x: NOT list_contains(t.names, x))) AS extra_columns
  FROM name_lists n
  JOIN (SELECT n2.dataset_id, n2.names FROM name_lists n2 JOIN listed l2 ON l2.file_id = n2.file_id WHERE l2.seq = 1) t
    ON t.dataset_id = n.dataset_id
)"""

FILE_SCHEMA_CONFORMANCE = f"""
WITH {_LISTED}, {_HEADERS}, {_CONFORM}
SELECT dataset_id, file_id, len(missing_columns) = 0 AND len(extra_columns) = 0 AS conforms,
       list_sort(list_distinct(missing_columns)) AS missing_columns, list_sort(list_distinct(extra_columns)) AS extra_columns
FROM conform
"""

FILE_RETIREMENT = f"""
WITH {_LISTED}, {_HEADERS}, {_CONFORM}
SELECT l.dataset_id, l.file_id, l.file_name,
  CASE WHEN NOT (len(c.missing_columns) = 0 AND len(c.extra_columns) = 0) THEN 'kept'
       WHEN coalesce(l.archive_file, FALSE) THEN 'archived'
       WHEN coalesce(l.delete_file, FALSE) THEN 'deleted' ELSE 'kept' END AS action,
  CASE WHEN (len(c.missing_columns) = 0 AND len(c.extra_columns) = 0) AND coalesce(l.archive_file, FALSE)
       THEN l.archive_file_path || '/' || l.file_name END AS target_path
FROM listed l JOIN conform c ON c.file_id = l.file_id
"""

CATALOG_FILE_COLUMNS = f"""
WITH {_LISTED}, {_HEADERS},
keys AS (SELECT dataset_id, k.column_name AS column_name, k.data_type AS data_type, k.length AS length
         FROM (SELECT dataset_id, unnest(primary_key) AS k FROM job_datasets))
SELECT file_id, 1 AS column_id, 'source_file_name' AS column_name, 'varchar' AS data_type, 0 AS length, 0 AS precision, 0 AS scale
FROM listed
UNION ALL
SELECT n.file_id, n.position + 2, n.column_name,
       CASE WHEN k.column_name IS NOT NULL THEN k.data_type ELSE 'varchar' END,
       CASE WHEN k.column_name IS NOT NULL THEN k.length ELSE 0 END, 0, 0
FROM names n LEFT JOIN keys k ON k.dataset_id = n.dataset_id AND k.column_name = n.column_name
"""

KEY_CAST_FAILURES = f"""
WITH {_LISTED}, {_HEADERS}, {_BOOK_CELLS}
SELECT dataset_id, file_id, row_no, column_name, value AS raw_value FROM valued
WHERE dataset_id = 7 AND column_name = 'EFF_DT' AND ({_parse_dt('value')}) IS NULL
"""

COERCE_DATETIMES = f"""
WITH {_LISTED}, {_HEADERS}, {_BOOK_CELLS},
wide AS (
  SELECT file_id, row_no,
         max(value) FILTER (WHERE column_name = 'MEMBER_ID') AS member_id,
         max(value) FILTER (WHERE column_name = 'EFF_DT') AS eff,
         max(value) FILTER (WHERE column_name = 'TERM_DT') AS term
  FROM valued WHERE dataset_id = 7 GROUP BY file_id, row_no
)
SELECT file_id, row_no, member_id AS MEMBER_ID, {_parse_dt('eff')} AS EFF_DT, {_parse_dt('term')} AS TERM_DT FROM wide
"""

DUPLICATE_LANDING_FILES = """
SELECT f.file_id, f.folder, f.file_name,
       (SELECT min(g.file_name) FROM feed_files g WHERE g.folder = f.folder AND g.body = f.body) AS original
FROM feed_files f
WHERE f.body IS NOT NULL
  AND EXISTS (SELECT 1 FROM feed_files g WHERE g.folder = f.folder AND g.body = f.body AND g.file_id <> f.file_id)
"""

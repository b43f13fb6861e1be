"""Independent SQL for the source-side jobs, over tables named as inputs."""

from __future__ import annotations

from keeltrail.functions.sql_text import CLAIM_COLUMNS, attach_hash, attach_uid, claim_hash, dt_text, rowversion_text

CATALOG_COLUMNS = """
SELECT schema_name, table_name, column_id, column_name, system_type_name AS data_type,
       max_length AS length, precision, scale
FROM source_catalog
"""

CATALOG_PRIMARY_KEYS = """
SELECT schema_name, table_name, column_id, column_name, system_type_name AS data_type,
       max_length AS length, precision, scale, pk_ordinal AS key_ordinal
FROM source_catalog WHERE pk_ordinal IS NOT NULL
"""

DESCRIPTOR_SPARK_SCHEMA = """
SELECT schema_name, table_name, column_id, column_name,
  CASE lower(system_type_name)
    WHEN 'datetime' THEN 'timestamp_ntz' WHEN 'datetime2' THEN 'timestamp_ntz' WHEN 'smalldatetime' THEN 'timestamp_ntz'
    WHEN 'date' THEN 'date' WHEN 'timestamp' THEN 'binary'
    WHEN 'tinyint' THEN 'smallint' WHEN 'smallint' THEN 'smallint' WHEN 'int' THEN 'int' WHEN 'bigint' THEN 'bigint'
    WHEN 'bit' THEN 'boolean'
    WHEN 'decimal' THEN 'decimal(' || precision || ',' || scale || ')'
    WHEN 'numeric' THEN 'decimal(' || precision || ',' || scale || ')'
    WHEN 'money' THEN 'decimal(19,4)' WHEN 'real' THEN 'float' WHEN 'float' THEN 'double'
    WHEN 'binary' THEN 'binary' WHEN 'varbinary' THEN 'binary'
    ELSE 'string' END AS spark_type,
  is_nullable AS nullable
FROM source_catalog
"""

_NAMES = """
named AS (
  SELECT *,
    'STG_' || upper(CASE WHEN source_type = 'mssql' THEN database_name ELSE vendor_name END) || '_' ||
              upper(CASE WHEN source_type = 'mssql' THEN table_name ELSE process_name END) AS stg_table_name,
    'PSA_' || upper(CASE WHEN source_type = 'mssql' THEN database_name ELSE vendor_name END) || '_' ||
              upper(CASE WHEN source_type = 'mssql' THEN table_name ELSE process_name END) AS psa_table_name
  FROM job_datasets
)"""

_LISTED = """
listed AS (
  SELECT d.dataset_id, f.file_id, f.file_name, f.byte_len,
         row_number() OVER (PARTITION BY d.dataset_id ORDER BY f.file_name) AS seq
  FROM job_datasets d JOIN feed_files f ON f.folder = d.path
  WHERE (d.source_type = 'csv' AND regexp_extract(f.file_name, '\\.([^.]*)$', 1) IN ('txt', 'csv'))
     OR (d.source_type = 'excel' AND regexp_extract(f.file_name, '\\.([^.]*)$', 1) IN ('xls', 'xlsx', 'xlsm', 'xlsb', 'ods'))
)"""

DATASET_TABLE_NAMES = f"""
WITH {_NAMES}
SELECT dataset_id, stg_table_name, psa_table_name FROM named
"""

JOIN_DATA_SOURCE = """
SELECT d.dataset_id,
       upper(CASE WHEN d.source_type = 'mssql' THEN d.database_name ELSE d.vendor_name END) AS lookup_name,
       (SELECT min(s.data_source_id) FROM source_systems s
        WHERE s.data_source_name = upper(CASE WHEN d.source_type = 'mssql' THEN d.database_name ELSE d.vendor_name END)) AS data_source_id
FROM job_datasets d
"""

LOAD_READINESS = f"""
WITH {_NAMES}, {_LISTED}
SELECT n.dataset_id,
  CASE WHEN n.source_type = 'mssql'
       THEN EXISTS (SELECT 1 FROM source_catalog c WHERE c.schema_name = n.schema_name AND c.table_name = n.table_name)
       ELSE EXISTS (SELECT 1 FROM listed l WHERE l.dataset_id = n.dataset_id) END AS source_exists,
  CASE WHEN n.source_type = 'mssql'
       THEN (SELECT bool_or(c.is_tracked) FROM source_catalog c WHERE c.schema_name = n.schema_name AND c.table_name = n.table_name) END AS is_tracked,
  EXISTS (SELECT 1 FROM table_registry r WHERE r.stg_table_name = n.stg_table_name) AS registered,
  n.stg_table_name, n.psa_table_name
FROM named n
"""

TABLE_REGISTRY_UPSERT = f"""
WITH {_NAMES}, {_LISTED},
ready AS (
  SELECT n.* FROM named n
  WHERE CASE WHEN n.source_type = 'mssql'
             THEN EXISTS (SELECT 1 FROM source_catalog c WHERE c.schema_name = n.schema_name AND c.table_name = n.table_name)
             ELSE EXISTS (SELECT 1 FROM listed l WHERE l.dataset_id = n.dataset_id) END
),
fresh AS (
  SELECT r.*, row_number() OVER (ORDER BY r.dataset_id) AS k FROM ready r
  WHERE NOT EXISTS (SELECT 1 FROM table_registry t WHERE t.stg_table_name = r.stg_table_name)
)
SELECT t.logical_id, t.stg_table_name, t.psa_table_name,
       coalesce((SELECT max(r.psa_batch_size) FROM ready r WHERE r.stg_table_name = t.stg_table_name), t.batch_size) AS batch_size
FROM table_registry t
UNION ALL
SELECT CAST((SELECT coalesce(max(logical_id), 0) FROM table_registry) + k AS INTEGER), stg_table_name, psa_table_name, psa_batch_size
FROM fresh
"""

_NET = """
SELECT claim_id,
  CASE WHEN bool_or(change_op = 'D') FILTER (WHERE change_version = lastv) THEN 'D'
       WHEN bool_or(change_op = 'I') FILTER (WHERE change_version = firstv) THEN 'I'
       ELSE 'U' END AS change_op,
  min(change_version) AS first_version, max(change_version) AS last_version
FROM (SELECT *, max(change_version) OVER (PARTITION BY claim_id) AS lastv,
                min(change_version) OVER (PARTITION BY claim_id) AS firstv
      FROM claim_changes WHERE {where})
GROUP BY claim_id
"""

SCAN_CHANGE_FEED = _NET.format(where="change_version > 2000000000000")
NET_CHANGE_ALL = _NET.format(where="TRUE")
CHANGE_WINDOW_BOUNDED = _NET.format(where="change_version > 1000000000000 AND change_version <= 2000000000000")

CHANGE_FEED_DEDUP = """
SELECT claim_id, change_version,
       arg_min(change_op, captured_at) AS change_op, arg_min(commit_ts, captured_at) AS commit_ts,
       min(captured_at) AS first_captured_at, max(captured_at) AS last_captured_at, count(*) AS deliveries
FROM claim_changes GROUP BY claim_id, change_version
"""

INITIAL_CHANGE_SET = "SELECT claim_id, 'I' AS change_op FROM claim_src"

CHANGE_VERSION_CURRENT = "SELECT 'CLMSYS' AS database_name, max(change_version) AS current_version FROM claim_changes"

CHANGE_VERSION_PREVIOUS = """
SELECT database_name, table_name, max(change_version) FILTER (WHERE completed_at IS NOT NULL) AS previous_version
FROM load_log GROUP BY database_name, table_name
"""

LOAD_RUN_STATUS = """
SELECT database_name, table_name, count(*) AS runs, count(completed_at) AS completed_runs,
       count(*) - count(completed_at) AS open_runs,
       max(change_version) FILTER (WHERE completed_at IS NOT NULL) AS last_completed_version,
       max(completed_at) AS last_completed_at,
       bool_or(completed_at IS NULL) FILTER (WHERE opened_at = maxo) AS latest_open
FROM (SELECT *, max(opened_at) OVER (PARTITION BY database_name, table_name) AS maxo FROM load_log)
GROUP BY database_name, table_name
"""

CHANGE_RETENTION_CHECK = """
WITH t AS (SELECT DISTINCT schema_name, table_name FROM source_catalog WHERE is_tracked),
p AS (SELECT table_name, max(change_version) FILTER (WHERE completed_at IS NOT NULL) AS previous_version
      FROM load_log WHERE database_name = 'CLMSYS' GROUP BY table_name),
m AS (SELECT min(change_version) AS min_valid_version FROM claim_changes)
SELECT t.schema_name, t.table_name, p.previous_version, m.min_valid_version,
       CASE WHEN p.previous_version IS NULL OR p.previous_version < m.min_valid_version THEN 'full' ELSE 'incremental' END AS load_kind
FROM t LEFT JOIN p ON p.table_name = t.table_name, m
"""

JOIN_CHANGED_ROWS = """
SELECT * FROM claim_src s
WHERE EXISTS (SELECT 1 FROM claim_changes c WHERE c.claim_id = s.claim_id AND c.change_version > 2000000000000)
"""

FILTER_BY_KEY = f"""
WITH n AS ({SCAN_CHANGE_FEED})
SELECT n.change_op, n.claim_id, s.member_id, s.provider_id, s.claim_type, s.claim_status, s.received_dt, s.service_from,
       s.service_to, s.billed_amt, s.paid_amt, s.units, s.is_adjusted, s.diag_codes, s.remarks
FROM n LEFT JOIN claim_src s ON s.claim_id = n.claim_id
WHERE n.change_op IN ('I', 'U')
"""

BATCH_KEY_CONFLICTS = f"""
SELECT load_id, claim_id, count(DISTINCT {claim_hash()}) AS images,
       min(extracted_at) AS first_extracted_at, max(extracted_at) AS last_extracted_at
FROM claim_extracts GROUP BY load_id, claim_id HAVING count(DISTINCT {claim_hash()}) >= 2
"""

DATETIME_TEXT = f"SELECT claim_id, {dt_text('received_dt')} AS received_text FROM claim_src"

ROWVERSION_HEX = f"SELECT claim_id, attach_no, attach_dt, {rowversion_text('row_ver')} AS row_ver_text FROM attach_src"

RECORD_UID = "SELECT claim_id, sha1(claim_id) AS record_uid FROM claim_src"

RECORD_UID_COMPOSITE = f"SELECT claim_id, attach_no, attach_dt, {attach_uid()} AS record_uid FROM attach_src"

RECORD_HASH = f"SELECT claim_id, {claim_hash()} AS record_hash FROM claim_src"

RECORD_HASH_COMPOSITE = f"SELECT claim_id, attach_no, attach_dt, {attach_hash()} AS record_hash FROM attach_src"

PROJECT_EXTRACT_COLUMNS = f"""
SELECT claim_id, attach_no, {dt_text('attach_dt')} AS attach_dt, doc_kind, source_ref, page_count, received_by, note,
       {rowversion_text('row_ver')} AS row_ver
FROM attach_src
"""

SCAN_TABLE_SNAPSHOT = f"SELECT {CLAIM_COLUMNS} FROM claim_src"

SCAN_FILE_LISTING = f"""
WITH {_LISTED}
SELECT dataset_id, file_id, file_name, byte_len, CAST(seq AS INTEGER) AS seq FROM listed
"""

CHANGE_FEED_LAG = """
SELECT CAST(commit_ts AS DATE) AS commit_day, count(*) AS change_rows,
       round(avg(epoch(date_trunc('second', captured_at)) - epoch(date_trunc('second', commit_ts))), 3) AS avg_delay_s,
       CAST(max(epoch(date_trunc('second', captured_at)) - epoch(date_trunc('second', commit_ts))) AS BIGINT) AS max_delay_s,
       count(*) FILTER (WHERE epoch(date_trunc('second', captured_at)) - epoch(date_trunc('second', commit_ts)) > 86400) AS late_rows
FROM claim_changes GROUP BY 1
"""

MISSED_CHANGES = """
WITH one AS (
  SELECT claim_id, change_version, arg_min(change_op, (captured_at, change_op)) AS change_op,
         arg_min(commit_ts, (captured_at, change_op)) AS commit_ts, min(captured_at) AS first_captured_at
  FROM claim_changes GROUP BY claim_id, change_version
), runs AS (
  SELECT * FROM load_log WHERE database_name = 'CLMSYS' AND table_name = 'claim_src' AND completed_at IS NOT NULL
), bounded AS (
  SELECT r.opened_at, (SELECT max(b.change_version) FROM runs b WHERE b.completed_at <= r.opened_at) AS bound FROM runs r
), picked AS (
  SELECT DISTINCT o.claim_id, b.opened_at FROM one o JOIN bounded b
  ON b.bound IS NULL OR (o.change_version > b.bound AND o.first_captured_at <= b.opened_at)
)
SELECT o.* FROM one o WHERE o.change_version <= (SELECT max(change_version) FROM runs)
AND NOT EXISTS (SELECT 1 FROM picked p WHERE p.claim_id = o.claim_id AND p.opened_at >= o.commit_ts)
"""

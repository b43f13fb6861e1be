"""Independent SQL for the table loads, over tables named as inputs."""

from __future__ import annotations

from keeltrail.functions.sql_text import CLAIM_COLUMNS, attach_hash, attach_uid, claim_hash, dt_micro_text

_CLMSYS_ID = "(SELECT min(data_source_id) FROM source_systems WHERE data_source_name = 'CLMSYS')"

CLAIMS_FULL_HISTORY_LOAD = f"""
WITH f AS (SELECT s.*, sha1(s.claim_id) AS record_uid, {claim_hash('s.')} AS record_hash FROM claim_src s)
SELECT sha1(concat_ws(':', record_uid, record_hash, '1')) AS version_uid, record_uid, record_hash,
       {_CLMSYS_ID} AS data_source_id, TRUE AS is_current, CAST(1 AS BIGINT) AS load_id, {CLAIM_COLUMNS}
FROM f
"""

RESUME_INTERRUPTED_LOAD = CLAIMS_FULL_HISTORY_LOAD

ATTACHMENTS_STAGED_LOAD = f"""
WITH f AS (SELECT a.*, {attach_uid('a.')} AS record_uid, {attach_hash('a.')} AS record_hash FROM attach_src a)
SELECT sha1(concat_ws(':', record_uid, record_hash, '1')) AS version_uid, record_uid, record_hash,
       {_CLMSYS_ID} AS data_source_id, TRUE AS is_current, CAST(1 AS BIGINT) AS load_id,
       claim_id, attach_no, attach_dt, doc_kind, source_ref, page_count, received_by, note, row_ver
FROM f
"""

CLAIMS_INCREMENTAL_HISTORY_LOAD = f"""
WITH fp AS (
  SELECT DISTINCT x.*, sha1(x.claim_id) AS record_uid, {claim_hash('x.')} AS record_hash FROM claim_extracts x WHERE load_id = 1
),
seq AS (SELECT fp.*, lag(record_hash) OVER (PARTITION BY record_uid ORDER BY extracted_at, record_hash) AS prev FROM fp),
base AS (
  SELECT sha1(concat_ws(':', record_uid, record_hash, '1', {dt_micro_text('extracted_at')})) AS version_uid, *,
         row_number() OVER (PARTITION BY record_uid ORDER BY extracted_at DESC, record_hash DESC) = 1 AS was_current
  FROM seq WHERE prev IS NULL OR prev <> record_hash
),
v AS (SELECT max(change_version) AS v FROM load_log
      WHERE database_name = 'CLMSYS' AND table_name = 'claim_src' AND completed_at IS NOT NULL),
img AS (
  SELECT s.*, sha1(s.claim_id) AS record_uid, {claim_hash('s.')} AS record_hash FROM claim_src s
  WHERE EXISTS (SELECT 1 FROM claim_changes c, v WHERE c.claim_id = s.claim_id AND c.change_version > v.v)
),
new AS (
  SELECT * FROM img i
  WHERE NOT EXISTS (SELECT 1 FROM base b WHERE b.was_current AND b.record_uid = i.record_uid AND b.record_hash = i.record_hash)
)
SELECT version_uid, record_uid, record_hash, {_CLMSYS_ID} AS data_source_id,
       was_current AND NOT EXISTS (SELECT 1 FROM new n WHERE n.record_uid = base.record_uid) AS is_current,
       CAST(1 AS BIGINT) AS load_id, {CLAIM_COLUMNS}
FROM base
UNION ALL
SELECT sha1(concat_ws(':', record_uid, record_hash, '2', '2027-01-01 02:00:00.000000')), record_uid, record_hash, {_CLMSYS_ID}, TRUE,
       CAST(2 AS BIGINT), {CLAIM_COLUMNS}
FROM new
"""



def _table_into_history(runs: str, load_id: int) -> str:
    """The claims table applied whole, as one load, to the history of the given extract runs."""
    return f"""
WITH fp AS (
  SELECT DISTINCT x.*, sha1(x.claim_id) AS record_uid, {claim_hash('x.')} AS record_hash FROM claim_extracts x WHERE {runs}
),
seq AS (SELECT fp.*, lag(record_hash) OVER (PARTITION BY record_uid ORDER BY load_id, extracted_at, record_hash) AS prev FROM fp),
base AS (
  SELECT sha1(concat_ws(':', record_uid, record_hash, CAST(load_id AS VARCHAR), {dt_micro_text('extracted_at')})) AS version_uid, *,
         row_number() OVER (PARTITION BY record_uid ORDER BY load_id DESC, extracted_at DESC, record_hash DESC) = 1 AS was_current
  FROM seq WHERE prev IS NULL OR prev <> record_hash
),
img AS (SELECT s.*, sha1(s.claim_id) AS record_uid, {claim_hash('s.')} AS record_hash FROM claim_src s),
new AS (
  SELECT * FROM img i
  WHERE NOT EXISTS (SELECT 1 FROM base b WHERE b.was_current AND b.record_uid = i.record_uid AND b.record_hash = i.record_hash)
)
SELECT version_uid, record_uid, record_hash, {_CLMSYS_ID} AS data_source_id,
       was_current AND NOT EXISTS (SELECT 1 FROM new n WHERE n.record_uid = base.record_uid) AS is_current,
       load_id, {CLAIM_COLUMNS}
FROM base
UNION ALL
SELECT sha1(concat_ws(':', record_uid, record_hash, '{load_id}', '2027-01-01 02:00:00.000000')), record_uid, record_hash, {_CLMSYS_ID}, TRUE,
       CAST({load_id} AS BIGINT), {CLAIM_COLUMNS}
FROM new
"""


STAGE_TO_HISTORY = _table_into_history("TRUE", 366)

# The stored version of mid-2026 lies below what the feed retains, so the table is read whole.
CLAIMS_LOAD_PAST_RETENTION = _table_into_history("load_id <= 180", 181)

STAGE_HISTORY_DRIFT = f"""
WITH last AS (
  SELECT claim_id, arg_max({claim_hash()}, (load_id, extracted_at, {claim_hash()})) AS history_hash FROM claim_extracts GROUP BY claim_id
)
SELECT 'before' AS point, s.claim_id, {claim_hash('s.')} AS stage_hash, l.history_hash
FROM claim_src s LEFT JOIN last l ON l.claim_id = s.claim_id WHERE l.history_hash IS DISTINCT FROM {claim_hash('s.')}
"""

CHANGE_LOG = """
SELECT change_log_id, database_name, table_name, change_version, opened_at, completed_at FROM load_log
UNION ALL
SELECT (SELECT max(change_log_id) + 1 FROM load_log), 'CLMSYS', 'claim_src', (SELECT max(change_version) FROM claim_changes),
       TIMESTAMP '2027-01-01 02:00:00', TIMESTAMP '2027-01-01 02:40:00'
"""

SINK_APPEND = f"""
SELECT {CLAIM_COLUMNS} FROM claim_extracts WHERE load_id = 1
UNION ALL
SELECT {CLAIM_COLUMNS} FROM claim_src
"""

SINK_STAGE_RELOAD = f"SELECT {CLAIM_COLUMNS} FROM claim_src"

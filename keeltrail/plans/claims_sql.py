"""Independent SQL for the claims history jobs, over tables named as inputs.

Each constant states what one job returns, written differently from the
Spark plan (a single ``lag`` over each claim instead of the two-level
sequencing), so the two can be compared row for row.
"""

from __future__ import annotations

from keeltrail.functions.sql_text import CLAIM_COLUMNS, bit_text, claim_hash, date_text, dt_micro_text, dt_text


def history_cte(where: str = "TRUE", extracts: str = "claim_extracts") -> str:
    return f"""
fp AS (
  SELECT DISTINCT x.*, sha1(x.claim_id) AS record_uid, {claim_hash('x.')} AS record_hash
  FROM {extracts} x WHERE {where}
),
seq AS (
  SELECT fp.*, lag(record_hash) OVER (PARTITION BY record_uid ORDER BY load_id, extracted_at, record_hash) AS prev_hash
  FROM fp
),
ver AS (SELECT * FROM seq WHERE prev_hash IS NULL OR prev_hash <> record_hash),
hist AS (
  SELECT
    sha1(concat_ws(':', record_uid, record_hash, CAST(load_id AS VARCHAR), {dt_micro_text('extracted_at')})) AS version_uid,
    record_uid, record_hash,
    (SELECT min(data_source_id) FROM source_systems WHERE data_source_name = 'CLMSYS') AS data_source_id,
    row_number() OVER (PARTITION BY record_uid ORDER BY load_id DESC, extracted_at DESC, record_hash DESC) = 1 AS is_current,
    load_id, extracted_at, {CLAIM_COLUMNS}
  FROM ver
)"""


HISTORY_MERGE = f"""
WITH {history_cte()}
SELECT * FROM hist
"""

FILTER_CURRENT = f"""
WITH {history_cte()}
SELECT {CLAIM_COLUMNS}, record_uid, record_hash, load_id FROM hist WHERE is_current
"""

HISTORY_AS_OF = f"""
WITH {history_cte()},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY record_uid ORDER BY load_id DESC, extracted_at DESC, record_hash DESC) AS rn
  FROM hist WHERE load_id <= 180
)
SELECT {CLAIM_COLUMNS}, record_hash, load_id FROM ranked WHERE rn = 1
"""

HISTORY_CHANGES_BETWEEN = f"""
WITH {history_cte()},
a AS (SELECT claim_id, record_hash FROM (
  SELECT *, row_number() OVER (PARTITION BY record_uid ORDER BY load_id DESC, extracted_at DESC, record_hash DESC) AS rn
  FROM hist WHERE load_id <= 180) WHERE rn = 1),
b AS (SELECT claim_id, record_hash, load_id FROM (
  SELECT *, row_number() OVER (PARTITION BY record_uid ORDER BY load_id DESC, extracted_at DESC, record_hash DESC) AS rn
  FROM hist WHERE load_id <= 270) WHERE rn = 1)
SELECT b.claim_id, a.record_hash AS hash_a, b.record_hash AS hash_b, b.load_id AS load_id_b,
       CASE WHEN a.claim_id IS NULL THEN 'new' ELSE 'changed' END AS change_kind
FROM b LEFT JOIN a ON a.claim_id = b.claim_id
WHERE a.claim_id IS NULL OR a.record_hash <> b.record_hash
"""

HISTORY_REVERSIONS = f"""
WITH {history_cte()}
SELECT h.record_uid, h.load_id, h.extracted_at,
  (SELECT max(e.load_id) FROM hist e
   WHERE e.record_uid = h.record_uid AND e.record_hash = h.record_hash
     AND (e.load_id < h.load_id OR (e.load_id = h.load_id AND e.extracted_at < h.extracted_at))) AS earlier_load_id
FROM hist h
WHERE EXISTS (SELECT 1 FROM hist e WHERE e.record_uid = h.record_uid AND e.record_hash = h.record_hash
              AND (e.load_id < h.load_id OR (e.load_id = h.load_id AND e.extracted_at < h.extracted_at)))
"""

_BATCH = f"""
b AS (SELECT DISTINCT x.claim_id, sha1(x.claim_id) AS record_uid, {claim_hash('x.')} AS record_hash, x.extracted_at
      FROM claim_extracts x WHERE load_id = 365)"""

JOIN_CURRENT_VERSIONS = f"""
WITH {history_cte('x.load_id <= 364')},{_BATCH}
SELECT version_uid, record_uid, record_hash, load_id FROM hist h
WHERE is_current AND EXISTS (SELECT 1 FROM b WHERE b.record_uid = h.record_uid)
"""

JOIN_NEW_OR_CHANGED = f"""
WITH {history_cte('x.load_id <= 364')},{_BATCH}
SELECT DISTINCT claim_id, record_uid, record_hash FROM b
WHERE NOT EXISTS (SELECT 1 FROM hist h WHERE h.is_current AND h.record_uid = b.record_uid AND h.record_hash = b.record_hash)
"""

JOIN_SUPERSEDED = f"""
WITH {history_cte('x.load_id <= 364')},{_BATCH},
n AS (SELECT DISTINCT record_uid, record_hash FROM b
      WHERE NOT EXISTS (SELECT 1 FROM hist h WHERE h.is_current AND h.record_uid = b.record_uid AND h.record_hash = b.record_hash))
SELECT record_uid, record_hash, load_id FROM hist h
WHERE is_current AND EXISTS (SELECT 1 FROM n WHERE n.record_uid = h.record_uid)
"""

JOIN_EXPIRE_VERSIONS = f"""
WITH {history_cte('x.load_id <= 364')},{_BATCH},
n AS (SELECT record_uid, record_hash, min(extracted_at) AS extracted_at FROM b
      WHERE NOT EXISTS (SELECT 1 FROM hist h WHERE h.is_current AND h.record_uid = b.record_uid AND h.record_hash = b.record_hash)
      GROUP BY record_uid, record_hash)
SELECT record_uid, load_id, extracted_at, record_hash,
       is_current AND NOT EXISTS (SELECT 1 FROM n WHERE n.record_uid = h.record_uid) AS is_current
FROM hist h
UNION ALL
SELECT record_uid, CAST(365 AS BIGINT) AS load_id, extracted_at, record_hash,
       row_number() OVER (PARTITION BY record_uid ORDER BY extracted_at DESC, record_hash DESC) = 1 AS is_current
FROM n
"""

HISTORY_LOAD_REPORT = f"""
WITH {history_cte()},
firsts AS (SELECT record_uid, min(load_id) AS l FROM hist GROUP BY record_uid),
rows_x AS (SELECT load_id, count(*) AS rows_extracted FROM fp GROUP BY load_id),
v AS (
  SELECT h.load_id,
         count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM hist e WHERE e.record_uid = h.record_uid
                                            AND (e.load_id, e.extracted_at, e.record_hash) < (h.load_id, h.extracted_at, h.record_hash))) AS new_records,
         count(*) FILTER (WHERE EXISTS (SELECT 1 FROM hist e WHERE e.record_uid = h.record_uid
                                        AND (e.load_id, e.extracted_at, e.record_hash) < (h.load_id, h.extracted_at, h.record_hash))) AS changed_records
  FROM hist h GROUP BY h.load_id
)
SELECT r.load_id, r.rows_extracted, coalesce(v.new_records, 0) AS new_records, coalesce(v.changed_records, 0) AS changed_records,
       r.rows_extracted - coalesce(v.new_records, 0) - coalesce(v.changed_records, 0) AS unchanged_rows
FROM rows_x r LEFT JOIN v ON v.load_id = r.load_id
"""

_TEXTS = {
    **{c: c for c in ("claim_id", "member_id", "provider_id", "claim_type", "claim_status", "diag_codes", "remarks")},
    **{c: f"CAST({c} AS VARCHAR)" for c in ("billed_amt", "paid_amt", "units")},
    "received_dt": dt_text("received_dt"), "service_from": date_text("service_from"), "service_to": date_text("service_to"), "is_adjusted": bit_text("is_adjusted"),
}

HISTORY_COLUMN_CHANGES = f"""
WITH {history_cte()},
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY claim_id ORDER BY load_id, extracted_at, record_hash) AS n FROM hist
),
cells AS (
  {' UNION ALL '.join(f"SELECT claim_id, n, load_id, extracted_at, '{c}' AS column_name, {text} AS v FROM numbered" for c, text in _TEXTS.items())}
)
SELECT b.claim_id, CAST(b.n AS INTEGER) AS version_no, b.load_id, b.extracted_at, b.column_name, a.v AS old_value, b.v AS new_value
FROM cells a JOIN cells b ON b.claim_id = a.claim_id AND b.n = a.n + 1 AND b.column_name = a.column_name
WHERE coalesce(a.v, '') <> coalesce(b.v, '')
"""

HISTORY_RETENTION_PURGE = f"""
WITH {history_cte()},
following AS (
  SELECT *, lead(load_id) OVER (PARTITION BY record_uid ORDER BY load_id, extracted_at, record_hash) AS next_load FROM hist
)
SELECT * EXCLUDE (next_load) FROM following WHERE next_load IS NULL OR next_load > 185
"""

_RUN_TIME = "(TIMESTAMP '2026-01-01 02:00:00' + to_days(CAST({} - 1 AS INTEGER)))"

ATTACHMENTS_CLAIM_AS_OF = f"""
WITH {history_cte()},
found AS (
  SELECT a.claim_id, a.attach_no, a.attach_dt, h.load_id, h.record_hash, h.claim_status, h.billed_amt, h.paid_amt, h.is_current,
         row_number() OVER (PARTITION BY a.claim_id, a.attach_no, a.attach_dt
                            ORDER BY h.load_id DESC NULLS LAST, h.extracted_at DESC, h.record_hash DESC) AS rn
  FROM attach_src a LEFT JOIN hist h ON h.claim_id = a.claim_id AND {_RUN_TIME.format('h.load_id')} <= a.attach_dt
)
SELECT * EXCLUDE (rn) FROM found WHERE rn = 1
"""

CLAIMS_VALIDITY_PERIODS = f"""
WITH {history_cte()},
following AS (
  SELECT *, {_RUN_TIME.format('load_id')} AS valid_from,
         lead(load_id) OVER (PARTITION BY record_uid ORDER BY load_id, extracted_at, record_hash) AS next_load FROM hist
),
ends AS (
  SELECT f.claim_id, f.load_id, f.extracted_at, f.record_hash, f.valid_from, {_RUN_TIME.format('f.next_load')} AS replaced, min(c.commit_ts) AS deleted
  FROM following f LEFT JOIN claim_changes c ON c.claim_id = f.claim_id AND c.change_op = 'D' AND c.commit_ts > f.valid_from
  GROUP BY ALL
)
SELECT claim_id, load_id, extracted_at, record_hash, valid_from, least(replaced, deleted) AS valid_to,
       CASE WHEN replaced <= deleted OR (deleted IS NULL AND replaced IS NOT NULL) THEN 'replaced' WHEN deleted IS NOT NULL THEN 'deleted' END AS end_reason
FROM ends
"""

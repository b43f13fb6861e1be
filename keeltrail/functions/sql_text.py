"""SQL fragments that state the text and fingerprint forms in plain SQL.

They let a query's result be checked against an independent SQL engine over
the same tables: the engine renders each value the same way and hashes it
with its own SHA-1.
"""

from __future__ import annotations


def dt_text(col: str) -> str:
    """A datetime as ``yyyy-MM-dd HH:mm:ss.SSS``."""
    return f"strftime({col}, '%Y-%m-%d %H:%M:%S.%g')"


def dt_micro_text(col: str) -> str:
    """A datetime as ``yyyy-MM-dd HH:mm:ss.ffffff`` (used inside version ids)."""
    return f"strftime({col}, '%Y-%m-%d %H:%M:%S.%f')"


def date_text(col: str) -> str:
    return f"strftime({col}, '%Y-%m-%d')"


def bit_text(col: str) -> str:
    return f"(CASE WHEN {col} THEN '1' WHEN NOT {col} THEN '0' END)"


def rowversion_text(col: str) -> str:
    return f"('0x' || lpad(upper(hex({col})), 16, '0'))"


def claim_hash(prefix: str = "") -> str:
    """record_hash of a claim row (14 columns in catalog order)."""
    p = prefix
    parts = [
        f"{p}claim_id", f"{p}member_id", f"{p}provider_id", f"{p}claim_type", f"{p}claim_status",
        dt_text(f"{p}received_dt"), date_text(f"{p}service_from"), date_text(f"{p}service_to"),
        f"CAST({p}billed_amt AS VARCHAR)", f"CAST({p}paid_amt AS VARCHAR)", f"CAST({p}units AS VARCHAR)",
        bit_text(f"{p}is_adjusted"), f"{p}diag_codes", f"{p}remarks",
    ]
    return "sha1(concat_ws('', " + ", ".join(parts) + "))"


def attach_uid(prefix: str = "") -> str:
    p = prefix
    return f"sha1(concat_ws('', {p}claim_id, CAST({p}attach_no AS VARCHAR), {dt_text(p + 'attach_dt')}))"


def attach_hash(prefix: str = "") -> str:
    p = prefix
    parts = [
        f"{p}claim_id", f"CAST({p}attach_no AS VARCHAR)", dt_text(f"{p}attach_dt"), f"{p}doc_kind", f"{p}source_ref",
        f"CAST({p}page_count AS VARCHAR)", f"{p}received_by", f"{p}note", rowversion_text(f"{p}row_ver"),
    ]
    return "sha1(concat_ws('', " + ", ".join(parts) + "))"


CLAIM_COLUMNS = (
    "claim_id, member_id, provider_id, claim_type, claim_status, received_dt, service_from, service_to, "
    "billed_amt, paid_amt, units, is_adjusted, diag_codes, remarks"
)

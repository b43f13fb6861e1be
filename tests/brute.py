"""Brute-force, single-machine versions of the file parsers, for tests only.

They walk each file character by character with plain Python, so they share
no code or technique with the Spark plans they check.
"""

from __future__ import annotations

NULL_TOKENS = {
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
}


def split_records(body: str, delim: str, skip: int):
    """Records (lists of fields) of one delimited body, header first."""
    if body.startswith("\ufeff"):
        body = body[1:]
    lines = [ln[:-1] if ln.endswith("\r") else ln for ln in body.split("\n")]
    lines = lines[skip:]
    text = "\n".join(lines)
    records, fields, cur = [], [], []
    i, n = 0, len(text)
    in_q = False
    at_field_start = True
    line_has_content = False
    while i < n:
        ch = text[i]
        if in_q:
            if ch == '"':
                if i + 1 < n and text[i + 1] == '"':
                    cur.append('"')
                    i += 2
                    continue
                in_q = False
                i += 1
                continue
            cur.append(ch)
            i += 1
            continue
        if ch == '"' and at_field_start:
            in_q = True
            at_field_start = False
            line_has_content = True
            i += 1
            continue
        if ch == delim:
            fields.append("".join(cur))
            cur = []
            at_field_start = True
            line_has_content = True
            i += 1
            continue
        if ch == "\n":
            if line_has_content or cur:
                fields.append("".join(cur))
                records.append(fields)
            fields, cur = [], []
            at_field_start = True
            line_has_content = False
            i += 1
            continue
        cur.append(ch)
        at_field_start = False
        line_has_content = True
        i += 1
    if line_has_content or cur:
        fields.append("".join(cur))
        records.append(fields)
    return records


def normalize(header):
    out = []
    for p, name in enumerate(header):
        if name is None or name == "":
            out.append(f"Unnamed: {p}")
            continue
        k = sum(1 for x in header[:p] if x == name)
        out.append(f"{name}.{k}" if k else name)
    return out


def delimited_cells(body: str, delim: str, skip: int):
    """(row_no, column_name, value) for one file, per the parsing rules."""
    recs = split_records(body, delim, skip)
    if not recs:
        return []
    names = normalize(recs[0])
    out = []
    for r, fields in enumerate(recs[1:], start=1):
        for j, name in enumerate(names):
            v = fields[j] if j < len(fields) else None
            if v is not None and v in NULL_TOKENS:
                v = None
            out.append((r, name, v))
    return out

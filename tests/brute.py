"""Plain-Python statements of the typing, splitting and Bronze rules, for comparison."""

from __future__ import annotations

import math
import re

NUMBER = re.compile(r"[ \t]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t]*")
INF = re.compile(r"[ \t]*([+-]?)(inf|infinity)[ \t]*", re.IGNORECASE)
RECORD = ["age", "sex", "cp", "trestbps", "chol", "fbs", "restecg", "thalach", "exang",
          "oldpeak", "slope", "ca", "thal", "target"]


def whole(text):
    if text is None or not NUMBER.fullmatch(text):
        return None
    from decimal import Decimal
    v = Decimal(text.strip(" \t"))
    if v != v.to_integral_value() or not -(2**63) <= v < 2**63:
        return None
    return int(v)


def decimal(text):
    if text is None:
        return None
    if NUMBER.fullmatch(text):
        v = float(text.strip(" \t"))
        return None if math.isnan(v) else v
    m = INF.fullmatch(text)
    if m:
        return float("-inf") if m.group(1) == "-" else float("inf")
    return None


def split_line(line: str, delimiter: str):
    """State machine: quotes toggle, a doubled quote inside quotes is one quote."""
    fields, cur, inside, i = [], [], False, 0
    while i < len(line):
        ch = line[i]
        if inside:
            if ch == '"':
                if i + 1 < len(line) and line[i + 1] == '"':
                    cur.append('"')
                    i += 1
                else:
                    inside = False
            else:
                cur.append(ch)
        elif ch == '"':
            inside = True
        elif ch == delimiter:
            fields.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
        i += 1
    fields.append("".join(cur))
    return fields


def clean(name: str) -> str:
    return name.strip().lower().replace(" ", "_")


def bronze_of(lines):
    """``lines``: iterable of (file_name, line_number, line). Returns (rows, refused)."""
    files = {}
    for f, n, line in lines:
        files.setdefault(f, []).append((n, line))
    rows, refused = [], {}
    for f, items in sorted(files.items()):
        items.sort()
        text = {n: (l[:-1] if l.endswith("\r") else l) for n, l in items}
        header = text.get(1, "")
        header = header[1:] if header.startswith("\ufeff") else header
        delim = ";" if header.count(";") > header.count(",") else ","
        names = [clean(x) for x in split_line(header, delim)]
        data = [(n, t) for n, t in sorted(text.items()) if n > 1 and t != ""]
        parsed = [(n, split_line(t, delim)) for n, t in data]
        if not data:
            refused[f] = "no_data"
        elif any(c not in names for c in RECORD):
            refused[f] = "missing_columns"
        elif any(len(p) > len(names) for _, p in parsed):
            refused[f] = "too_many_fields"
        else:
            for k, (n, fields) in enumerate(parsed, start=1):
                row = {}
                for c in RECORD + ["note", "visit_date"]:
                    pos = names.index(c) if c in names else -1
                    v = fields[pos] if 0 <= pos < len(fields) else None
                    row[c] = v if v != "" else None
                row["_source_file"] = f.rsplit("/", 1)[-1]
                row["_source_row_number"] = k
                row["file_name"], row["line_number"] = f, n
                rows.append(row)
    return rows, refused

"""Row-at-a-time models of the merge rules, used as brute-force references in tests."""

import re

VALID = re.compile(r"C[0-9]{3,}")
DIM = ["customer_id", "name", "address", "city", "segment", "credit_score", "effective_date", "is_current"]


def _key(r, order):
    out = []
    for c in order:
        v = r[c]
        out.append((0, 0) if v is None else (1, v))
    return tuple(out)


def type3(dim_rows, change_rows, order=("effective_date", "seq"), tracked="segment"):
    """Apply change rows one at a time per key (Type 3 rules); returns {key: row dict}."""
    state = {}
    for r in dim_rows:
        d = {c: r[c] for c in DIM}
        d.setdefault(f"previous_{tracked}", r.get(f"previous_{tracked}"))
        d.setdefault("change_date", r.get("change_date"))
        state[r["customer_id"]] = d
    for r in sorted(change_rows, key=lambda x: _key(x, order)):
        k = r["customer_id"]
        if k not in state:
            d = {c: r[c] for c in DIM}
            d[f"previous_{tracked}"] = None
            d["change_date"] = None
            state[k] = d
            continue
        d = state[k]
        new = r[tracked]
        if new is not None and new != d[tracked]:
            d[f"previous_{tracked}"] = d[tracked]
            d[tracked] = new
            d["change_date"] = r["effective_date"]
        for c in DIM[1:]:
            if c != tracked and r[c] is not None:
                d[c] = r[c]
    return state


def clean(change_rows):
    """Valid keys only, one row per seq."""
    seen, out = set(), []
    for r in change_rows:
        if r["customer_id"] is not None and VALID.fullmatch(r["customer_id"]) and r["seq"] not in seen:
            seen.add(r["seq"])
            out.append(r)
    return out


def type1(dim_rows, change_rows, order=("effective_date", "seq")):
    state = {r["customer_id"]: {c: r[c] for c in DIM} for r in dim_rows}
    for r in sorted(change_rows, key=lambda x: _key(x, order)):
        d = state.setdefault(r["customer_id"], {c: None for c in DIM} | {"customer_id": r["customer_id"]})
        for c in DIM[1:]:
            if r[c] is not None:
                d[c] = r[c]
    return state


def type2(history_rows, change_rows, run_date_of):
    """Load every batch in order, closing versions on its run date; ``change_rows`` must be clean."""
    versions = [dict(r) for r in history_rows]
    for batch in sorted({r["batch_id"] for r in change_rows}):
        run_date = run_date_of(batch)
        rows = sorted((r for r in change_rows if r["batch_id"] == batch),
                      key=lambda x: _key(x, ("effective_date", "seq")))
        last = {r["customer_id"]: r["seq"] for r in rows}
        for v in versions:
            if v["customer_id"] in last and v["is_current"]:
                v.update(is_current=False, end_date=run_date)
        for r in rows:
            is_last = last[r["customer_id"]] == r["seq"]
            versions.append({c: r[c] for c in DIM} | {"is_current": is_last, "end_date": None if is_last else run_date})
        for v in versions:
            if v["is_current"] is False and v["end_date"] is None:
                v["end_date"] = run_date
    return versions

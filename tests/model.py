"""A plain-Python model of the ordered upserts and the type-2 history.

It applies load batches one at a time, exactly as the warehouse rules read,
so tests can check the set-based Spark jobs against it on small inputs.
Rows are dicts of already typed values.
"""

from __future__ import annotations

from collections import defaultdict


def _rank(row, spec):
    def k(v):
        return (v is not None, v if v is not None else "")
    return (k(row[spec.modified]), k(row["_stg_file_load_ts"]), k(row["_stg_file_name"]),
            *[k(row[f"_raw_{f}"]) for f in spec.raw_fields])


def per_batch(rows, spec):
    """batch -> key -> the winning row of that batch."""
    out = defaultdict(dict)
    for r in rows:
        key = tuple(r[k] for k in spec.keys)
        if any(v is None for v in key):
            continue
        cur = out[r["_copy_data_ts"]].get(key)
        if cur is None or _rank(r, spec) > _rank(cur, spec):
            out[r["_copy_data_ts"]][key] = r
    return out


def apply_in_order(rows, spec):
    """Curated rows (key -> dict) and per-batch states, batch by batch."""
    table = {}
    states = []
    batches = per_batch(rows, spec)
    for ts in sorted(batches):
        for key, r in batches[ts].items():
            old = table.get(key)
            new = {c: r[c] for c in spec.curated_columns}
            new["_stg_file_name"] = r["_stg_file_name"]
            new["_copy_data_ts"] = ts
            if old is not None:
                if spec.mode == "if_changed" and all(old[c] == new[c] for c in spec.compared):
                    new = old
                for c in spec.frozen:
                    new[c] = old[c]
            table[key] = new
            states.append((key, ts, dict(new)))
    return table, states


def history_in_order(states, spec):
    """Versions (key -> list of dicts) from the states of :func:`apply_in_order`."""
    versions = defaultdict(list)
    for key, ts, row in states:
        tracked = {c: row[c] for c in spec.tracked}
        vs = versions[key]
        if vs and all(vs[-1][c] == tracked[c] for c in spec.tracked):
            continue
        if vs:
            vs[-1]["eff_end_date"] = ts
        vs.append({**tracked, "eff_start_date": ts, "eff_end_date": None})
    return versions

"""validate_all_tables against a brute-force evaluation of every declared
rule in plain Python over the collected odd tables."""

from collections import Counter

from lodgemart.plans import quality
from lodgemart.schema import ALL_TABLES, SPECS
from lodgemart.sources.tables import read_table
from tests.conftest import data_dir


def text_key(v):
    return v.rstrip(" ").lower()


def rules_broken(row, spec, dup_keys, parent_keys):
    out = set()
    for c in spec.required:
        if c != spec.key and row[c] is None:
            out.add(f"not_null:{c}")
    if spec.key and (row[spec.key] is None or row[spec.key] in dup_keys):
        out.add(f"primary_key:{spec.key}")
    for fk in spec.foreign_keys:
        v = row[fk.column]
        if v is not None and v not in parent_keys[fk.parent]:
            out.add(f"foreign_key:{fk.column}")
    for chk in spec.checks:
        vals = [row[c] for c in chk.columns]
        if any(v is None for v in vals):
            continue
        if (chk.kind == "positive" and vals[0] <= 0) or (chk.kind == "before" and vals[0] >= vals[1]):
            out.add(f"check:{chk.name}")
    for c, allowed in spec.domains.items():
        if row[c] is not None and text_key(row[c]) not in {a.lower() for a in allowed}:
            out.add(f"domain:{c}")
    for c, n in spec.lengths.items():
        if row[c] is not None and len(row[c].rstrip(" ")) > n:
            out.add(f"length:{c}")
    return sorted(out)


def test_matches_brute_force(spark):
    base = data_dir("odd")
    tables = {s.name: read_table(spark, base, s.name) for s in ALL_TABLES}
    rows = {n: {tuple(r) for r in df.collect()} for n, df in tables.items()}
    cols = {n: df.columns for n, df in tables.items()}
    keys = {}
    for s in ALL_TABLES:
        if s.key:
            i = cols[s.name].index(s.key)
            keys[s.name] = {r[i] for r in rows[s.name] if r[i] is not None}
    want = Counter()
    for s in ALL_TABLES:
        dicts = [dict(zip(cols[s.name], r)) for r in rows[s.name]]
        counts = Counter(d[s.key] for d in dicts if s.key and d[s.key] is not None)
        dups = {k for k, n in counts.items() if n > 1}
        parents = {fk.parent: keys[fk.parent] for fk in s.foreign_keys}
        for d in dicts:
            broken = rules_broken(d, SPECS[s.name], dups, parents)
            if broken:
                want[(s.name, d[s.key] if s.key else None, tuple(broken))] += 1
    got = Counter((r.table_name, r.key_value, tuple(r.violations))
                  for r in quality.validate_all_tables(tables).collect())
    assert got == want

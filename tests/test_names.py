"""Operator name variants and archive manifests against plain Python."""

from __future__ import annotations

import datetime
import hashlib
import os
from collections import Counter, defaultdict

from petrofold.functions.text import normal_name_text
from petrofold.operators.quality import operator_name_variants
from petrofold.sources.tables import read_table


def test_operator_name_variants_brute_force(spark, data_root):
    production = read_table(spark, os.path.join(data_root, "odd"), "production")
    got = {r.operator_num: r for r in operator_name_variants(production).collect()}
    rows = defaultdict(Counter)
    for r in production.select("operator_num", "name").collect():
        if r.operator_num is not None and r.name is not None:
            rows[r.operator_num][r.name] += 1
    assert set(got) == set(rows)
    for op, names in rows.items():
        normal = Counter()
        for n, c in names.items():
            normal[normal_name_text(n)] += c
        best = min(normal.items(), key=lambda kv: (-kv[1], kv[0]))[0]
        g = got[op]
        assert (g.raw_names, g.normal_names, g.canonical_name, g.rows) == (
            len(names), len(normal), best, sum(names.values())
        )
    assert any(g.raw_names > g.normal_names for g in got.values())

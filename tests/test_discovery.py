"""Searches for keys, join columns, misspelt names and breaks in series, against trying everything."""

from __future__ import annotations

import math
from collections import defaultdict
from datetime import date
from itertools import combinations

import numpy as np
import pytest
from dimforge.catalog import loads as Q
from dimforge.tables import SCHEMAS, read_table


def one_edit(a: str, b: str) -> int | None:
    """0 for equal texts, 1 for one inserted, deleted or replaced character, else None."""
    if a == b:
        return 0
    if len(a) < len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(b))
    return 1 if a[same + 1 :] in ({b[same:]} if len(a) > len(b) else {b[same + 1 :]}) else None


def pairs_by_trying_all(tables: dict) -> set[tuple]:
    kinds = {"string": "text", "int": "whole", "bigint": "whole", "double": "double", "timestamp": "time"}
    values = defaultdict(dict)
    for name, df in tables.items():
        rows = df.collect()
        for column, dtype in df.dtypes:
            cells = {r[column] for r in rows} - {None, ""}
            values[kinds[dtype]][name, column] = {v for v in cells if v == v}
    return {
        (*a, *b, len(mine), len(mine & other))
        for columns in values.values()
        for a, mine in columns.items()
        for b, other in columns.items()
        if a != b and mine & other and 2 * len(mine & other) >= len(mine)
    }


def test_join_columns_of_the_sources(spark, sf0001):
    found = [tuple(r) for r in Q.join_column_discovery(spark, sf0001).collect()]
    assert len(found) == len(set(found))
    assert set(found) == pairs_by_trying_all({name: read_table(spark, sf0001, name) for name in SCHEMAS})


def keys_by_trying_all(df) -> set[tuple[str, ...]]:
    columns, rows = sorted(df.columns), df.collect()
    plain = [{c: ("nan" if r[c] != r[c] else r[c]) for c in columns} for r in rows]
    unique = [
        s for size in range(len(columns) + 1) for s in combinations(columns, size)
        if len({tuple(r[c] for c in s) for r in plain}) == len(plain)
    ]
    return {s for s in unique if not any(set(t) < set(s) for t in unique)}


def spread(run: np.ndarray) -> float:
    return float(((run - run.mean()) ** 2).sum())

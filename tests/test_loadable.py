import unicodedata

import pytest

from vitrina.operators import loadable


def folded(value):
    """Text without case, accents and trailing spaces; other values as they are."""
    if not isinstance(value, str):
        return value
    return "".join(c for c in unicodedata.normalize("NFD", value) if not unicodedata.combining(c)).rstrip(" ").lower()


def drop_until_stable(tables, links):
    """Drop rows whose link leads nowhere, over and over."""
    tables, changed = {n: list(rows) for n, rows in tables.items()}, True
    while changed:
        changed = False
        for child, column, parent, parent_column in links:
            keys = {folded(r[parent_column]) for r in tables[parent]}
            left = [r for r in tables[child] if r[column] is None or folded(r[column]) in keys]
            changed |= len(left) < len(tables[child])
            tables[child] = left
    return tables


def test_cycles_stay_and_what_hangs_under_a_missing_parent_goes(spark):
    rows = [(1, None), (2, 1), (3, 99), (4, 3), (5, 4), (6, 7), (7, 6), (8, 7), (9, 9)]
    categories = spark.createDataFrame(rows, "id int, parent_id int")
    assert {r.id for r in loadable.under_missing_parents(categories).collect()} == {3, 4, 5}

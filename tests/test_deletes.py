"""Deletes along the links, compared with a walk over plain rows, and the layout of written files."""

import glob
from collections import Counter

import pytest

from vitrina.operators import deletes, publishing
from vitrina.sources.schemas import CASCADES, FOREIGN_KEYS
from vitrina.sources.tables import read_tables


def plain(value):
    return value.lower() if isinstance(value, str) else value


def delete_one_by_one(rows, table, key, requested):
    """Try every key in turn against the tables as they were."""
    outcome, gone = {}, {}
    for root in requested:
        doomed = {table: [r for r in rows[table] if r[key] == root]}
        walk, blocked = [table], False
        for parent in walk:
            for child, column, to, to_column, _ in FOREIGN_KEYS:
                if to != parent or child not in rows:
                    continue
                keys = {plain(r[to_column]) for r in doomed[parent]}
                hit = [r for r in rows[child] if r[column] is not None and plain(r[column]) in keys]
                if (child, column) in CASCADES:
                    doomed[child] = hit
                    walk.append(child)
                else:
                    blocked |= bool(hit)
        outcome[root] = (not blocked, {n: 0 if blocked else len(r) for n, r in doomed.items() if n != table})
        if not blocked:
            for name, hit in doomed.items():
                gone.setdefault(name, set()).update(map(str, hit))
    return outcome, gone


@pytest.mark.parametrize("which", ["sf0001", "odd_dir"])
@pytest.mark.parametrize("table,key,others,some", [
    ("products", "id", ["product_variants", "inventory", "order_items"], "id % 3 = 0"),
    ("users", "id", ["user_roles", "addresses"], "is_active = false"),
    ("roles", "id", ["user_roles"], "id > 2"),
    ("brands", "id", ["products"], "true"),
    ("categories", "id", ["categories", "products"], "true"),
])
def test_one_walk_serves_every_table(spark, request, which, table, key, others, some):
    tables = read_tables(spark, request.getfixturevalue(which), table, *others)
    requested = tables[table].where(some).select(key)
    out = deletes.delete_cascade(tables, table, requested)
    rows = {n: df.collect() for n, df in tables.items()}
    want, gone = delete_one_by_one(rows, table, key, [r[0] for r in requested.collect()])
    found = {r[key]: (r.deleted, {c: r[c] for c in out["outcome"].columns[2:]}) for r in out["outcome"].collect()}
    assert found == want
    for name in out.keys() - {"outcome"}:
        left = Counter(str(r) for r in out[name].select(*tables[name].columns).collect())
        assert left == Counter(str(r) for r in rows[name] if str(r) not in gone.get(name, ())), name


def test_a_frequent_key_spans_files_of_its_own(spark, tmp_path):
    rows = spark.range(20_000).selectExpr("id", "IF(id % 3 = 0, 500, id % 1000) AS owner")
    publishing.write_clustered(rows, f"{tmp_path}/laid", None, "owner", "id", rows_per_file=1_000)
    ranges = [spark.read.parquet(f).selectExpr("min(owner)", "max(owner)").first() for f in glob.glob(f"{tmp_path}/laid/*.parquet")]
    holding = [r for r in ranges if r[0] <= 500 <= r[1]]
    assert len(ranges) > 15 and 4 <= len(holding) < len(ranges) / 2
    assert spark.read.parquet(f"{tmp_path}/laid").exceptAll(rows).isEmpty()

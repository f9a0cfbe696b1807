"""Rule checks against plain Python scans of the same tables."""

import os
import unicodedata
from collections import Counter

import pandas as pd
import pytest

from vitrina.functions.keys import ci_ai_key
from vitrina.plans import jobs
from vitrina.sources.schemas import MAX_LENGTH, REQUIRED, STORE_TABLES, UNIQUE_KEYS


def of_store(rules):
    """The declared rules of the tables that the nightly checks read."""
    return [(table, rule) for table, rule in rules.items() if table in STORE_TABLES]


def _pdf(data_dir, name):
    return pd.read_parquet(os.path.join(data_dir, f"{name}.parquet"))


def _key(table, row, cols):
    df_cols = row.index
    return "|".join(str(row[c]) for c in cols if c in df_cols)


def _fold(s):
    return "".join(c for c in unicodedata.normalize("NFD", s) if not unicodedata.combining(c))


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_not_null_matches_scan(spark, request, which):
    data_dir = request.getfixturevalue(which)
    want = set()
    for table, cols in of_store(REQUIRED):
        df = _pdf(data_dir, table)
        for c in cols:
            for _, row in df[df[c].isna()].iterrows():
                key = f"{row['user_id']}|{row['role_id']}" if table == "user_roles" else str(row[df.columns[0]])
                want.add((table, c, key))
    got = {(r.table, r.column, r.row_key) for r in jobs.check_not_null(spark, data_dir).collect()}
    assert got == want


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_unique_keys_match_scan(spark, request, which):
    data_dir = request.getfixturevalue(which)
    want = {}
    for table, keys in of_store(UNIQUE_KEYS):
        df = _pdf(data_dir, table)
        for cols in keys:
            counts = Counter()
            for _, row in df.dropna(subset=cols).iterrows():
                parts = []
                for c in cols:
                    v = row[c]
                    if isinstance(v, str):
                        v = v.rstrip(" ")
                        v = _fold(v).lower() if table in ("categories", "brands", "products", "product_variants",
                                                          "inventory") else v.lower()
                    else:
                        v = str(int(v))
                    parts.append(v)
                counts["|".join(parts)] += 1
            for k, n in counts.items():
                if n > 1:
                    want[(table, ",".join(cols), k)] = n
    got = {(r.table, r.key_name, r.key_value): r.rows for r in jobs.check_unique_keys(spark, data_dir).collect()}
    assert got == want


def test_types_report_lengths(spark, sf001):
    got = {(r.table, r.column, r.row_key): r.detail for r in jobs.check_types(spark, sf001).collect()}
    for table, limits in of_store(MAX_LENGTH):
        df = _pdf(sf001, table)
        for c, n in limits.items():
            for _, row in df[df[c].notna() & (df[c].str.len() > n)].iterrows():
                key = str(row[df.columns[0]])
                assert got[(table, c, key)] == str(len(row[c]))


def test_report_hides_password_hashes(spark, odd_dir):
    hashes = set(_pdf(odd_dir, "users")["password_hash"].dropna())
    report = jobs.validate_all_tables(spark, odd_dir).collect()
    assert report and not any(r.row_key in hashes for r in report)


@pytest.mark.parametrize("job", [jobs.load_account_tables, jobs.load_catalog_tables])
def test_loader_counts_add_up(spark, odd_dir, job):
    for r in job(spark, odd_dir).collect():
        assert r.rows_valid + r.rows_quarantined == r.rows_read
        assert r.rows_read == len(_pdf(odd_dir, r.table))


def test_order_item_loader(spark, odd_dir):
    r = jobs.load_order_items(spark, odd_dir).first()
    items = _pdf(odd_dir, "order_items")
    assert r.rows_read == len(items)
    orders = set(_pdf(odd_dir, "shop_orders")["order_id"])
    variants = set(_pdf(odd_dir, "product_variants")["id"])
    assert r.orphan_order_lines == int((~items["order_id"].isin(orders) & items["order_id"].notna()).sum())
    assert r.orphan_variant_lines == int((~items["variant_id"].isin(variants) & items["variant_id"].notna()).sum())


def test_accents_fold_in_every_script(spark):
    words = ["Caf\u00e9 ", "cafe\u0301", "\u0386\u03bb\u03c6\u03b1", "\u0439\u043e\u0434", "\u01ed", "\u00f8l"]
    got = spark.createDataFrame([(i, w) for i, w in enumerate(words)], "i int, w string").select("i", ci_ai_key("w").alias("k"))
    assert [r.k for r in got.orderBy("i").collect()] == [
        "cafe", "cafe", "\u03b1\u03bb\u03c6\u03b1", "\u0438\u043e\u0434", "o", "\u00f8l"]

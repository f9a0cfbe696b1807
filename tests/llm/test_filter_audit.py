import re
from itertools import permutations

from pyspark.sql import functions as F

from vitrina.llm.filter_audit import FILTERS, STEP_COLUMNS, audit_filters


def fails(text, copy):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    found = (len(words) < 200, 100 * len(set(words)) < 50 * len(words),
             100 * len(re.findall("[A-Z]", text)) > 3 * len(text), bool(re.search(r"[#$%&*|]", text)), copy)
    return {name for name, failed in zip(FILTERS, found) if failed}


def plain_audit(docs, labels):
    """Every order applied to the documents themselves, one filter after the other."""
    first = {}
    for i, text, _ in docs:
        first[text or ""] = min(i, first.get(text or "", i))
    judged = [(lang or "", fails(text or "", first[text or ""] < i), labels.get(i, (0, 0))) for i, text, lang in docs]
    rows = {}
    for part in {lang for lang, _, _ in judged}:
        mine, removed_in_all = [(f, marks) for lang, f, marks in judged if lang == part], dict.fromkeys(FILTERS, 0)
        for order in permutations(FILTERS):
            left = mine
            for step, name in enumerate(order, 1):
                gone, left = [d for d in left if name in d[0]], [d for d in left if name not in d[0]]
                removed_in_all[name] += len(gone)
                rows[part, "".join(order), step] = [
                    len(left), len(gone), sum(name in f for f, _ in mine) - len(gone), sum(f == {name} for f, _ in mine),
                    sum(m[0] == 1 for _, m in gone), sum(m[1] == 1 for _, m in gone)]
        for (where, order, step), row in rows.items():
            if where == part:
                row.append(removed_in_all[order[step - 1]])
    return rows


def compare(docs, labels):
    found = {(r.part, r.filter_order, r.step): [r[c] for c in STEP_COLUMNS] for r in audit_filters(docs, labels).collect()}
    assert found == plain_audit([tuple(r) for r in docs.select("doc_id", "text", "lang").collect()],
                                {r.doc_id: (r.quality, r.toxic) for r in labels.collect()})


def test_equals_filtering_in_every_order(spark, sf001):
    compare(spark.read.parquet(f"{sf001}/documents.parquet"), spark.read.parquet(f"{sf001}/labels.parquet"))


def test_odd_rows(spark, odd_docs):
    docs = odd_docs.filter("doc_id is not null").withColumn("lang", F.when(F.col("doc_id") % 2 == 0, "en")).withColumn("good", F.lit(1))
    labels = spark.createDataFrame([(4, 1, None), (5, None, 1), (99, 1, 1)], "doc_id long, quality int, toxic int")
    compare(docs, labels)
    assert audit_filters(docs.limit(0), labels).collect() == []

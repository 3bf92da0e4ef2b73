"""The filter audit against filters applied one by one to the documents themselves."""

import random
import re
from itertools import permutations

import pytest

from panelspark.llm.filter_audit import audit_filters, failed_filters

SCHEMA = "doc_id long, text string, source string, part string, failed string, good string, toxic string, digest string"


def made_up_documents():
    """Made-up documents that fail every mixture of filters, with nulls, copies and repeated rows."""
    rng = random.Random(8)
    texts = [None, "", " \v\n", "Zürich İ ẞ", "a\x0bb\x0cc d", "long " * 30_000]
    for _ in range(90):
        words = [f"w{rng.randrange(rng.choice([20, 900]))}" for _ in range(rng.choice([150, 250]))]
        text = " ".join(words) + rng.choice(["", "", " #"])
        texts.append(text.upper() if rng.random() < 0.3 else text)
    texts += rng.choices(texts, k=40)
    rows = [(i, t, rng.choice(["a", "a", "a", "b", None])) for i, t in enumerate(texts)]
    rng.shuffle(rows)
    return rows + [rows[3], (None, texts[8], "b"), (None, None, None)]


ROWS = made_up_documents()
LABELS = [(i, random.Random(i).choice([0, 1, None]), i % 5 == 0 and 1 or None) for i in range(0, 130, 2)] + [(4, 1, 1), (None, 1, 1)]


def failures(doc_id, text):
    text = text or ""
    words = re.findall("[^\x20\x09-\x0D]+", text)
    smaller = doc_id is not None and any(i is not None and i < doc_id and (t or "") == text for i, t, _ in ROWS)
    tests = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
             "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": bool(re.search("[#$%&*|]", text)), "E": smaller}
    return {name for name, fails in tests.items() if fails}


def one_by_one():
    good = {i for i, quality, _ in LABELS if quality == 1 and i is not None}
    toxic = {i for i, _, harmful in LABELS if harmful == 1 and i is not None}
    documents = [(i, source or "", failures(i, t)) for i, t, source in ROWS]
    found, over_all = {}, {}
    for part in {p for _, p, _ in documents}:
        for order in map("".join, permutations("ABCDE")):
            left = [d for d in documents if d[1] == part]
            for step, name in enumerate(order, 1):
                out = [d for d in left if name in d[2]]
                left = [d for d in left if name not in d[2]]
                failing = [d for d in documents if d[1] == part and name in d[2]]
                found[part, order, step] = (len(left), len(out), len(failing) - len(out), sum(d[2] == {name} for d in failing),
                                            sum(d[0] in good for d in out), sum(d[0] in toxic for d in out))
                over_all[part, name] = over_all.get((part, name), 0) + len(out)
    return {key: (*row, over_all[key[0], key[1][key[2] - 1]]) for key, row in found.items()}


def audited(spark, rows, labels=LABELS):
    docs = spark.createDataFrame([(*r, "x", "x", "x", "x", "x") for r in rows], SCHEMA).repartition(3)
    return audit_filters(failed_filters(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")), "ABCDE")


def test_every_order_equals_filters_applied_one_by_one(spark):
    found = {(r["part"], r["filter_order"], r["step"]): tuple(r)[4:] for r in audited(spark, ROWS).collect()}
    assert found == one_by_one()


def test_no_documents_and_no_labels(spark):
    assert audited(spark, []).count() == 0
    rows = audited(spark, ROWS[:5], []).collect()
    assert rows and not any(r["good_lost"] or r["toxic_lost"] for r in rows)


@pytest.mark.parametrize("names", ["A", "XY"])
def test_fewer_filters(spark, names):
    failed = spark.createDataFrame([("p", 1, True, False), ("p", 0, True, False)], "part string, failed int, good boolean, toxic boolean")
    first = audit_filters(failed, names).where("step = 1").first()
    assert (first["removed"], first["kept"], first["good_lost"]) == (1, 1, 1)
    assert first["shapley"] == (1 if names == "A" else 2)

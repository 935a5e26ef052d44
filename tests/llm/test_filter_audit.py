"""The filter audit against applying the filters to each document, in every order."""

import re
from itertools import permutations

from tidemark.llm.filter_audit import audit, count_failures

MEASURES = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def invented_documents():
    """Made-up texts: long and short, repetitive, in capitals, with markup, repeated, null and empty."""
    long = " ".join(f"w{k}" for k in range(230))
    texts = [long, long, long + " |", "A " * 150, "a\x0bB c", None, "", " \n", long.upper(), "same " * 300, "Same " * 300 + "#", "é" * 50 + "A", "é" * 49 + "A", long, "A " * 150]
    return [(k if k != 13 else None, t, ["x", "y", None, ""][k % 4], 0) for k, t in enumerate(texts)]


def failed(text, repeated):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    flags = [len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), bool(re.search("[#$%&*|]", text)), repeated]
    return {f for f, flag in zip("ABCDE", flags) if flag}


def by_hand(rows, good, toxic):
    fails = []
    for i, text, part, _ in rows:
        repeated = i is not None and any(j is not None and j < i and (u or "") == (text or "") for j, u, _, _ in rows)
        fails.append((i, part or "", failed(text or "", repeated)))
    out = {}
    for part in {p for _, p, _ in fails}:
        for order in permutations("ABCDE"):
            left = [(i, f) for i, p, f in fails if p == part]
            for step, name in enumerate(order):
                gone = [i for i, f in left if name in f]
                earlier = [f for _, p, f in fails if p == part and name in f and f & set(order[:step])]
                alone = sum(f == {name} for _, p, f in fails if p == part)
                left = [(i, f) for i, f in left if name not in f]
                out[part, "".join(order), step + 1] = [len(left), len(gone), len(earlier), alone, sum(i in good for i in gone), sum(i in toxic for i in gone)]
    shapley = {}
    for (part, order, step), m in out.items():
        shapley[part, order[step - 1]] = shapley.get((part, order[step - 1]), 0) + m[1]
    return {key: tuple(m + [shapley[key[0], key[1][key[2] - 1]]]) for key, m in out.items()}


def test_audit_against_filtering_in_every_order(spark):
    rows = invented_documents()
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, good int")
    marks = spark.createDataFrame([(0, True, False), (1, True, True), (3, False, True), (3, True, None), (9, None, None), (99, True, True)], "doc_id long, good boolean, toxic boolean")
    found = audit(count_failures(docs, marks), "ABCDE", ["good", "toxic"]).collect()
    expected = by_hand(rows, {0, 1, 3}, {1, 3})
    assert len(found) == len(expected) == 3 * 600
    assert {(r.part, r.filter_order, r.step): tuple(r[m] for m in MEASURES) for r in found} == expected


def test_audit_of_an_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    marks = spark.createDataFrame([], "doc_id long, good boolean")
    assert audit(count_failures(docs, marks), "ABCDE", ["good"]).count() == 0

"""Repeated passages against a brute-force count of all windows."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.conftest import sentence
from voltaic.llm.substring_dedup import drop_repeated_passages
from voltaic.llm.suffix_dedup import drop_repeated_bytes


def expected(texts, units, join, width):
    split = [units(t or "") for t in texts]
    seen = Counter(tuple(u[i: i + width]) for u in split for i in range(len(u) - width + 1))
    out = []
    for u in split:
        gone = {j for i in range(len(u) - width + 1) if seen[tuple(u[i: i + width])] > 1 for j in range(i, i + width)}
        out.append((len(u), len(gone), join(x for i, x in enumerate(u) if i not in gone)))
    return out


@pytest.mark.parametrize("width", [3, 35])
def test_words(docs, width):
    rows = docs.collect()
    found = drop_repeated_passages(docs, window=width).collect()
    wanted = expected([r.text for r in rows], lambda t: t.encode().split(), b" ".join, width)
    assert sorted((r.doc_id, r.n_words, r.n_removed, r.text.encode()) for r in found) == sorted(
        (r.doc_id, *w) for r, w in zip(rows, wanted))
    assert {r.row for r in found} == {"kept as it is"}


def test_layout_outside_repeated_passages_stays(spark):
    shared = "one  two\tthree\nfour five"
    rows = [(0, f"def f():\n\treturn  1\n\n{shared}\n\n  end\n"), (1, f"ñ\n{shared}"), (2, "\n  a\n\tb  c \n"), (3, shared)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("n_chars", F.lit(0).cast("long"))
    found = {r.doc_id: r.text for r in drop_repeated_passages(docs, window=5, in_place=True).collect()}
    assert found == {0: "def f():\n\treturn  1\n\n\n\n  end\n", 1: "ñ\n", 2: rows[2][1], 3: ""}
    long = " ".join(f"w{n}" for n in range(40))
    docs = docs.unionByName(spark.createDataFrame([(4, f"{long}\n", 0), (5, f"x\n\ty\n{long}", 0)], docs.schema))
    kept = {r.doc_id: r.text for r in corpus_pipeline.cut_repeated_passages(spark, docs, "").collect()}
    assert kept == {**dict(rows), 5: "x\n\ty\n"}


def test_bytes(docs):
    rows = docs.collect()
    found = drop_repeated_bytes(docs, window=400).collect()
    wanted = expected([r.text for r in rows], str.encode, bytes, 400)
    assert sorted((r.doc_id, r.n_bytes, r.n_removed, bytes(r.kept)) for r in found) == sorted(
        (r.doc_id, *w) for r, w in zip(rows, wanted))


@pytest.mark.parametrize("width", [20, 50])
def test_bytes_at_the_edges_of_many_edited_copies(spark, width):
    rng = random.Random(width)
    base = sentence(rng, 60)
    texts = [base, "ab" * 90]
    for n in range(60):
        copy = list(texts[rng.randrange(len(texts))][rng.randrange(40):])
        for place in rng.choices(range(len(copy)), k=n % 4):
            copy[place: place + rng.randrange(3)] = rng.choices("aeiñ", k=rng.randrange(3))
        texts.append("".join(copy))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    found = {r.doc_id: r for r in drop_repeated_bytes(docs, window=width).collect()}
    wanted = expected(texts, str.encode, bytes, width)
    assert [(found[n].n_bytes, found[n].n_removed, bytes(found[n].kept)) for n in range(len(texts))] == wanted


def test_empty_table(no_docs):
    assert drop_repeated_passages(no_docs).count() == 0
    assert drop_repeated_bytes(no_docs).count() == 0

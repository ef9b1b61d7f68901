"""Fingerprints: the texts they compare, and how they hold under edits. Texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random

from pyspark.sql import functions as F

from fleetwatch.llm.fingerprints import anchors, compare_with_edited, fingerprint, likeness
from fleetwatch.llm.jobs import document_fingerprints
from tests.conftest import data_dir

SCHEMA = "doc_id long, text string, place string, anchors int"


def prose(rng, n):
    return " ".join("".join(rng.choices("abcdeéß", k=rng.randint(1, 7))) for _ in range(n))


def anchor_lists(spark, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "n int, text string").select("n", anchors(F.col("text")).alias("a"))
    return [r.a for r in sorted(rows.collect())]


def test_edited_texts_of_documents(spark):
    documents = [(r.doc_id, r.text or "") for r in spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet").orderBy("doc_id").collect()]
    found = {r.doc_id: r for r in document_fingerprints(spark, data_dir("sf0.01")).collect()}
    assert len(found) == len(documents)
    for (doc_id, text), (_, after) in zip(documents, documents[1:] + documents[:1]):
        edited = text[: len(text) - len(text) // 4] + after[: len(text) // 4]
        assert (found[doc_id].n_chars, found[doc_id].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
    long = [r for r in found.values() if r.n_chars >= 400]
    # texts that repeat one word for long have few distinct anchors, which the new end outnumbers
    assert sum(r.near_edited > 0.5 for r in long) > 0.93 * len(long)
    assert sum(r.near_next < 0.1 for r in long) > 0.95 * len(long)


def test_anchors_do_not_depend_on_what_surrounds_them(spark):
    rng = random.Random(5)
    passage = prose(rng, 400)
    alone, within = anchor_lists(spark, [passage, f"{prose(rng, 50)} {passage} {prose(rng, 70)}"])
    assert 0.3 * 400 < len(alone) < 0.5 * 400
    inner = alone[5:-2]
    assert any(within[i : i + len(inner)] == inner for i in range(len(within)))


def test_scripts_without_spaces(spark):
    # made-up rows of common characters
    rng = random.Random(6)
    text = "".join(rng.choices([chr(c) for c in range(0x4E00, 0x4F00)], k=300))
    whole, later = anchor_lists(spark, [text, text[40:]])
    assert len(set(whole) & set(later)) > 0.8 * len(set(later))


def test_nulls_repeats_and_the_last_document(spark):
    rows = [(None, "first of all, without an id", "x", 1), (3, None, "x", 1), (3, "", "x", 1), (9, "abcdefgh", None, None), (9, "abcdefgh", None, None), (12, "ABCDEFGH ABCDEFGH", "x", 1)]
    got = sorted(((r.doc_id or -1, r.n_chars, r.edited_text) for r in compare_with_edited(spark.createDataFrame(rows, SCHEMA)).collect()))
    assert got == [(-1, 27, "first of all, without"), (3, 0, ""), (3, 0, ""), (9, 8, "abcdefAB"), (9, 8, "abcdefAB"), (12, 17, "ABCDEFGH ABCDfirs")]


def test_equal_texts_and_texts_without_words(spark):
    long = "word " * 30000
    rows = spark.createDataFrame([("same text", "same text"), ("", None), ("", " \n"), ("", "a"), (long, long), ("one two", "three four")], "a string, b string")
    a, b = anchors(F.col("a")), anchors(F.col("b"))
    got = rows.select((fingerprint(a) == fingerprint(b)).alias("equal"), likeness(a, b).alias("like")).collect()
    assert [tuple(r) for r in got] == [(True, 1.0), (True, 1.0), (True, 1.0), (False, 0.0), (True, 1.0), (False, 0.0)]


def test_one_and_no_documents(spark):
    one = compare_with_edited(spark.createDataFrame([(4, "abcdefgh", "x", 1)], SCHEMA)).collect()
    assert [(r.edited_text, r.near_next) for r in one] == [("abcdefab", 1.0)]
    assert compare_with_edited(spark.createDataFrame([], SCHEMA)).count() == 0

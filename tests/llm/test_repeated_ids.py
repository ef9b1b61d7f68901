"""Rows that repeat an id, or have none, are rows of their own in every operation (all rows are made up for the tests)."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from fleetwatch.llm import mixture, near_vectors, personal_data, repeats, similar_sets, token_files, top_k
from fleetwatch.llm.row_keys import distinct_ids, original_ids

PASSAGE, OTHER = (" ".join(f"{c}{i}" for i in range(40)) for c in "ab")
LARGE = (1 << 60) + 1
SCHEMA = "doc_id long, text string, source string, candidates int, spans string, __id string"


def documents(spark, *rows):
    return spark.createDataFrame([(i, t, "a", 7, "mine", "x") for i, t in rows], SCHEMA)


def sorted_rows(table, *columns):
    return sorted((tuple(r) for r in table.select(*columns).collect()), key=repr)


def test_ids_become_distinct_and_return(spark):
    rows = documents(spark, (5, "x"), (5, "y"), (5, "y"), (None, "z"), (None, "z"), (6, "v"))
    keyed, replaced = distinct_ids(rows, "doc_id", "text")
    ids = [r.doc_id for r in keyed.collect()]
    assert len(set(ids)) == 6 and {5, 6} < set(ids) and sum(i > 6 for i in ids) == 4
    assert sorted_rows(original_ids(keyed, replaced, "doc_id"), *rows.columns) == sorted_rows(rows, *rows.columns)
    plain = documents(spark, (1, "x"), (2, "x"))
    assert distinct_ids(plain, "doc_id", "text") == (plain, None)


def test_repeats_in_rows_that_share_an_id(spark):
    rows = documents(spark, (1, PASSAGE), (1, PASSAGE), (2, OTHER + " end"), (2, "short"), (None, OTHER))
    assert sorted_rows(repeats.remove_repeats(rows), "doc_id", "n_words", "n_removed") == [(1, 40, 0), (1, 40, 40), (2, 1, 0), (2, 41, 0), (None, 40, 40)]


def test_similar_documents_that_share_an_id(spark):
    rows = documents(spark, (None, "one two three"), (3, PASSAGE), (4, PASSAGE), (4, OTHER), (9, OTHER), (9, OTHER), (None, OTHER), (None, None))
    found = sorted_rows(similar_sets.similar_documents(rows), "doc_id", "component_id")
    assert found.count((3, 3)) == 1 and (None, None) in found
    kept = similar_sets.keep_one(rows)
    assert kept.columns == rows.columns
    assert sorted(r.text or "" for r in kept.collect()) == sorted(["", OTHER, PASSAGE, "one two three"])


def test_near_vectors_that_share_an_id(spark):
    rows = spark.createDataFrame([(1, [1.0, 0.0], 0), (1, [1.0, 0.0], 0), (2, [0.0, 1.0], 0), (None, [0.0, 1.0], 0)], "vec_id long, embedding array<double>, label int")
    assert sorted_rows(near_vectors.near_vectors(rows), "vec_id", "n_links", "component_id") == [(1, 1, 1), (1, 1, 1), (2, 1, 2), (None, 1, 2)]


def test_top_k_of_rows_that_share_an_id(spark):
    rows = spark.createDataFrame([(10, [1.0]), (10, [1.0]), (3, [2.0]), (4, [0.5])], "vec_id long, embedding array<double>")
    got = sorted_rows(top_k.top_k(rows, F.col("vec_id") == 10, k=2, scale=1), "query_id", "rank", "vec_id", "score")
    assert got == [(10, 1, 3, 2), (10, 1, 3, 2), (10, 2, 10, 1), (10, 2, 10, 1)]


@pytest.mark.parametrize("shard", [1, 1 << 24])
def test_token_files_keep_every_id_whole(spark, monkeypatch, shard):
    monkeypatch.setattr(token_files, "SHARD", shard)
    rows = documents(spark, (LARGE, "large"), (None, "no id"), (0, "zero"), (0, "zero again"), (LARGE - 1, None)).coalesce(1)
    files = token_files.write_token_files(spark, rows, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), 2)
    found = token_files.token_table(spark, files).orderBy("start").collect()
    assert [r.doc_id for r in found] == [None, 0, 0, LARGE - 1, LARGE]
    assert [r.start for r in found] == [sum(x.n_tokens for x in found[:i]) for i in range(5)]


def test_mix_reads_rows_that_share_an_id(spark):
    rows = documents(spark, (1, "one two"), (1, "three four"), (None, "five six"), (2, "seven eight"))
    mixed = mixture.mix(rows)
    assert mixed.columns == rows.columns
    assert {(r.doc_id, r.text) for r in mixed.collect()} <= {(r.doc_id, r.text) for r in rows.collect()} | {(r.doc_id, r.text.split()[0]) for r in rows.collect()}


def test_redacting_keeps_columns_of_any_name(spark):
    rows = documents(spark, (1, "write to a@b.cd"), (None, None))
    got = sorted_rows(personal_data.redact(rows), *rows.columns)
    assert got == [(1, "write to [email]", "a", 7, "mine", "x"), (None, None, "a", 7, "mine", "x")]

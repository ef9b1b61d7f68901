"""Operations on documents against plain versions over small rows made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fleetwatch.llm import id_filter, language_model, mixture, personal_data, pieces, repeats, similar_sets, token_files, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, hash string, place int, component string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark, texts):
    """Texts as documents with clashing extra columns; sources and languages in turn, some null."""
    rows = [(i, t, ("en", "de", None)[i % 3], ("b", "a", None)[i % 3], len(t or ""), "x", 1, None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def odd_texts():
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 6))) for _ in range(400)]
    passage = " ".join(rng.choices(words, k=60))
    near = passage.split()
    near[30] = "changed"
    texts = [None, "", " \n\t ", "One two", "one TWO", "x", passage, passage, " ".join(near), passage.upper()]
    texts += [" ".join(rng.choices(words, k=k)) + "\n" + passage for k in (5, 300)]
    texts += ["la " * 100, "long" * 20000, "日本語　テスト 😀 \x00 ▁a", " ".join(rng.choices(words, k=15000))]
    return texts


@pytest.fixture(scope="module")
def corpus(spark):
    return documents(spark, odd_texts())


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_token_files_round_trip(spark, nothing):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    marked = ["a <|endoftext|> b", "<|endoftext|><|endoftext|>!", "two  <|endoftext|>\n\n x", "!!<|endof", "text|>!!", "<|endoftext|>"]
    texts = [*odd_texts(), *marked]
    files = token_files.write_token_files(spark, documents(spark, texts), tokenizer("byte_bpe_50k.json"), 2)
    found = {r.doc_id: r for r in token_files.token_table(spark, files).collect()}
    start = 0
    for i, text in enumerate(texts):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 2]
        crc = zlib.crc32(b"".join(x.to_bytes(4, "little") for x in ids))
        assert (found[i].start, found[i].n_tokens, found[i].ids_crc32) == (start, len(ids), crc)
        start += len(ids)
    assert token_files.token_table(spark, token_files.write_token_files(spark, nothing, tokenizer("byte_bpe_50k.json"), 2)).count() == 0


def test_pieces_equal_the_library(corpus, nothing):
    from sentencepiece import SentencePieceProcessor

    plain = SentencePieceProcessor(model_file=tokenizer("piece_bpe_32k.model"))
    encoded = pieces.encode_pieces(corpus, tokenizer("piece_bpe_32k.model"))
    texts = dict(enumerate(odd_texts()))
    assert {r.doc_id: r.ids for r in encoded.collect()} == {i: plain.encode(t or "") for i, t in texts.items()}
    decoded = {r.doc_id: r.text for r in pieces.decode_pieces(encoded, tokenizer("piece_bpe_32k.model")).collect()}
    assert decoded == {i: plain.decode(plain.encode(t or "")) for i, t in texts.items()}
    assert pieces.encode_pieces(nothing, tokenizer("piece_bpe_32k.model")).count() == 0


def test_repeats_equal_a_plain_scan(corpus, nothing):
    seen, want = set(), {}
    for i, text in enumerate(odd_texts()):
        words = WORD.findall(text or "")
        gone = [False] * len(words)
        for a in range(len(words) - 19):
            window = tuple(words[a : a + 20])
            if window in seen:
                gone[a : a + 20] = [True] * 20
            seen.add(window)
        want[i] = (len(words), sum(gone), " ".join(w for w, g in zip(words, gone) if not g))
    assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in repeats.remove_repeats(corpus).collect()} == want
    assert repeats.remove_repeats(nothing).count() == 0


def unnamed_documents(spark):
    """Two named documents and five without a doc_id, two of them equal."""
    passage, other = (" ".join(f"{c}{i}" for i in range(30)) for c in "ab")
    rows = [(1, passage, "a"), (2, "x y", None), (None, passage, "a"), (None, other, "a"), (None, other, "a"), (None, other, "b"), (None, None, "b")]
    return spark.createDataFrame(rows, "doc_id long, text string, source string")


def test_repeats_return_documents_without_id(spark):
    found = repeats.remove_repeats(unnamed_documents(spark)).collect()
    assert sorted((r.doc_id or 0, r.n_words, r.n_removed) for r in found) == [(0, 0, 0), (0, 30, 0), (0, 30, 30), (0, 30, 30), (0, 30, 30), (1, 30, 0), (2, 2, 0)]


@pytest.mark.parametrize("block", [512, 2])
def test_similar_documents_equal_all_pairs(corpus, nothing, monkeypatch, block):
    monkeypatch.setattr(similar_sets, "BLOCK", block)  # clusters of several blocks take another way
    sets = []
    for text in odd_texts():
        words = WORD.findall(re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
        sets.append({tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set())
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_sets.similar_documents(corpus).collect()}
    assert found == {i: (len(s), group[i]) for i, s in enumerate(sets)}
    assert similar_sets.similar_documents(nothing).count() == 0
    kept = similar_sets.keep_one(corpus)
    assert kept.columns == corpus.columns and {r.doc_id for r in kept.collect()} == {i for i, g in enumerate(group) if i == g}


def test_first_n_grams_of_unrelated_documents_differ_where_counters_are_crowded(spark, monkeypatch):
    """In a large corpus each counter holds many n-grams; their words still tell rare ones from common ones."""
    monkeypatch.setattr(similar_sets, "COUNTERS", 1 << 9)
    monkeypatch.setattr(similar_sets, "WORD_COUNTERS", 1 << 12)
    rng = random.Random(3)
    texts = [" ".join(f"w{i}x{j}" if j % 5 == 0 else rng.choice("abc") for j in range(200)) for i in range(30)]
    order = similar_sets._order(documents(spark, texts), 4)
    sets = list(similar_sets._sets(pa.array(texts), 4, *order))
    firsts = [g for s in sets for g in s[: len(s) * 15 // 100].tolist()]
    assert len(set(g for s in sets for g in s.tolist())) < sum(map(len, sets))  # they do share common n-grams
    assert len(set(firsts)) == len(firsts)


def test_rows_are_found_by_id_with_few_others(spark, monkeypatch):
    table = spark.range(-20000, 20000).select(F.col("id").alias("doc_id"), F.lit("x").alias("text"))
    ids = spark.range(-300, 19000, 7)
    wanted = {r.id for r in ids.collect()}
    possible = {r.doc_id for r in id_filter.possible_rows(table, "doc_id", ids).collect()}
    assert wanted <= possible and len(possible) < len(wanted) + 20
    for bits in (id_filter.BITS, 1 << 5):  # with a crowded map too
        monkeypatch.setattr(id_filter, "BITS", bits)
        left = [r.doc_id for r in id_filter.rows_without(table, "doc_id", ids).collect()]
        assert sorted(left) == sorted(set(range(-20000, 20000)) - wanted)
    assert id_filter.rows_without(table, "doc_id", ids.limit(0)).count() == 40000


def test_language_model_prefers_what_it_has_read(corpus, nothing):
    model = language_model.train(corpus.where("doc_id % 2 = 0"))
    tokens = [[*WORD.findall(re.sub("[A-Z]", lambda m: m.group().lower(), t or "")), None] for t in odd_texts()]
    read = [w for i, t in enumerate(tokens) if i % 2 == 0 for w in t]
    assert model.n_tokens == len(read) and model.n_words == len(set(read))
    found = {r.doc_id: r for r in language_model.score(corpus, model).collect()}
    for i, t in enumerate(tokens):
        assert (found[i].n_tokens, found[i].n_known) == (len(t), sum(w in set(read) for w in t))
    assert found[7].score > found[7].base_score / 2  # its passage is in training texts
    empty = language_model.score(corpus, language_model.train(nothing))
    assert empty.where("n_known > 0").count() == 0


def test_monotone_sequences_give_neighbours_together():
    steps = np.random.default_rng(5).choice([0, 1, 70, 40_000], 5_000, p=[0.6, 0.2, 0.15, 0.05])
    values = np.cumsum(steps)
    coded = language_model.Monotone(**language_model.Monotone.encode(values))
    assert coded[np.arange(len(values))].tolist() == values.tolist()
    here, after = coded.pairs(np.arange(len(values) - 1))
    assert here.tolist() == values[:-1].tolist()
    assert after.tolist() == values[1:].tolist()


def test_language_model_followers_sum_to_one(corpus):
    model = language_model.train(corpus)
    _, counts = language_model._word_shard(model.folder, model.words[0][0])
    words = np.arange(model.n_words)
    single = (counts + 1) / (model.n_tokens + model.n_words + 1)
    for context in range(0, model.n_words, 7):
        entry, log, weight = language_model.find_entries(model, model.levels[0], np.full(len(words), context), words)
        unknown = 10 ** weight[0] / (model.n_tokens + model.n_words + 1)
        assert np.where(entry >= 0, 10**log, 10**weight * single).sum() + unknown == pytest.approx(1, abs=1e-3)


PERSONAL = [  # made up for the test
    "mail a.b@c.d.e_f@g.h or 1.2.3.4.5.6.7.8 and 300.1.1.1", "call +1 (640) 555-0953 card 4111 1111 1111 1111 not 4111 1111 1111 1112",
    "😀 x@y.zz", None, "", "1" * 5000, "n@m.o " * 1500, "me [at] home [dot] org",
]


def test_personal_data_keeps_all_base_spans(spark, nothing):
    found = {r.doc_id: [(s.kind, PERSONAL[r.doc_id][s.start : s.end]) for s in r.spans if s.base] for r in personal_data.find_personal_data(documents(spark, PERSONAL)).collect()}
    assert found[0] == [("email", "a.b@c.d.e"), ("email", "_f@g.h"), ("ip", "1.2.3.4"), ("ip", "5.6.7.8")]
    assert found[1] == [("card", "4111 1111 1111 1111"), ("phone", "+1 (640) 555-0953")]
    assert found[2] == [("email", "x@y.zz")] and found[6] == [("email", "n@m.o")] * 1500
    assert [found[i] for i in (3, 4, 5, 7)] == [[]] * 4
    assert personal_data.find_personal_data(nothing).count() == 0
    hidden = {r.doc_id: r.text for r in personal_data.redact(documents(spark, PERSONAL)).collect()}
    assert hidden[2] == "😀 [email]" and hidden[3] is None and hidden[5] == PERSONAL[5]
    assert hidden[1] == "call [phone] card [card] not 4111 1111 1111 1112"


def test_mix_meets_its_targets(spark, corpus, nothing):
    plan = mixture.plan_mix(corpus)
    rows = plan.collect()
    assert len(rows) == len(odd_texts()) and rows == plan.collect()
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert sum(r.size for r in own) == own[0].source_size
        assert abs(sum(r.taken for r in own) - own[0].target) <= 1 and own[0].target <= 2 * own[0].source_size
    assert sum({r.source: r.target for r in rows}.values()) == pytest.approx(1.5 * sum(r.size for r in rows))
    assert all(r.taken <= 2 * r.size for r in rows)
    mixed = mixture.mix(corpus)
    assert mixed.columns == corpus.columns
    assert sum(len(WORD.findall(r.text)) for r in mixed.collect()) == sum(r.taken for r in rows)
    assert mixture.plan_mix(nothing).count() == 0 and mixture.mix(nothing).count() == 0


def test_mix_reads_documents_without_id(spark):
    docs = unnamed_documents(spark)
    mixed = mixture.mix(docs).collect()
    for source in ("a", "b", None):
        taken = sum(r.taken for r in mixture.plan_mix(docs).collect() if r.source == source)
        assert taken == sum(len(WORD.findall(r.text)) for r in mixed if r.source == source) > 0


def test_reading_time_inverts_the_schedule(spark):
    shares = [0.0, 0.25, 0.5, 0.9, 1.0]
    row = spark.range(1).select(*(mixture.reading_time((1, 3, 0, 2), F.lit(x)).alias(str(x)) for x in shares)).first()
    weight = lambda t: next(a + (b - a) * (t * 3 - i) for i, (a, b) in enumerate(((1, 3), (3, 0), (0, 2))) if t * 3 <= i + 1)
    steps = 20000
    for share, time in zip(shares, row):
        area = sum(weight((i + 0.5) / steps * time) for i in range(steps)) / steps * time
        assert area / mixture.integral((1, 3, 0, 2)) == pytest.approx(share, abs=1e-3)


def test_toxicity_on_texts_it_has_not_seen(spark, nothing):
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdefgh", k=5))
    texts, labels = [None, ""], [None, None]
    for i in range(900):
        words = [word() for _ in range(rng.randint(1, 80))]
        labels.append(int(i % 4 == 0))
        if i % 4 == 0:
            words.insert(rng.randrange(len(words)), "zonk" + rng.choice(["ed", "ing", "s"]))  # stands for an insult
        texts.append(" ".join(words))
    docs = documents(spark, texts)
    marks = spark.createDataFrame([(i, y) for i, y in enumerate(labels)], "doc_id long, toxic int")
    model = toxicity.fit(docs, marks, F.col("doc_id") % 3 != 1)
    found = {r.doc_id: r.score for r in toxicity.score(docs, model).collect()}
    assert len(found) == len(texts) and all(0 <= s <= 1 for s in found.values()) and found[0] == found[1] < toxicity.CUTOFF
    held = [i for i in range(2, len(texts)) if i % 3 == 1]
    assert sum((found[i] >= toxicity.CUTOFF) == labels[i] for i in held) > 0.95 * len(held)
    assert toxicity.score(nothing, toxicity.fit(nothing, marks, F.lit(True))).count() == 0


def test_digest_of_pieces(corpus):
    from fleetwatch.llm.jobs import piece_digests

    row = piece_digests(corpus, tokenizer("piece_bpe_32k.model")).where("doc_id = 1").first()
    assert (row.n_tokens, row.ids_sha256, row.decoded_sha256) == (0, *[hashlib.sha256(b"").hexdigest()] * 2)

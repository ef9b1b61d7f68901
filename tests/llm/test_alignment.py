"""Token groups against the libraries applied to whole texts."""

from __future__ import annotations

import hashlib
import os
from collections import Counter
from itertools import accumulate

from fleetwatch.llm.alignment import align_documents
from fleetwatch.llm.token_files import byte_letters
from tests.conftest import data_dir

FILES = tuple(os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


def plain(texts: list[str | None]) -> list[dict]:
    """Both tokenizers over each whole text, byte by byte."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    tokenizer, pieces = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1])
    tokenizer.encode_special_tokens = True
    letters = {c: b for b, c in enumerate(byte_letters())}
    found, links = [], Counter()
    for text in texts:
        a = [(i, bytes(letters[c] for c in tokenizer.id_to_token(i))) for i in tokenizer.encode(" " + (text or ""), add_special_tokens=False).ids]
        b = [(i, bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode()) for i in pieces.encode(text or "")]
        spelled = (" " + (text or "")).encode()
        if not text or b"".join(x for _, x in a) != spelled or b"".join(x for _, x in b) != spelled:
            found.append(([], [], []))
            continue
        ends_a, ends_b = (list(accumulate(len(x) for _, x in side)) for side in (a, b))
        groups, k, m = [], 0, 0
        for cut in sorted(set(ends_a) & set(ends_b)):
            i, j = ends_a.index(cut, k) + 1, ends_b.index(cut, m) + 1
            groups.append(([x for x, _ in a[k:i]], [x for x, _ in b[m:j]]))
            links[groups[-1][0][-1], groups[-1][1][-1]] += 1
            k, m = i, j
        found.append((a, b, groups))
    best = Counter()
    for (_, b), n in links.items():
        best[b] = max(best[b], n)
    rows = []
    for a, b, groups in found:
        joined = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        counts = [links[x[-1], y[-1]] for x, y in groups]
        rows.append({
            "n_a": len(a), "n_b": len(b), "n_groups": len(groups), "n_links": len(groups),
            "n_best": sum(n == best[y[-1]] for n, (_, y) in zip(counts, groups)), "count_sum": sum(counts),
            "groups_sha256": hashlib.sha256(joined.encode()).hexdigest() if groups else "",
        })
    return rows


ODD = [
    None, "", " ", "  ", "a ", "a  ", " a", "a  b", "a\n b\t c \n", "word, word; word's (word)", "<|endoftext|> plain <s> </s> <unk> <0x41>", "a▁b", "▁",
    "日本語のテキスト", "é é́ ñandú", "😀😀 \U00012345x \U00012345", "a　 b  c   d", "\x00\x01", "1234567890 12 3", "x" * 5000, "the thing " * 3000, "same", "same",
]


def test_equals_the_libraries_on_odd_texts(spark):
    rows = [(i if i % 5 else None, t, "extra") for i, t in enumerate(ODD)]
    got = align_documents(spark.createDataFrame(rows, "doc_id long, text string, pairs string"), *FILES).collect()
    want = plain([t for _, t, _ in rows])
    key = lambda r: repr(sorted(r.items(), key=lambda x: x[0]))
    assert sorted((key({"doc_id": i} | w) for (i, _, _), w in zip(rows, want))) == sorted(key(r.asDict()) for r in got)


def test_equals_the_libraries_on_documents(spark):
    documents = spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet").orderBy("doc_id")
    texts = documents.select("doc_id", "text").collect()
    want = {r.doc_id: w for r, w in zip(texts, plain([r.text for r in texts]))}
    got = {r.doc_id: r.asDict() for r in align_documents(documents, *FILES).collect()}
    assert got == {i: {"doc_id": i} | w for i, w in want.items()}


def test_empty_table(spark):
    assert align_documents(spark.createDataFrame([], "doc_id long, text string"), *FILES).count() == 0

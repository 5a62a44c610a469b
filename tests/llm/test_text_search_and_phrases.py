"""Benchmark passages, collocations and token alignment against brute force.

All texts here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillroll.llm import collocations, positional_index, queries, token_alignment

_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _sentences(seed: int, n: int, words: int = 60) -> list[str]:
    rng = random.Random(seed)
    known = ["the", "of", "Éa", "ÉA", "7", "x1", "river", "stone", "the", "mill", "old", "a"]
    return [
        "".join(rng.choice(known) + rng.choice([" ", " ", " ", "\t", ", ", ".\n", "-"]) for _ in range(rng.randrange(words)))
        for _ in range(n)
    ]


# --- benchmark passages ---------------------------------------------------------------------

_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _contamination(docs, items):
    """(doc_id, words, words inside item windows, items found), window by window."""
    windows = {}
    for item, text in items:
        words = _WORD.findall((text or "").translate(_LOWER))
        size = min(10, len(words))
        for at in range(len(words) - size + 1 if words else 0):
            windows.setdefault(tuple(words[at : at + size]), set()).add(item)
    out = []
    for doc, text in docs:
        words, hit, found = _WORD.findall((text or "").translate(_LOWER)), set(), set()
        for size in {len(w) for w in windows}:
            for at in range(len(words) - size + 1):
                if tuple(words[at : at + size]) in windows:
                    hit |= set(range(at, at + size))
                    found |= windows[tuple(words[at : at + size])]
        out.append((doc, len(words), len(hit), sorted(str(i) for i in found if i is not None)))
    return sorted(out, key=repr)


def _found(spark, docs, items):
    # Extra columns with the names of the operator's own must not disturb it.
    docs = spark.createDataFrame(docs, "doc_id bigint, text string").withColumn("item", F.lit(1)).withColumn("term", F.lit("x"))
    items = spark.createDataFrame(items, "item_id bigint, text string").withColumn("doc_id", F.lit(5))
    return positional_index.find_contamination(docs, items).collect()


def test_contamination_equals_brute_force(spark):
    texts = _sentences(1, 40)
    items = [(i, t) for i, t in enumerate(_sentences(2, 12, 30))] + [(3, "Old mill"), (50, "stone"), (51, ""), (52, None), (None, texts[0])]
    items += [(60, "the " * 25), (61, texts[5]), (61, texts[5])]
    docs = [(i, t) for i, t in enumerate(texts)]
    docs += [(100, None), (101, ""), (102, ".,- "), (7, texts[3]), (7, texts[7]), (7, texts[7]), (None, texts[2]), (103, "the " * 3000)]
    docs += [(200 + i, f"so {i} it is said: {items[4][1]} and {i}") for i in range(30)]
    got = sorted(((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in _found(spark, docs, items)), key=repr)
    assert got == _contamination(docs, items)


def test_reworded_passages_are_near_matches(spark):
    words = [f"w{i}" for i in range(40)]
    reworded = [w if i % 7 else "new" for i, w in enumerate(words)]
    rows = _found(spark, [(1, " ".join(reworded)), (2, " ".join(words)), (3, "w1 w2 w3")], [(9, " ".join(words))])
    assert {r.doc_id: (r["items"], r.near_items) for r in rows} == {1: ([], ["9"]), 2: (["9"], []), 3: ([], [])}


def test_contamination_of_empty_tables(spark):
    assert _found(spark, [], [(1, "a b")]) == []
    assert [(r.n_words, r.n_hit) for r in _found(spark, [(1, "a b")], [])] == [(2, 0)]


# --- collocations ----------------------------------------------------------------------------


def _collocations(docs, top, at_least):
    counts, totals = {}, Counter()
    for lang, text in docs:
        lang = "und" if lang is None else lang
        found = counts.setdefault(lang, Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(_LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in (1, 2, 3):
                found.update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, found in counts.items():
        phrases = {p: a for p, a in found.items() if len(p) > 1 and a >= at_least}
        within = {p for q, b in phrases.items() if len(q) == 3 for p in (q[:2], q[1:]) if 100 * b >= 50 * phrases[p]}
        rows = []
        for p, a in phrases.items():
            if p not in within:
                score, k = min((1000000 * a * a // (found[p[:k]] * found[p[k:]]), k) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(rows)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


@pytest.mark.parametrize("chunk_words", [2_000_000, 50])
def test_collocations_equal_brute_force(spark, chunk_words, monkeypatch):
    monkeypatch.setattr(collocations, "_CHUNK_WORDS", chunk_words)
    rows = [(["en", "fr", None, ""][i % 4], t) for i, t in enumerate(_sentences(3, 160))]
    rows += [("en", None), ("en", ""), ("en", "..."), ("fr", "la la " * 500), ("de", "a b c")]
    docs = spark.createDataFrame(rows, "lang string, text string").withColumn("word", F.lit(1)).withColumn("n", F.lit("x"))
    got = sorted(map(tuple, collocations.find_collocations(docs, top=40).collect()))
    assert got and got == _collocations(rows, 40, 10)


def test_collocations_of_nothing(spark):
    assert collocations.find_collocations(spark.createDataFrame([], "lang string, text string")).collect() == []


def test_scores_are_exact_beyond_64_bits(spark):
    n = 3_000_000_007
    rows = [([1], n + 2), ([2], n + 1), ([1, 2], n)]
    scored = collocations.score_phrases(spark.createDataFrame(rows, "ids array<bigint>, count bigint")).collect()
    assert [r.score for r in scored] == [1_000_000 * n * n // ((n + 2) * (n + 1))]


# --- token alignment -------------------------------------------------------------------------


@pytest.fixture(scope="module")
def tokenizers():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def _spans(tokens):
    spans, at = [], 0
    for token in tokens:
        spans.append((at, at + len(token)))
        at += len(token)
    return spans


def _alignment(docs, first, second):
    a_side, b_side = Tokenizer.from_file(first), sentencepiece.SentencePieceProcessor(model_file=second)
    a_side.encode_special_tokens = True
    a_bytes, b_bytes = token_alignment.ByteBpe(open(first, "rb").read()).tokens, token_alignment.PieceBpe(open(second, "rb").read()).tokens
    rows, counts = [], Counter()
    for doc, text in docs:
        whole = (" " + (text or "")).encode()
        a = a_side.encode(" " + text, add_special_tokens=False).ids if text else []
        b = b_side.encode(text) if text else []
        if b"".join(a_bytes[i] for i in a) != whole or b"".join(b_bytes[i] for i in b) != whole:
            a, b = [], []
        a_spans, b_spans = _spans([a_bytes[i] for i in a]), _spans([b_bytes[i] for i in b])
        links = [(i, j) for i, (s, e) in zip(a, a_spans) for j, (t, f) in zip(b, b_spans) if s < f and t < e]
        groups, before = [], 0
        for cut in sorted({e for _, e in a_spans} & {e for _, e in b_spans}):
            groups.append("|".join(",".join(str(i) for i, (_, e) in zip(ids, s) if before < e <= cut) for ids, s in ((a, a_spans), (b, b_spans))))
            before = cut
        counts.update(links)
        rows.append((doc, len(a), len(b), len(groups), links, ";".join(groups)))
    highest = {}
    for (_, b), n in counts.items():
        highest[b] = max(highest.get(b, 0), n)
    return sorted(
        (
            (d, a, b, g, len(ls), sum(counts[p] == highest[p[1]] for p in ls), sum(counts[p] for p in ls),
             hashlib.sha256(s.encode()).hexdigest() if s else "")
            for d, a, b, g, ls, s in rows
        ),
        key=repr,
    )


@pytest.mark.parametrize("block_bytes", [4_000_000, 300])
def test_alignment_equals_brute_force(spark, tokenizers, block_bytes, monkeypatch):
    monkeypatch.setattr(token_alignment, "_BLOCK_BYTES", block_bytes)
    texts = _sentences(4, 30) + ["<|endoftext|> <s>", "▁ is restored as a space", "  two  spaces", "\n", "🦉 naïve 数据", "a" * 300, "x\u0000y"]
    docs = [(i, t) for i, t in enumerate(texts)] + [(900, None), (901, ""), (3, texts[3]), (None, "no number")]
    frame = spark.createDataFrame(docs, "doc_id bigint, text string").withColumn("block", F.lit("x")).withColumn("pairs", F.lit(1))
    figures, pairs = token_alignment.align_tokens(spark, frame, *tokenizers)
    assert sorted(map(tuple, figures.collect()), key=repr) == _alignment(docs, *tokenizers)
    assert pairs.agg(F.sum("total")).first()[0] == figures.agg(F.sum("n_links")).first()[0]


def test_alignment_of_an_empty_table(spark, tokenizers):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert token_alignment.align_tokens(spark, docs, *tokenizers)[0].collect() == []


# --- queries ---------------------------------------------------------------------------------


def test_queries_return_their_columns(spark, sf_small, tokenizers):
    n_docs = spark.read.parquet(f"{sf_small}/documents.parquet").count()
    aligned = queries.aligned_tokens(spark, sf_small)
    assert aligned.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    assert aligned.count() == n_docs
    leaks = queries.benchmark_contamination(spark, sf_small)
    assert leaks.columns[:6] == ["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"]
    clean = leaks.where("not contaminated").select("items_sha256").distinct().collect()
    assert leaks.count() == n_docs and [r[0] for r in clean] == [hashlib.sha256(b"").hexdigest()]
    found = queries.phrase_collocations(spark, sf_small)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]


def test_encoded_documents_match_the_tokenizer_library(spark, sf_small, tokenizers):
    import base64

    import tiktoken

    from tillroll.llm.bpe import SPLIT_PATTERN

    with open(os.path.join(os.environ["TOKENIZER_DIR"], queries.RANK_FILE), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    library = tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf_small}/documents.parquet").collect()}
    for row in queries.encoded_documents(spark, sf_small).collect():
        ids = library.encode_ordinary(texts[row.doc_id])
        packed = b"".join(i.to_bytes(4, "little") for i in ids)
        assert (row.n_tokens, row.ids_sha256) == (len(ids), hashlib.sha256(packed).hexdigest())
        assert row.decoded_sha256 == hashlib.sha256(texts[row.doc_id].encode()).hexdigest()

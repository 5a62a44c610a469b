"""Corpus queries on small tables that hold odd rows, against plain Python."""

import collections
import hashlib
import random
import re

import pytest

from tillroll.llm import queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, kept string, slot string, n_words string"


def _texts() -> list[str | None]:
    rng = random.Random(11)
    words = ["".join(rng.choices("abcdé#$<", k=rng.randint(1, 7))) for _ in range(200)]
    texts: list = [" ".join(rng.choices(words, k=rng.randint(1, 120))) for _ in range(40)]
    shared = " ".join(rng.choices(words, k=80))
    texts += [f"{t}\n{shared}\n{t[:90]}" for t in texts[:12]] + texts[:5]
    return [*texts, None, "", " \n\t", "é😀\n" * 300, "a b c d e " * 2000]


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Folder with a documents table whose extra columns share names with results."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, t, None if i % 5 == 0 else f"s{i % 2}", "own", "own", "own") for i, t in enumerate(_texts())]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{folder}/documents.parquet")
    return folder


def _rows(frame) -> dict:
    return {r["doc_id"]: r for r in frame.collect()}


def test_quality_counts_equal_plain_python(spark, corpus):
    found = _rows(queries.quality_rules(spark, corpus))
    assert len(found) == len(_texts())
    for i, text in enumerate(t or "" for t in _texts()):
        words = WORD.findall(text)
        windows = [tuple(words[j : j + 5]) for j in range(len(words) - 4)]
        times = collections.Counter(windows)
        repeated = len({k for j, w in enumerate(windows) if times[w] > 1 for k in range(j, j + 5)})
        lines = [line for line in text.split("\n") if WORD.search(line)]
        expected = [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), repeated]
        row = found[i]
        assert [row[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")] == expected
        failed = len(words) < 10 or 100 * repeated > 20 * len(words)
        # No line is common to 20 texts here, so the base rules decide.
        assert row["base_failed"] == failed and row["kept"] != failed


def test_texts_without_repeats_equal_plain_python(spark, corpus):
    found = _rows(queries.without_repeats(spark, corpus))
    texts = [(t or "").encode() for t in _texts()]
    times = collections.Counter(t[j : j + 200] for t in texts for j in range(len(t) - 199))
    for i, text in enumerate(texts):
        gone = bytearray(len(text))
        for j in range(len(text) - 199):
            if times[text[j : j + 200]] > 1:
                gone[j : j + 200] = b"\1" * 200
        kept = bytes(b for b, g in zip(text, gone) if not g)
        spans = len(re.findall(b"\1+", bytes(gone)))
        expected = (len(text), sum(gone), spans, hashlib.sha256(kept).hexdigest())
        assert tuple(found[i][c] for c in ("n_bytes", "n_removed", "n_spans", "kept_sha256")) == expected


def test_groups_of_similar_documents_equal_plain_python(spark, corpus):
    found = _rows(queries.similar_documents(spark, corpus))
    sets = []
    for text in _texts():
        words = WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
        sets.append({tuple(words[j : j + 5]) for j in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    assert {i: (r["n_shingles"], r["component_id"]) for i, r in found.items()} == {
        i: (len(s), group[i]) for i, s in enumerate(sets)
    }


def test_mix_places_every_document(spark, corpus):
    rows = queries.mixed_sources(spark, corpus).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(len(_texts())))
    assert len({(r["slot"], r["place_in_block"]) for r in rows}) == len(rows)


@pytest.mark.parametrize("query", ["quality_rules", "without_repeats", "similar_documents", "mixed_sources", "personal_data_spans"])
def test_empty_tables_give_no_rows(spark, tmp_path, query):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert getattr(queries, query)(spark, str(tmp_path)).count() == 0

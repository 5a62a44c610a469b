"""Aligning the tokens that two tokenizers make of the same text.

Tokens of the two encodings are linked where their bytes overlap, and tokens
that hang together through links form a group: the smallest stretches that both
tokenizers cut out whole.  Groups are labelled by pointer jumping: every token
points to the farthest token to its right that it overlaps, and replacing each
pointer by its target's pointer doubles the reach until all tokens of a group
point to its last one.

How often two token ids are linked in the whole corpus tells which pairs belong
together.  Texts are handled in blocks of a few megabytes.  A block stores its
distinct id pairs once, and its documents refer to them by number, so corpus
counts go back only to the blocks that hold a pair.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.bpe import SPLIT_PATTERN
from tillroll.llm.storage import stored

_BLOCK_BYTES = 4_000_000  # text handled at once; a longer text forms a block of its own


def _spelled_bytes() -> dict[str, int]:
    """Byte that each character of a byte-level vocabulary stands for: printable Latin-1
    characters for themselves, those from U+0100 on for the other bytes in order."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


class ByteBpe:
    """A byte-level BPE given as tokenizer JSON, whose ids follow the order of its merges.

    Special tokens are left out, so their strings are ordinary text.
    """

    def __init__(self, data: bytes):
        model = json.loads(data)
        special = {t["content"] for t in model.get("added_tokens", [])}
        as_byte = _spelled_bytes()
        ranks = {bytes(as_byte[c] for c in t): i for t, i in model["model"]["vocab"].items() if t not in special}
        self._encoding = tiktoken.Encoding("aligned", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.tokens[i] = token

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of a space followed by each text."""
        return [np.array(self._encoding.encode_ordinary(" " + t), np.int64) for t in texts]


class PieceBpe:
    """A sentencepiece model; it puts the space before the text itself."""

    def __init__(self, data: bytes):
        self._model = m = sentencepiece.SentencePieceProcessor(model_proto=data)
        self.tokens = [
            bytes([int(m.id_to_piece(i)[3:5], 16)]) if m.is_byte(i) else m.id_to_piece(i).replace("▁", " ").encode()
            for i in range(m.get_piece_size())
        ]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(ids, np.int64) for ids in self._model.encode(texts, num_threads=1)]


def link_tokens(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indexes of all overlapping pairs of tokens, in text order.

    Both arrays hold ascending byte offsets where tokens end, the last one equal.
    A stretch between neighbouring ends lies in one token of each side, and two
    tokens share one such stretch at most.
    """
    size = int(a_ends[-1]) + 1 if len(a_ends) else 0
    ends = np.zeros(size, np.uint8)
    ends[a_ends] = 1
    ends[b_ends] |= 2
    ends = ends[ends > 0]
    a_done, b_done = ends & 1, ends >> 1
    return np.cumsum(a_done, dtype=np.int64) - a_done, np.cumsum(b_done, dtype=np.int64) - b_done


def label_groups(a_ends: np.ndarray, b_ends: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Group number, in text order, of every token of both sides, given their links ``a``, ``b``."""
    if not len(a):
        return a, b
    last_a, last_b = np.flatnonzero(np.diff(a, append=-1)), np.flatnonzero(np.diff(b, append=-1))
    # Places of all tokens in the order of their ends; of two that end together, the second side's comes last.
    ended = np.zeros((len(a), 2), np.int64)
    ended[last_a, 0] = 1
    ended[last_b, 1] = 1
    place = (np.cumsum(ended.ravel()) - 1).reshape(-1, 2)
    a_place, b_place = place[last_a, 0], place[last_b, 1]
    target = np.empty(len(a_place) + len(b_place), np.int64)
    target[a_place] = b_place[b[last_a]]
    target[b_place] = np.maximum(b_place, a_place[a[last_b]])
    while True:
        farther = target[target]
        if np.array_equal(farther, target):
            break
        target = farther
    number = np.cumsum(target == np.arange(len(target))) - 1
    return number[target[a_place]], number[target[b_place]]


def _decimal_cells(n: int) -> np.ndarray:
    """Row i holds the digits of i in ASCII, with zero bytes before them and one behind."""
    return np.array([b"%d" % i for i in range(n)], "S7").view(np.uint8).reshape(n, 7)


class _Aligner:
    """Both tokenizers, with token lengths and decimal spellings of ids; one per Python worker."""

    def __init__(self, first: bytes, second: bytes):
        self.sides = (ByteBpe(first), PieceBpe(second))
        self.lengths = [np.array([len(t) for t in side.tokens], np.int64) for side in self.sides]
        self.cells = _decimal_cells(max(len(side.tokens) for side in self.sides))
        self.n_second = len(self.sides[1].tokens)

    def encode(self, texts: list[str]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Ids of both sides; none where a side's bytes aren't those of the text behind a space."""
        pairs = []
        for text, a, b in zip(texts, *[side.encode(texts) for side in self.sides]):
            whole = b" " + text.encode("utf-8", "surrogatepass")
            same = text and all(
                b"".join(map(side.tokens.__getitem__, ids.tolist())) == whole for side, ids in zip(self.sides, (a, b))
            )
            pairs.append((a, b) if same else (a[:0], b[:0]))
        return [a for a, _ in pairs], [b for _, b in pairs]

    def spell_groups(self, ids: list[np.ndarray], groups: list[np.ndarray], sizes: np.ndarray) -> list[str]:
        """Digest of ``a1,a2|b1;a3|b2,b3`` per document, of ``sizes`` tokens each; '' without tokens."""
        a_group, b_group = groups
        n = int(a_group[-1]) + 1 if len(a_group) else 0
        a_until, b_until = (np.cumsum(np.bincount(g, minlength=n)) for g in groups)
        cells = np.zeros((len(a_group) + len(b_group), 8), np.uint8)
        if n:
            a_at = np.arange(len(a_group)) + np.concatenate([[0], b_until[:-1]])[a_group]
            b_at = np.arange(len(b_group)) + a_until[b_group]
            cells[a_at, :7], cells[b_at, :7] = self.cells[ids[0]], self.cells[ids[1]]
            cells[:, 7] = ord(",")
            cells[a_at[a_until - 1], 7] = ord("|")
            cells[b_at[b_until - 1], 7] = ord(";")
        shown = cells != 0
        text, out, at = cells[shown].tobytes(), [], 0
        ends = np.concatenate([[0], np.cumsum(shown.sum(1))])[np.cumsum(sizes)]
        for end in ends.tolist():
            out.append(hashlib.sha256(text[at : end - 1]).hexdigest() if end > at else "")
            at = end
        return out


_READY: dict[str, _Aligner] = {}

_BLOCK_SCHEMA = (
    "block bigint, doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, "
    "pairs binary, pair_ids binary, pair_counts binary"
)
_FIELDS = [
    *[(c, pa.int64()) for c in ("block", "doc_id", "n_a", "n_b", "n_groups", "n_links")],
    ("groups_sha256", pa.string()),
    *[(c, pa.binary()) for c in ("pairs", "pair_ids", "pair_counts")],
]


def _align_block(aligner: _Aligner, block: int, doc_ids: list, texts: list[str]) -> pa.RecordBatch:
    """One row per document; ``pairs`` numbers its id pairs, the block's pairs stand in its first row."""
    sides = aligner.encode(texts)
    sizes = [np.array([len(d) for d in side], np.int64) for side in sides]
    ids = [np.concatenate(side) for side in sides]
    # Texts follow each other without a gap, and each ends both its last tokens, so no link crosses them.
    ends = [np.cumsum(length[i]) for length, i in zip(aligner.lengths, ids)]
    links = link_tokens(*ends)
    groups = label_groups(*ends, *links)
    n = len(texts)
    doc_of_a = np.repeat(np.arange(n), sizes[0])
    doc = doc_of_a[links[0]]
    n_links = np.bincount(doc, minlength=n)
    first_group = np.concatenate([[0], np.cumsum(np.bincount(doc_of_a[np.flatnonzero(np.diff(groups[0], append=-1))], minlength=n))])
    # Distinct (pair, document) entries in one sort; pairs are then numbered in ascending order.
    key = (ids[0][links[0]] * aligner.n_second + ids[1][links[1]]) * n + doc
    key, times = np.unique(key, return_counts=True)
    pair, doc = key // n, key % n
    new = np.diff(pair, prepend=-1) > 0
    number, pair = np.cumsum(new) - 1, pair[new]
    totals = np.add.reduceat(times, np.flatnonzero(new)) if len(pair) else times
    by_doc = np.argsort(doc, kind="stable")
    cuts = np.cumsum(np.bincount(doc, minlength=n))[:-1]
    packed = [
        zstandard.compress(np.stack([np.diff(i, prepend=0), t]).astype(np.uint32).tobytes(), 1)
        for i, t in zip(np.split(number[by_doc], cuts), np.split(times[by_doc], cuts))
    ]
    rest = [None] * (n - 1)
    columns = [
        [block] * n,
        doc_ids,
        sizes[0],
        sizes[1],
        np.diff(first_group),
        n_links,
        aligner.spell_groups(ids, list(groups), sizes[0] + sizes[1]),
        packed,
        [pair.astype(np.int64).tobytes(), *rest],
        [totals.astype(np.int64).tobytes(), *rest],
    ]
    return pa.record_batch([pa.array(c, t) for c, (_, t) in zip(columns, _FIELDS)], schema=pa.schema(_FIELDS))


def _align(spark: SparkSession, docs: DataFrame, first: str, second: str) -> tuple[DataFrame, int]:
    data = []
    for path in (first, second):
        with open(os.fspath(path), "rb") as fh:
            data.append(fh.read())
    name, shared = hashlib.md5(b"".join(data)).hexdigest(), spark.sparkContext.broadcast(data)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if name not in _READY:
            _READY.clear()
            _READY[name] = _Aligner(*shared.value)
        # Blocks are numbered within their task.
        block, ids, texts, held = TaskContext.get().partitionId() << 32, [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids.append(doc_id)
                texts.append(text.as_py() or "")
                held += len(texts[-1])
                if held >= _BLOCK_BYTES:
                    yield _align_block(_READY[name], block, ids, texts)
                    block, ids, texts, held = block + 1, [], [], 0
        if ids:
            yield _align_block(_READY[name], block, ids, texts)

    aligned = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(align, _BLOCK_SCHEMA)
    return stored(aligned, "aligned"), sentencepiece.SentencePieceProcessor(model_proto=data[1]).get_piece_size()


def _unpack_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block, ids, counts in zip(*[batch[c] for c in ("block", "pair_ids", "pair_counts")]):
            pairs = np.frombuffer(ids.as_py(), np.int64)
            found = [np.full(len(pairs), block.as_py()), pairs, np.frombuffer(counts.as_py(), np.int64)]
            yield pa.record_batch([pa.array(c) for c in found], names=["block", "pair", "links"])


_SCORED_SCHEMA = "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, groups_sha256 string"


def _score_block(docs: pa.Table, counts: pa.Table) -> pa.Table:
    """Sum the corpus counts of each document's links, whose pairs are numbered in ascending order."""
    order = np.argsort(counts["pair"].to_numpy())
    total, best = counts["total"].to_numpy()[order], counts["best"].to_numpy(zero_copy_only=False)[order]
    n_best, count_sum = [], []
    for packed in docs["pairs"]:
        steps, times = np.frombuffer(zstandard.decompress(packed.as_py()), np.uint32).astype(np.int64).reshape(2, -1)
        number = np.cumsum(steps)
        n_best.append(int(times[best[number]].sum()))
        count_sum.append(int((times * total[number]).sum()))
    out = docs.select(["doc_id", "n_a", "n_b", "n_groups", "n_links"])
    out = out.append_column("n_best", pa.array(n_best, pa.int64())).append_column("count_sum", pa.array(count_sum, pa.int64()))
    return out.append_column("groups_sha256", docs["groups_sha256"])


def align_tokens(spark: SparkSession, docs: DataFrame, first: str, second: str) -> tuple[DataFrame, DataFrame]:
    """Alignment figures of every document, and how often any two ids are linked.

    ``first`` is the path of a byte-level tokenizer's JSON, ``second`` that of a
    sentencepiece model.  ``docs`` needs doc_id and text; other columns are ignored.
    Texts that are null, empty or not restored by either tokenizer have zeros and an
    empty digest; repeated rows are counted and returned each time.

    Figures: doc_id, n_a, n_b (tokens), n_groups, n_links, n_best (links whose pair is
    the commonest of its second id), count_sum (corpus counts over the links), groups_sha256.
    Pairs: a, b, total (links in the corpus), best.
    """
    aligned, n_second = _align(spark, docs, first, second)
    blocks = aligned.where(F.col("pair_ids").isNotNull()).select("block", "pair_ids", "pair_counts")
    found = stored(blocks.mapInArrow(_unpack_pairs, "block bigint, pair bigint, links bigint"), "block-pairs")
    totals = found.groupBy("pair").agg(F.sum("links").alias("total"))
    totals = stored(totals.withColumn("b", F.col("pair") % n_second), "pair-totals")
    highest = totals.groupBy("b").agg(F.max("total").alias("highest"))
    totals = totals.join(highest, "b").select("pair", "b", "total", (F.col("total") == F.col("highest")).alias("best"))
    counts = found.select("block", "pair").join(totals.drop("b"), "pair")
    documents = aligned.drop("pair_ids", "pair_counts")
    scored = documents.groupBy("block").cogroup(counts.groupBy("block")).applyInArrow(_score_block, _SCORED_SCHEMA)
    pairs = totals.select(F.floor(F.col("pair") / n_second).alias("a"), "b", "total", "best")
    return scored, pairs

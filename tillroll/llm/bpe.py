"""Byte-level BPE encoding by prefix dynamic programming.

For every prefix of a byte string exactly one token can end its encoding.
Storing that last token per prefix gives the whole encoding by walking
back, lets text be appended without touching earlier entries, and confines
the work after an edit to the entries near it.

A token may end a prefix when it is compatible with the last token of the
shorter prefix before it: merging the bytes of the two tokens on their own
must give back exactly these two tokens.

Token ids are stored as little-endian unsigned 32-bit integers in a binary
column, the layout that training loaders map into memory.
"""

from __future__ import annotations

import base64
import hashlib
import os
from array import array

import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Where text is cut before the merges: contractions, words, numbers, symbols, white space.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_SPLIT = regex.compile(SPLIT_PATTERN)
# Per Python worker.  A full store of pieces becomes the older one, from which pieces
# that are met again are taken over, so frequent words stay known.
_REMEMBERED_PIECES = 250_000
_REMEMBERED_PAIRS = 500_000
# Lengths of the beginnings whose table entries are remembered.
_SHARED_BYTES = (5, 8)


class Vocabulary:
    """Tokens by rank, with the compatibility test between neighbouring tokens."""

    def __init__(self, rank_file: bytes):
        pairs = (line.split() for line in rank_file.splitlines() if line.strip())
        self.ids = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.tokens = {rank: token for token, rank in self.ids.items()}
        self.longest = max(map(len, self.ids))
        self.known_fits: dict[tuple[int, int], bool] = {}
        self._parts: dict[int, tuple[int, int] | None] = {}
        self._pieces: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}
        self._stems: dict[bytes, tuple[int, ...]] = {}

    def merge(self, data: bytes, until: int = 1) -> list[int]:
        """Plain byte-pair merging of a short string, lowest rank first, down to ``until`` tokens."""
        ids = self.ids
        parts = [data[i : i + 1] for i in range(len(data))]
        while len(parts) > until:
            ranked = [ids.get(a + b, 1 << 40) for a, b in zip(parts, parts[1:])]
            best = min(ranked)
            if best == 1 << 40:
                break
            at = ranked.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return [ids[p] for p in parts]

    def parts(self, token: int) -> tuple[int, int] | None:
        """The two tokens that merge into ``token`` last; None for a single byte."""
        if token not in self._parts:
            data = self.tokens[token]
            self._parts[token] = tuple(self.merge(data, 2)) if len(data) > 1 else None
        return self._parts[token]

    def fits(self, left: int, right: int) -> bool:
        """Whether ``right`` can follow ``left``; ``left`` -1 stands for the start.

        It can't if a merge across their border would have come before one of the
        merges inside them.  So both are taken apart again, latest merge first, and
        the tokens that then touch the border are looked up as a pair.
        """
        key = (left, right)
        known = self.known_fits.get(key)
        if known is None:
            if len(self.known_fits) >= _REMEMBERED_PAIRS:
                self.known_fits.clear()
            known = self.known_fits[key] = self._reachable(right) if left < 0 else self._stay_apart(left, right)
        return known

    def _reachable(self, token: int) -> bool:
        """Whether merging a token's own bytes gives it back."""
        return self.merge(self.tokens[token]) == [token]

    def _stay_apart(self, left: int, right: int) -> bool:
        if not self.fits(-1, right):
            return False
        ids, tokens, parts = self.ids, self.tokens, self.parts
        # Merges of this rank or later happen after the two border tokens are in place.
        until = 1 << 40
        while True:
            across = ids.get(tokens[left] + tokens[right])
            if across is not None and across < until:
                return False
            inner_left, inner_right = parts(left), parts(right)
            if inner_left is None and inner_right is None:
                return True
            # Of equal tokens the left one is merged first, so the right one is taken apart first.
            if inner_right is None or (inner_left is not None and left > right):
                until, left = left, inner_left[1]
            else:
                until, right = right + 1, inner_right[0]

    def encode_piece(self, piece: str) -> bytes:
        """Packed ids of one piece of the split pattern."""
        packed = self._pieces.get(piece) or self._older.get(piece)
        if packed is None:
            data = piece.encode("utf-8")
            whole = self.ids.get(data)
            packed = pack([whole] if whole is not None else self._table(data).ids())
        if len(self._pieces) >= _REMEMBERED_PIECES:
            self._pieces, self._older = {}, self._pieces
        self._pieces[piece] = packed
        return packed

    def _table(self, data: bytes) -> PrefixTable:
        """The table of one piece; pieces that begin alike share the entries of their beginning."""
        table = PrefixTable(self)
        for size in _SHARED_BYTES:
            stem = data[:size]
            known = self._stems.get(stem)
            if known is None:
                table.append(stem[len(table.data) :])
                if len(self._stems) >= _REMEMBERED_PIECES:
                    self._stems.clear()
                self._stems[stem] = tuple(table.last)
            else:
                table.data, table.last = stem, list(known)
        table.append(data[len(table.data) :])
        return table

    def encode(self, text: str) -> bytes:
        # A store retired within this text is still right, so one lookup table will do.
        known, encode = self._pieces, self.encode_piece
        return b"".join([known.get(p) or encode(p) for p in _SPLIT.findall(text)])

    def encode_appended(self, text: str, packed: bytes, added: str) -> bytes:
        """Encoding of ``text + added`` given the packed encoding of ``text``.

        Only the last pieces of ``text`` can change when more text follows, so
        everything before them is kept as it is.
        """
        ids = unpack(packed)
        kept, tail = len(ids), 0
        # A contraction such as 're spans up to three pieces of the shorter text.
        starts = [m.start() for m in _SPLIT.finditer(text, max(0, len(text) - 4096))]
        if len(starts) < 8:
            return self.encode(text + added)
        start = starts[-4]
        wanted = len(text[start:].encode("utf-8"))
        while tail < wanted:
            kept -= 1
            tail += len(self.tokens[ids[kept]])
        if tail != wanted:
            return self.encode(text + added)
        return packed[: 4 * kept] + self.encode(text[start:] + added)

    def decode(self, packed: bytes) -> bytes:
        tokens = self.tokens
        return b"".join([tokens[i] for i in unpack(packed)])


class PrefixTable:
    """The unique last token of every prefix of one byte string."""

    def __init__(self, vocabulary: Vocabulary, data: bytes = b""):
        self.vocabulary = vocabulary
        self.data = b""
        self.last: list[int] = []
        self.append(data)

    def _last_token(self, end: int) -> int:
        v, data, last = self.vocabulary, self.data, self.last
        ids, known = v.ids, v.known_fits
        for start in range(max(0, end - v.longest), end):
            piece = data[start:end]
            if piece in ids:
                pair = (last[start - 1] if start else -1, ids[piece])
                if known[pair] if pair in known else v.fits(*pair):
                    return pair[1]
        raise ValueError("the vocabulary lacks a single-byte token")

    def append(self, data: bytes) -> None:
        """Extend the string; entries of earlier prefixes stay as they are."""
        self.data = whole = self.data + data
        v, last = self.vocabulary, self.last
        # As _last_token, without a call for every byte.
        token_of, known, longest = v.ids.get, v.known_fits.get, v.longest
        for end in range(len(last) + 1, len(whole) + 1):
            for start in range(end - longest if end > longest else 0, end):
                token = token_of(whole[start:end])
                if token is not None:
                    before = last[start - 1] if start else -1
                    fits = known((before, token))
                    if fits or (fits is None and v.fits(before, token)):
                        last.append(token)
                        break
            else:
                raise ValueError("the vocabulary lacks a single-byte token")

    def replace(self, start: int, end: int, data: bytes) -> int:
        """Replace ``[start, end)``; returns how many entries were computed anew.

        An entry depends on no more than ``longest`` entries before it, so once
        that many in a row equal the old ones the rest of the old table holds.
        """
        old, moved = self.last, len(data) - (end - start)
        self.data = self.data[:start] + data + self.data[end:]
        self.last = old[:start]
        same = 0
        for at in range(start, len(self.data)):
            token = self._last_token(at + 1)
            self.last.append(token)
            same = same + 1 if at >= start + len(data) and old[at - moved] == token else 0
            if same == self.vocabulary.longest:
                self.last += old[at + 1 - moved :]
                return at + 1 - start
        return len(self.data) - start

    def ids(self) -> list[int]:
        """The encoding of the whole string."""
        out, end = [], len(self.data)
        while end:
            out.append(self.last[end - 1])
            end -= len(self.vocabulary.tokens[out[-1]])
        return out[::-1]


def pack(ids: list[int]) -> bytes:
    return array("I", ids).tobytes()


def unpack(packed: bytes) -> array:
    ids = array("I")
    ids.frombytes(packed)
    return ids


_LOADED: dict[str, Vocabulary] = {}


def _vocabulary(ranks: tuple[str, Broadcast]) -> Vocabulary:
    """The vocabulary of this Python worker, built once per rank file."""
    digest, rank_file = ranks
    if digest not in _LOADED:
        _LOADED.clear()
        _LOADED[digest] = Vocabulary(rank_file.value)
    return _LOADED[digest]


class Tokenizer:
    """Column functions that encode and decode with one rank file.

    The file (about 1 MB, fixed) is read where the session runs and broadcast.
    Null text counts as empty and gives an empty binary; a null id column
    decodes to empty bytes.
    """

    def __init__(self, spark: SparkSession, rank_file: str):
        with open(os.fspath(rank_file), "rb") as fh:
            data = fh.read()
        self._ranks = (hashlib.md5(data).hexdigest(), spark.sparkContext.broadcast(data))

    def encode(self, text: Column) -> Column:
        ranks = self._ranks

        @F.arrow_udf("binary")
        def encode_texts(texts: pa.Array) -> pa.Array:
            v = _vocabulary(ranks)
            return pa.array([v.encode(t.as_py() or "") for t in texts], pa.binary())

        return encode_texts(text)

    def encode_and_decode(self, text: Column) -> Column:
        """Struct of the ``ids`` of a text and the bytes ``decoded`` from them, in one pass."""
        ranks = self._ranks

        @F.arrow_udf("ids binary, decoded binary")
        def round_trip(texts: pa.Array) -> pa.Array:
            v = _vocabulary(ranks)
            ids = [v.encode(t.as_py() or "") for t in texts]
            columns = [pa.array(ids, pa.binary()), pa.array(map(v.decode, ids), pa.binary())]
            return pa.StructArray.from_arrays(columns, ["ids", "decoded"])

        return round_trip(text)

    def encode_appended(self, text: Column, ids: Column, added: Column) -> Column:
        """Ids of ``text`` followed by ``added``, reusing the stored ids of ``text``."""
        ranks = self._ranks

        @F.arrow_udf("binary")
        def encode_more(texts: pa.Array, packed: pa.Array, more: pa.Array) -> pa.Array:
            v = _vocabulary(ranks)
            rows = zip(texts.to_pylist(), packed.to_pylist(), more.to_pylist())
            return pa.array(
                [v.encode_appended(t or "", p or b"", m or "") for t, p, m in rows], pa.binary()
            )

        return encode_more(text, ids, added)

    def decode(self, ids: Column) -> Column:
        """Bytes of the text; cast to string for valid UTF-8."""
        ranks = self._ranks

        @F.arrow_udf("binary")
        def decode_ids(packed: pa.Array) -> pa.Array:
            v = _vocabulary(ranks)
            return pa.array([v.decode(p.as_py() or b"") for p in packed], pa.binary())

        return decode_ids(ids)

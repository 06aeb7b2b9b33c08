"""Byte-pair encoding and decoding of texts with a published vocabulary file.

The file is a tokenizer description in JSON: a BPE vocabulary with ranked merges over
byte-level symbols and a suffix on the last symbol of a word.  White space only separates
words, so a text is the sequence of its space-separated pieces, and each task encodes every
distinct piece once.

All new words of a batch are encoded together.  Short ones are rows of a matrix, and each
step applies the first merge of every row.  Long ones go through an index from merge ranks to
the positions where their pair stands.  The active ranks are applied in ascending order; each
merge updates the positions' neighbours and files the pairs that it creates under their own
ranks, so no word is scanned again.
"""

from __future__ import annotations

import heapq
import json
import os
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from chartlake.llm import textblocks as tb

FILE = "word_bpe_49k.json"
#: Distinct pieces that a task remembers.
REMEMBERED = 350_000
_CHUNK = 1 << 20
#: Widths in bytes of the matrices for short words.
_WIDTHS = (8, 16, 32)
#: Unicode's white space, which is what separates words.
_ASCII_SPACES = "\t-\r "
_SPACES = _ASCII_SPACES + "\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"


def tokenizer_file(path: str | None = None) -> str:
    """``path``, or the default vocabulary in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], FILE)


def _byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return [chr(b) if b in shown else chr(256 + hidden.index(b)) for b in range(256)]


class Codec:
    """Encoder and decoder of one vocabulary."""

    def __init__(self, description: str):
        spec = json.loads(description)
        model = spec["model"]
        vocab, suffix = model["vocab"], model["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = np.full(max([*vocab.values(), *self.special.values()]) + 1, "", object)
        for token, i in [*vocab.items(), *self.special.items()]:
            self.tokens[i] = token
        self.tokens = self.tokens.tolist()
        symbols = _byte_symbols()
        self.inner = np.array([vocab[s] for s in symbols], np.int64)
        self.last = np.array([vocab[s + suffix] for s in symbols], np.int64)
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.none = len(self.tokens)  # stands for no token
        self.size = self.none + 1
        keys = np.array([vocab[a] * self.size + vocab[b] for a, b in merges], np.int64)
        self.merged = np.array([vocab[a + b] for a, b in merges], np.int64)
        self.rank_of = np.argsort(keys, kind="stable")
        self.keys = keys[self.rank_of]
        pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.words = regex.compile(pattern.replace(r"[^\s", f"[^{_SPACES}"))
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.spaces = re.compile(f"[{_SPACES.removeprefix(_ASCII_SPACES)}]")
        self.known: dict[str, bytes] = {}

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merge rank of each pair, or -1."""
        key = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.rank_of[at], -1)

    def merge_short(self, words: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
        """The same as :meth:`merge` for words of at most ``width`` bytes."""
        data = np.frombuffer(b"".join(words), np.uint8)
        sizes = np.array([len(w) for w in words])
        ends = np.cumsum(sizes)
        column = np.arange(width + 1)
        ids = np.full((len(words), width + 1), self.none)
        ids[column < sizes[:, None]] = self.inner[data]
        ids[np.arange(len(words)), sizes - 1] = self.last[data[ends - 1]]
        # As unsigned numbers, pairs without a merge (-1) come last.
        ranks = np.full((len(words), width), -1).astype(np.uint32)
        pairs = column[:-1] < sizes[:, None] - 1
        ranks[pairs] = self._ranks(ids[:, :-1][pairs], ids[:, 1:][pairs]).astype(np.uint32)
        done, row = np.empty_like(ids), np.arange(len(words))
        while len(row):
            at = ranks.argmin(1)
            rank = ranks[np.arange(len(row)), at]
            more = rank < len(self.merged)
            if not more.all():
                done[row[~more]] = ids[~more]
                ids, ranks, row, at, rank = ids[more], ranks[more], row[more], at[more], rank[more]
            every, after = np.arange(len(row)), column[:-1] > at[:, None]
            np.copyto(ids[:, :-1], ids[:, 1:].copy(), where=after)
            np.copyto(ranks[:, :-1], ranks[:, 1:].copy(), where=after[:, :-1])
            ids[every, at] = self.merged[rank]
            ranks[every, at] = self._ranks(ids[every, at], ids[every, at + 1]).astype(np.uint32)
            left = np.flatnonzero(at)
            ranks[left, at[left] - 1] = self._ranks(ids[left, at[left] - 1], ids[left, at[left]]).astype(np.uint32)
        kept = done != self.none
        return done[kept], kept.sum(1)

    def merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of non-empty words, end to end, and the number of ids of each word."""
        data = np.frombuffer(b"".join(words), np.uint8)
        ends = np.cumsum([len(w) for w in words])
        ids = self.inner[data]
        ids[ends - 1] = self.last[data[ends - 1]]
        n = len(ids)
        after, before = np.arange(1, n + 1), np.arange(-1, n - 1)
        after[ends - 1] = n
        before[np.concatenate([[0], ends[:-1]])] = -1
        alive = np.ones(n + 1, bool)
        alive[n] = False

        index: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def file(positions: np.ndarray) -> None:
            """Put positions with a right neighbour under the rank of the pair that starts there."""
            ranks = self._ranks(ids[positions], ids[after[positions]])
            positions, ranks = positions[ranks >= 0], ranks[ranks >= 0]
            order = np.argsort(ranks, kind="stable")
            positions, ranks = positions[order], ranks[order]
            cuts = np.flatnonzero(np.diff(ranks, prepend=-1, append=-1)).tolist() if len(ranks) else []
            for lo, hi in zip(cuts[:-1], cuts[1:], strict=True):
                rank = int(ranks[lo])
                if rank not in index:
                    index[rank] = []
                    heapq.heappush(active, rank)
                index[rank].append(positions[lo:hi])

        file(np.flatnonzero(after[:n] < n))
        while active:
            rank = heapq.heappop(active)
            found = index.pop(rank)
            at = np.unique(np.concatenate(found)) if len(found) > 1 else found[0]
            at = at[alive[at] & (after[at] < n)]
            at = at[self._ranks(ids[at], ids[after[at]]) == rank]
            if not len(at):
                continue
            if ids[at[0]] == ids[after[at[0]]]:
                # Equal symbols in a row: pairs may overlap, the leftmost goes first.
                taken, keep = -1, []
                for p in np.sort(at).tolist():
                    if p != taken:
                        keep.append(p)
                        taken = int(after[p])
                    else:
                        taken = -1
                at = np.array(keep)
            gone = after[at]
            ids[at] = self.merged[rank]
            alive[gone] = False
            after[at] = after[gone]
            right = at[after[at] < n]
            before[after[right]] = right
            left = before[at]
            left = left[left >= 0]
            file(np.unique(np.concatenate([left, right])))
        alive = alive[:n]
        starts = np.concatenate([[0], ends[:-1]])
        return ids[alive], np.add.reduceat(alive.astype(np.int64), starts)

    def learn(self, pieces: set[str]) -> None:
        """Encode new space-free pieces of normalised text."""
        # A piece of letters only is one word.
        plain = set(filter(str.isalpha, pieces))
        mixed = list(pieces - plain)
        found = list(map(self.words.findall, mixed))
        words = np.array(list(plain.union(*found)), object)
        raw = np.array(list(map(str.encode, words)), object)
        widths = np.searchsorted(_WIDTHS, np.fromiter(map(len, raw), np.int64, len(raw)))
        coded: dict[str, bytes] = {}
        for i in np.unique(widths).tolist():
            at = widths == i
            ids, sizes = self.merge_short(raw[at].tolist(), _WIDTHS[i]) if i < len(_WIDTHS) else self.merge(raw[at].tolist())
            packed, ends = ids.astype("<u4").tobytes(), (np.cumsum(sizes) * 4).tolist()
            coded.update(zip(words[at].tolist(), map(packed.__getitem__, map(slice, [0, *ends[:-1]], ends)), strict=True))
        self.known.update((p, b"".join(map(coded.__getitem__, ws))) for p, ws in zip(mixed, found, strict=True))
        self.known.update((p, coded[p]) for p in plain)

    def plain(self, text: str) -> str:
        """A text in composed, lower-case form, with white space of ASCII only."""
        if text.isascii():
            return text.lower()
        # Characters are lowered one by one: a final sigma has no form of its own.
        return self.spaces.sub(" ", unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())

    def encode_plain(self, texts: list[str]) -> list[bytes]:
        """Ids of texts that :meth:`plain` gave, each distinct piece looked up once."""
        split = pc.ascii_split_whitespace(pa.array(texts, pa.string()))
        found = split.values.dictionary_encode()
        pieces = found.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.known) > REMEMBERED:
            self.known.clear()
        self.learn(set(pieces).difference(self.known))
        coded = list(map(self.known.__getitem__, pieces))
        sizes = np.fromiter(map(len, coded), np.int64, len(coded)) // 4
        order = found.indices.to_numpy()
        n = sizes[order]
        ends = np.concatenate([[0], np.cumsum(n)])
        at = np.repeat((np.cumsum(sizes) - sizes)[order] - ends[:-1], n) + np.arange(ends[-1])
        packed = np.frombuffer(b"".join(coded), "<u4")[at].tobytes()
        cuts = (ends[split.offsets.to_numpy()] * 4).tolist()
        return [packed[lo:hi] for lo, hi in zip(cuts[:-1], cuts[1:], strict=True)]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        split = [self.split_special.split(text) if "<" in text else [text] for text in texts]
        ids = iter(self.encode_plain([self.plain(p) for parts in split for p in parts[::2]]))
        return [b"".join([self.special[part].to_bytes(4, "little") if i % 2 else next(ids)
                          for i, part in enumerate(parts)]) for parts in split]

    def decode(self, ids: bytes) -> str:
        """The tokens of the ids, special ones too, with a space between each two."""
        return " ".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def _description(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


@lru_cache(1)
def _codec(description: str) -> Codec:
    """One codec per worker process, which keeps what it has encoded for later tasks."""
    return Codec(description)


def encode(docs: DataFrame, path: str | None = None, decoded: bool = False) -> DataFrame:
    """Token ids of every text.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored, and every row, repeated
    ones and those with a null id included, gives one row.  A null text counts as empty and
    an empty text has no ids.  ``path`` names the vocabulary file, which only the calling
    process reads.

    Output: ``doc_id``, ``n_tokens``, ``ids`` (little-endian unsigned 32-bit integers).  With
    ``decoded`` the text that :func:`decode` gives is added at once, so that a task needs one
    Python worker instead of two.
    """
    description = docs.sparkSession.sparkContext.broadcast(_description(tokenizer_file(path)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(description.value)
        for batch in batches:
            for at, data, offsets in tb.chunks(batch.column("text"), _CHUNK):
                raw = data.tobytes()
                ids = codec.encode([raw[a:b].decode() for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)])
                columns = {"doc_id": batch.column("doc_id").slice(at, len(ids)),
                           "n_tokens": pa.array([len(x) // 4 for x in ids], pa.int64()), "ids": pa.array(ids, pa.binary())}
                if decoded:
                    columns["decoded"] = pa.array(map(codec.decode, ids), pa.string())
                yield pa.RecordBatch.from_pydict(columns)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(tb.lean(run), f"doc_id {kind}, n_tokens long, ids binary" + ", decoded string" * decoded)


def decode(encoded: DataFrame, path: str | None = None) -> DataFrame:
    """Add ``decoded``, the text of the tokens in ``ids``, to the rows of :func:`encode`.

    The vocabulary has no rule for joining tokens, so they stand with single spaces between
    them.  Null ids count as none.
    """
    description = encoded.sparkSession.sparkContext.broadcast(_description(tokenizer_file(path)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(description.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                texts = [codec.decode(x.as_py() or b"") for x in part.column("ids")]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())],
                                                 names=[*part.schema.names, "decoded"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(tb.lean(run), f"{fields}, decoded string")

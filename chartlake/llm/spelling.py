"""Group spelling variants: words one edit apart, found with PartEnum signatures.

A word's letters, with repeats, are a binary vector: one place for "has an e", one for "has a
second e" and so on.  One replaced character changes two places, one inserted character one.
The places are dealt to a few groups by letter.  Two changes touch at most two groups, so the
words agree on all others: each choice of groups to leave out gives a signature, and words an
edit apart share one of them.  An edit also leaves the first or the second half of a word as it
is, so each signature comes with either half.  Words with equal signatures are joined, and the
join keeps the pairs whose edit distance is one.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.llm.textblocks import mix
from chartlake.session import checkpoint_root

#: Groups of letters.  More groups make more signatures that fewer words share.
GROUPS = 3
#: Letters from frequent to rare, dealt to the groups in turn; others go by their code.
_FREQUENT = "etaoinshrdlcumwfgypbvkxjqz"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_STEP = np.uint64(0x9E3779B97F4A7C15)
#: What a signature is for: words of one length, or the shorter or longer of two words.
_SAME, _SHORT, _LONG = 0, 1, 2


def word_occurrences(docs: DataFrame, min_length: int = 1) -> DataFrame:
    """One row for each word of each text: ``doc_id``, ``word``.

    A word is a maximal run of Latin letters (ASCII and U+00C0 to U+00FF) of ``min_length`` or
    more; only ``A-Z`` are lower-cased.  A null text has none; repeated rows count each.
    """
    runs = F.regexp_extract_all("text", F.lit(f"[A-Za-zÀ-ÿ]{{{min_length},}}"), F.lit(0))
    word = F.when(F.col("word").rlike("[A-Z]"), F.translate("word", _UPPER, _LOWER)).otherwise(F.col("word"))
    return docs.select("doc_id", F.explode(runs).alias("word")).select("doc_id", word.alias("word"))


def _group(codes: np.ndarray) -> np.ndarray:
    table = np.arange(max(int(codes.max(initial=0)) + 1, 128)) % GROUPS
    table[[ord(c) for c in _FREQUENT]] = np.arange(len(_FREQUENT)) % GROUPS
    return table[codes]


def _signatures(words: list[str]) -> Iterator[tuple[int, np.ndarray]]:
    """All signatures of non-empty words, one array for each kind of signature, with its role."""
    length = np.array([len(w) for w in words])
    codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64)
    begin = np.cumsum(length) - length
    letters, group = mix(codes.astype(np.uint64) + np.uint64(1)), _group(codes)
    sums = [np.add.reduceat(np.where(group == g, letters, np.uint64(0)), begin) for g in range(GROUPS)]
    total = sum(sums)
    # Prefix sums of place-weighted letters: the difference of two is one hash of what lies between.
    place = (np.arange(len(codes)) - np.repeat(begin, length)).astype(np.uint64)
    running = np.concatenate([np.zeros(1, np.uint64), np.cumsum(letters * mix(place), dtype=np.uint64)])
    backward = (np.repeat(length, length) - place.astype(np.int64)).astype(np.uint64)
    trailing = np.concatenate([np.zeros(1, np.uint64), np.cumsum(letters * mix(backward), dtype=np.uint64)])

    for role, shorter, changes in ((_SAME, length, 2), (_SHORT, length, 1), (_LONG, length - 1, 1)):
        half = shorter // 2
        halves = (running[begin + half] - running[begin],
                  trailing[begin + length] - trailing[begin + length - (shorter - half)])
        for left_out in combinations(range(GROUPS), changes):
            kept = total - sum(sums[g] for g in left_out)
            kind = np.uint64(hash((changes, left_out)) % (1 << 32))
            for side, text in enumerate(halves):
                yield role, mix(mix(mix(kept + kind) + text * _STEP + np.uint64(side)) + shorter.astype(np.uint64))


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each word with each of its signatures."""
    for batch in batches:
        for at in range(0, batch.num_rows, 5000):
            part = batch.slice(at, 5000)
            for role, signature in _signatures(part.column("word").to_pylist()):
                yield pa.RecordBatch.from_arrays([pa.array(signature.view(np.int64)), pa.array(np.full(len(signature), role, np.int8)),
                                                  part.column("word"), part.column("n")], names=["signature", "role", "word", "n"])


def near_words(words: DataFrame) -> DataFrame:
    """Every pair of distinct words that differ by one inserted, deleted or replaced character.

    ``words`` has distinct, non-empty ``word`` and a count ``n``.  Output: ``word``, ``n``,
    ``near``, ``near_n``, both ways round; a pair may come up to ``GROUPS`` times.
    """
    signed = words.select("word", F.col("n").cast("long")).mapInArrow(_signed, "signature long, role byte, word string, n long")
    a, b = signed.where(F.col("role") != _LONG).alias("a"), signed.where(F.col("role") != _SHORT).alias("b")
    fitting = F.when(F.col("a.role") == _SAME, (F.col("b.role") == _SAME) & (F.col("a.word") < F.col("b.word"))).otherwise(F.col("b.role") == _LONG)
    pairs = a.join(b, (F.col("a.signature") == F.col("b.signature")) & fitting & (F.levenshtein("a.word", "b.word", 1) == 1))
    sides = [F.struct(F.col(f"{x}.word").alias("word"), F.col(f"{x}.n").alias("n"), F.col(f"{y}.word").alias("near"),
                      F.col(f"{y}.n").alias("near_n")) for x, y in ("ab", "ba")]
    return pairs.select(F.explode(F.array(*sides)).alias("p")).select("p.*")


def _roots(forms: DataFrame, links: int) -> DataFrame:
    """Follow ``word`` to ``form`` to its form and so on, up to ``links`` times, doubling the way
    that each round covers: ``word``, ``root``."""
    roots = forms.select("word", F.col("form").alias("root"))
    for _ in range((links - 1).bit_length()):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("beyond"))
        roots = roots.join(further, "root", "left").select("word", F.coalesce("beyond", "root").alias("root")).checkpoint()
    return roots


def group_variants(occurrences: DataFrame, min_length: int = 7, min_count: int = 2, times: int = 10) -> DataFrame:
    """Trace each word to the spelling that it is probably a variant of.

    ``occurrences`` has one row for each occurrence of a ``word``; other columns, and null or
    empty words, are ignored.  Words of fewer than ``min_length`` characters or ``min_count``
    occurrences are left out.  A word's form is its most frequent near word (of equal ones the
    first in code-point order) if that is at least ``times`` as frequent, otherwise null; ``times``
    must be above 1.  Its root is where following forms ends, the word itself if it has none.

    Output, one row for each word: ``word``, ``form``, ``root``, ``n`` (occurrences), ``n_near``
    (near words), ``form_n`` (the form's occurrences).
    """
    checkpoint_root(occurrences.sparkSession)
    words = (occurrences.where(F.char_length("word") >= max(min_length, 1)).groupBy("word")
             .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count).checkpoint())
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word")))
    near = near_words(words).groupBy("word").agg(F.count_distinct("near").alias("n_near"), best.alias("best"))
    frequent = -F.col("best.n") >= times * F.col("n")
    known = words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(frequent, F.col("best.word")).alias("form"), F.when(frequent, -F.col("best.n")).alias("form_n")).checkpoint()

    # Counts grow by ``times`` with every link, so the most frequent word bounds their number.
    top, links = known.agg(F.max("n")).first()[0] or 0, 1
    while top >= min_count * times ** (links + 1):
        links += 1
    roots = _roots(known.where(F.col("form").isNotNull()), links)
    return known.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

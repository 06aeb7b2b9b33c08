"""Quality classifier: regularised quadratic discriminant analysis over text statistics.

Each text becomes a short vector of counts and shares, transformed towards a bell shape.
Each class has its own mean and covariance, shrunk towards its diagonal; a text's score is
the prior odds times the ratio of the two normal densities, whose Mahalanobis distances
come from the covariances' Cholesky factors, computed once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.llm import textblocks as tb
from chartlake.session import checkpoint_root

#: Labelled rows that a model is fitted on at most, chosen by a hash of their statistics.
TRAINING_ROWS = 40_000
SHRINKAGE = 0.05

_KINDS = np.zeros(256, np.int64)  # 0: other symbols
for _kind, _chars in enumerate(("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789",
                                " ", "\t\n\r\v\f", ".,;:?'\"()-"), 1):
    _KINDS[[ord(c) for c in _chars]] = _kind
_KINDS[128:] = 7
_N_KINDS = 8


def statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of transformed statistics per text."""
    docs = len(offsets) - 1
    sizes = np.diff(offsets)
    doc_of = np.repeat(np.arange(docs), sizes)
    kinds = np.bincount(doc_of * _N_KINDS + _KINDS[data], minlength=docs * _N_KINDS).reshape(docs, _N_KINDS)
    starts, first = tb.word_starts(data, offsets)
    words, first = tb.word_hashes(data, offsets)
    n = np.diff(first)
    owner = np.repeat(np.arange(docs), n)
    per_doc = lambda flags: np.bincount(owner[flags], minlength=docs)
    same = np.zeros(len(words), bool)
    same[1:] = (words[1:] == words[:-1]) & (owner[1:] == owner[:-1])
    order = np.lexsort((words, owner))
    new = np.ones(len(words), bool)
    new[1:] = (words[order][1:] != words[order][:-1]) | (owner[order][1:] != owner[order][:-1])
    distinct = np.bincount(owner[order][new], minlength=docs)
    span = np.diff(np.append(starts, len(data)))
    # Shares start from those of ordinary prose, as if some of it stood before each text, so
    # that a few words are no evidence.
    share = lambda part, whole, usual, weight: np.sqrt((part + usual * weight) / (whole + weight))
    letters = kinds[:, 1] + kinds[:, 2] + kinds[:, 7]
    return np.column_stack([
        np.log((sizes + 6 * 20) / (n + 20)),
        share(kinds[:, 0], sizes, 0.002, 200), share(kinds[:, 2], letters, 0.03, 200),
        share(kinds[:, 3], sizes, 0.005, 200), share(kinds[:, 6], sizes, 0.025, 200),
        share(kinds[:, 5], n, 0.01, 40), share(kinds[:, 7], sizes, 0.02, 200),
        share(distinct, n, 0.7, 40), share(per_doc(same), n, 0.005, 40),
        share(per_doc(span <= 4), n, 0.4, 40), share(per_doc(span >= 12), n, 0.1, 40),
    ])


N_STATISTICS = 11


@dataclass(frozen=True)
class Discriminant:
    """Two normal densities and the log of their prior odds."""
    centre: np.ndarray
    scale: np.ndarray
    means: tuple[np.ndarray, np.ndarray]
    factors: tuple[np.ndarray, np.ndarray]
    log_odds: float

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray, shrinkage: float = SHRINKAGE) -> Discriminant:
        """Fit on rows ``x`` with labels 0 and 1; with a class missing, every score is the prior."""
        width = x.shape[1]
        centre, scale = (x.mean(0), x.std(0) + 1e-6) if len(x) else (np.zeros(width), np.ones(width))
        z = (x - centre) / scale
        means, factors = [], []
        for label in (0, 1):
            own = z[y == label] if (y == 0).any() and (y == 1).any() else np.zeros((2, width))
            covariance = np.cov(own, rowvar=False, bias=True)
            diagonal = np.diag(np.diag(covariance)) * 0.5 + np.eye(width) * max(np.trace(covariance) / width, 1e-3) * 0.5
            means.append(own.mean(0))
            factors.append(np.linalg.inv(np.linalg.cholesky((1 - shrinkage) * covariance + shrinkage * diagonal)))
        return cls(centre, scale, tuple(means), tuple(factors), float(np.log((y == 1).sum() + 1) - np.log((y == 0).sum() + 1)))

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row."""
        z = (x - self.centre) / self.scale
        logs = [np.log(np.diag(f)).sum() - 0.5 * (((z - m) @ f.T) ** 2).sum(1)
                for m, f in zip(self.means, self.factors, strict=True)]
        return 1 / (1 + np.exp(np.clip(logs[0] - logs[1] - self.log_odds, -50, 50)))


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, data, offsets in tb.chunks(batch.column("text")):
            x = statistics(data, offsets)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(at, len(x)), batch.column("row_key").slice(at, len(x)),
                 pa.FixedSizeListArray.from_arrays(pa.array(x.ravel()), x.shape[1]).cast(pa.list_(pa.float64()))],
                names=["doc_id", "row_key", "x"])


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Probability that each text is of good quality.

    ``docs`` has ``doc_id`` and ``text``; ``labels`` has ``doc_id`` and ``quality`` (0 or 1;
    others are ignored) and holds only what the model may learn from.  At most
    ``TRAINING_ROWS`` labelled rows are used.  Every row of ``docs`` gets a score; null texts
    count as empty.  Without labels of both kinds all scores are one half or the prior.

    Output: ``doc_id``, ``row_key`` (a hash of id and text, to find the row again), ``score``.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    kind = docs.schema["doc_id"].dataType.simpleString()
    measured = (docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row_key"))
                .mapInArrow(tb.lean(_measure), f"doc_id {kind}, row_key long, x array<double>").checkpoint())
    known = labels.where("quality in (0, 1)").select("doc_id", F.col("quality").cast("int").alias("y"))
    # Rows are drawn by a hash.  A first cut at about the right hash keeps tasks from each sending
    # that many rows to be merged.
    draw = F.xxhash64("row_key")
    share = 1.1 * TRAINING_ROWS / max(known.count(), 1)
    drawn = measured.join(known, "doc_id").where(draw < int(share * 2**64) - 2**63 if share < 1 else F.lit(True))
    rows = drawn.orderBy(draw).limit(TRAINING_ROWS).select("x", "y").toPandas()
    x = np.array(rows["x"].tolist(), float).reshape(-1, N_STATISTICS)
    model = Discriminant.fit(x, rows["y"].to_numpy(int))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column("x").flatten().to_numpy().reshape(-1, N_STATISTICS)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("row_key"), pa.array(model.score(x))],
                                             names=["doc_id", "row_key", "score"])

    return measured.mapInArrow(run, f"doc_id {kind}, row_key long, score double")

"""Toxicity: a bidirectional gated recurrent network with attention pooling, in numpy.

A text is read in overlapping windows of words.  Each word enters the network with what its
spelling and the word itself say about toxicity: the log odds of the word and of its runs of
four and of five characters, counted over labelled texts.  Two gated recurrent passes read
the window forwards and backwards, attention weighs their states, and one output tells the
window's log odds.  A text is as toxic as its most toxic window.

Labels belong to whole texts.  The network is trained on the window of each toxic text whose
words are the most suspicious, and on suspicious and random windows of the others.  A text's
own label never enters the odds that it is trained with.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.llm import textblocks as tb

WIDTH, STRIDE = 16, 8
HIDDEN = 8
#: Labelled texts that a model is fitted on at most, of each label and by length.
TRAINING_TEXTS = {1: 2000, 0: 3000}
TRAINING_CHARS = 30_000
FOLDS = 5
_WORD_BITS, _GRAM_BITS, _GRAMS = 18, 17, (4, 5)
_CHUNK = 2 << 20


def _slots(data: np.ndarray, offsets: np.ndarray):
    """Table slots of all words and character runs: words, first word of each text, and per
    run length the slots by byte with the bytes where each word's runs begin."""
    # A space before each text, so that its first word has a boundary too.
    data = np.insert(tb.LOWER[tb.PLAIN[data]], offsets[:-1], 32)
    offsets = offsets + np.arange(len(offsets))
    offsets[-1] = len(data)
    words, first = tb.word_hashes(data, offsets)
    starts, _ = tb.word_starts(data, offsets)
    inside = ~tb.SPACE[data]
    runs = []
    for n in _GRAMS:
        size = max(len(data) - n + 1, 0)
        packed = np.zeros(size, np.uint64)
        whole = np.ones(size, bool)
        for j in range(n):
            packed = packed << np.uint64(8) | data[j:j + size]
            if j:
                whole &= inside[j:j + size]
        slot = (packed * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _GRAM_BITS)
        runs.append(np.where(whole, slot.astype(np.int32) + 1, 0))  # slot 0: no run
    return (words >> np.uint64(64 - _WORD_BITS)).astype(np.int64), first, starts - 1, runs


def _inputs(slots, tables: list[np.ndarray]) -> np.ndarray:
    """One row per word: its odds and the highest odds of its runs; and a last row of zeros."""
    words, _, begin, runs = slots
    out = np.zeros((len(words) + 1, 1 + len(runs)), np.float32)
    out[:-1, 0] = tables[0][words]
    for k, (run, table) in enumerate(zip(runs, tables[1:], strict=True), 1):
        odds = table[run]
        if len(words):
            at = np.minimum(begin, max(len(odds) - 1, 0))
            out[:-1, k] = np.maximum.reduceat(odds, at) if len(odds) else 0
    return out


def _windows(first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word rows of all windows, and each text's first window; past a text's end stands the last row."""
    n = np.diff(first)
    count = np.maximum(1, -(-(n - WIDTH + STRIDE) // STRIDE))
    begins = np.cumsum(np.concatenate([[0], count]))
    text = np.repeat(np.arange(len(n)), count)
    start = (np.arange(begins[-1]) - begins[:-1][text]) * STRIDE
    place = start[:, None] + np.arange(WIDTH)
    return np.where(place < n[text][:, None], first[:-1][text][:, None] + place, first[-1]), begins[:-1]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


class Network:
    """Two gated recurrent passes, attention pooling and one output."""

    def __init__(self, inputs: int, hidden: int = HIDDEN, seed: int = 5):
        rng = np.random.default_rng(seed)
        draw = lambda *shape: (rng.normal(size=shape) / np.sqrt(shape[0])).astype(np.float32)
        self.p = {"v": draw(2 * hidden), "w": draw(2 * hidden), "b": np.zeros(1, np.float32)}
        for way in "fb":
            self.p |= {f"x{way}": draw(inputs, 3 * hidden), f"h{way}": draw(hidden, 3 * hidden),
                       f"c{way}": np.zeros(3 * hidden, np.float32)}

    def _pass(self, x: np.ndarray, way: str):
        size = self.p[f"h{way}"].shape[0]
        h = np.zeros((x.shape[1], size), x.dtype)
        states, kept = np.empty((len(x), *h.shape), x.dtype), []
        for t in range(len(x)) if way == "f" else range(len(x) - 1, -1, -1):
            a, g = x[t] @ self.p[f"x{way}"] + self.p[f"c{way}"], h @ self.p[f"h{way}"]
            gates = _sigmoid(a[:, :2 * size] + g[:, :2 * size])
            z, r = gates[:, :size], gates[:, size:]
            new = np.tanh(a[:, 2 * size:] + r * g[:, 2 * size:])
            kept.append((t, h, z, r, new, g[:, 2 * size:]))
            h = new + z * (h - new)
            states[t] = h
        return states, kept

    def logits(self, x: np.ndarray, keep: bool = False):
        """Log odds of windows; ``x`` is (steps, windows, inputs)."""
        forward, f = self._pass(x, "f")
        backward, b = self._pass(x, "b")
        states = np.concatenate([forward, backward], 2)
        weights = states @ self.p["v"]
        weights = np.exp(weights - weights.max(0))
        weights /= weights.sum(0)
        pooled = np.einsum("tnh,tn->nh", states, weights)
        out = pooled @ self.p["w"] + self.p["b"]
        return (out, (x, states, weights, pooled, {"f": f, "b": b})) if keep else out

    def gradients(self, d_out: np.ndarray, kept) -> dict[str, np.ndarray]:
        """Gradients of a loss whose derivative by the log odds is ``d_out``."""
        x, states, weights, pooled, passes = kept
        grad = {k: np.zeros_like(v) for k, v in self.p.items()}
        grad["w"], grad["b"] = pooled.T @ d_out, d_out.sum(keepdims=True)
        d_pooled = d_out[:, None] * self.p["w"]
        d_weights = weights * (np.einsum("tnh,nh->tn", states, d_pooled) - (pooled * d_pooled).sum(1))
        grad["v"] = np.einsum("tnh,tn->h", states, d_weights)
        d_states = weights[:, :, None] * d_pooled + d_weights[:, :, None] * self.p["v"]
        size = self.p["hf"].shape[0]
        for way, own in (("f", d_states[:, :, :size]), ("b", d_states[:, :, size:])):
            later = np.zeros_like(own[0])
            for t, h, z, r, new, g in reversed(passes[way]):
                d = own[t] + later
                d_new = d * (1 - z) * (1 - new * new)
                d_z = d * (h - new) * z * (1 - z)
                d_r = d_new * g * r * (1 - r)
                d_a = np.concatenate([d_z, d_r, d_new], 1)
                d_g = np.concatenate([d_z, d_r, d_new * r], 1)
                grad[f"x{way}"] += x[t].T @ d_a
                grad[f"c{way}"] += d_a.sum(0)
                grad[f"h{way}"] += h.T @ d_g
                later = d * z + d_g @ self.p[f"h{way}"].T
        return grad

    def train(self, x: np.ndarray, y: np.ndarray, epochs: int = 12, batch: int = 256, rate: float = 0.01, seed: int = 3) -> None:
        """Minimise the logistic loss with Adam; both labels weigh the same in total."""
        rng = np.random.default_rng(seed)
        weight = np.where(y == 1, 0.5 / max((y == 1).mean(), 1e-9), 0.5 / max((y == 0).mean(), 1e-9)).astype(np.float32)
        one, two, step = {k: 0.0 for k in self.p}, {k: 0.0 for k in self.p}, 0
        for _ in range(epochs):
            order = rng.permutation(len(y))
            for at in range(0, len(y), batch):
                own = order[at:at + batch]
                out, kept = self.logits(x[:, own], keep=True)
                grad = self.gradients(((_sigmoid(out) - y[own]) * weight[own] / len(own)).astype(np.float32), kept)
                step += 1
                for k, g in grad.items():
                    one[k] = 0.9 * one[k] + 0.1 * g
                    two[k] = 0.999 * two[k] + 0.001 * g * g
                    self.p[k] = (self.p[k] - rate * (one[k] / (1 - 0.9 ** step))
                                 / (np.sqrt(two[k] / (1 - 0.999 ** step)) + 1e-8)).astype(np.float32)


@dataclass
class Model:
    """Odds tables, the network, and the line from a text's highest window to its log odds."""
    tables: list[np.ndarray]
    network: Network | None
    slope: float
    level: float

    def highest(self, inputs: np.ndarray, first: np.ndarray) -> np.ndarray:
        """The log odds of each text's most toxic window."""
        rows, begins = _windows(first)
        out = np.concatenate([self.network.logits(inputs[rows[at:at + 16384].T]) for at in range(0, len(rows), 16384)])
        return np.maximum.reduceat(out, begins)

    def score(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        if self.network is None:
            return np.full(len(offsets) - 1, _sigmoid(np.float64(self.level)))
        slots = _slots(data, offsets)
        return _sigmoid(self.slope * self.highest(_inputs(slots, self.tables), slots[1]).astype(float) + self.level)


def _odds(toxic: np.ndarray, clean: np.ndarray, share: float, weight: float = 4.0) -> np.ndarray:
    """Log odds of each slot beyond those of all texts; few texts say little."""
    p = (toxic + weight * share) / (toxic + clean + weight)
    return np.clip(np.log(p / (1 - p)) - np.log(share / (1 - share)), -2, 6).astype(np.float32)


def fit(texts: list[str], toxic: np.ndarray, share: float) -> Model:
    """Fit a model; ``share`` is the share of toxic texts where it will be used."""
    if not (toxic == 1).any() or not (toxic == 0).any():
        return Model([], None, 0.0, 4.0 if (toxic == 1).any() else -4.0)
    fold = np.arange(len(texts)) % FOLDS
    slots = []
    for text in texts:
        (_, data, offsets), = tb.chunks(pa.array([text]), 1 << 40)
        slots.append(_slots(data, offsets))
    sizes = [1 << _WORD_BITS] + [(1 << _GRAM_BITS) + 1] * len(_GRAMS)
    counts = [np.zeros((FOLDS, 2, size), np.float32) for size in sizes]
    for s, y, f in zip(slots, toxic.tolist(), fold.tolist(), strict=True):
        for table, own in zip(counts, (s[0], *s[3]), strict=True):
            table[f, y, np.unique(own)] += 1
    mean = float((toxic == 1).mean())

    def tables(without: int | None) -> list[np.ndarray]:
        out = []
        for k, table in enumerate(counts):
            total = table.sum(0) if without is None else table.sum(0) - table[without]
            out.append(_odds(total[1], total[0], mean))
            if k:
                out[k][0] = 0
        return out

    rng = np.random.default_rng(11)
    folded = [tables(f) for f in range(FOLDS)]
    inputs = [_inputs(s, folded[f]) for s, f in zip(slots, fold.tolist(), strict=True)]
    x, labels = [], []
    for s, own, y in zip(slots, inputs, toxic.tolist(), strict=True):
        rows, _ = _windows(s[1])
        suspicion = own[rows].sum(2).max(1)
        chosen = [int(suspicion.argmax())] if y else [int(suspicion.argmax()), *rng.integers(0, len(rows), 2).tolist()]
        x.append(own[rows[chosen]])
        labels += [y] * len(chosen)
    network = Network(len(sizes))
    network.train(np.ascontiguousarray(np.concatenate(x).transpose(1, 0, 2)), np.array(labels, np.float32))

    model = Model(tables(None), network, 1.0, 0.0)
    top = np.array([model.highest(own, s[1])[0] for s, own in zip(slots, inputs, strict=True)], float)
    # A logistic line from the highest window to the text's label, at the real share of toxic texts.
    weight = np.where(toxic == 1, share / mean, (1 - share) / (1 - mean))
    line = np.zeros(2)
    terms = np.stack([top, np.ones_like(top)], 1)
    for _ in range(50):
        p = _sigmoid(terms @ line)
        hessian = (terms * (weight * p * (1 - p))[:, None]).T @ terms + np.eye(2) * 0.1
        line -= np.linalg.solve(hessian, terms.T @ (weight * (p - toxic)) + 0.1 * line)
    model.slope, model.level = float(line[0]), float(line[1])
    return model


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Probability that each text is toxic.

    ``docs`` has ``doc_id`` and ``text``; ``labels`` has ``doc_id`` and ``toxic`` (0 or 1;
    others are ignored) and holds only what the model may learn from.  At most
    ``TRAINING_TEXTS`` texts of each label and of up to ``TRAINING_CHARS`` characters are
    learned from; every text is scored whole.  Null texts count as empty.  If one label is
    missing, all texts get the same score.

    Output: ``doc_id``, ``score``.
    """
    known = labels.where("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    totals = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    chosen = None
    for label, most in TRAINING_TEXTS.items():
        part = known.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
        chosen = part if chosen is None else chosen.unionByName(part)
    # The chosen labels are few by TRAINING_TEXTS, so they go to the texts.
    rows = (docs.select("doc_id", "text").where(F.length("text") <= TRAINING_CHARS).join(F.broadcast(chosen), "doc_id")
            .select("doc_id", "text", "toxic").toPandas().sort_values(["doc_id", "text"]))
    share = (totals.get(1, 0) + 0.5) / (sum(totals.values()) + 1)
    model = docs.sparkSession.sparkContext.broadcast(fit(rows["text"].tolist(), rows["toxic"].to_numpy(int), share))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, data, offsets in tb.chunks(batch.column("text"), _CHUNK):
                score = model.value.score(data, offsets)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(at, len(score)), pa.array(score)],
                                                 names=["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, score double")

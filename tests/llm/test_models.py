import random

import numpy as np
import pyarrow as pa

from chartlake.llm import fingerprints, quality, toxicity


def test_network_gradients():
    net = toxicity.Network(3, 4)
    net.p = {k: v.astype(float) for k, v in net.p.items()}
    rng = np.random.default_rng(0)
    x, y = rng.normal(size=(5, 6, 3)), rng.integers(0, 2, 6)
    loss = lambda: np.log1p(np.exp(net.logits(x))).sum() - y @ net.logits(x)
    out, kept = net.logits(x, keep=True)
    for name, gradient in net.gradients(toxicity._sigmoid(out) - y, kept).items():
        weights = net.p[name].reshape(-1)
        for i in range(len(weights)):
            weights[i] += 1e-5
            up = loss()
            weights[i] -= 2e-5
            down = loss()
            weights[i] += 1e-5
            assert abs((up - down) / 2e-5 - gradient.reshape(-1)[i]) < 1e-6


def _corpus(rng, n):
    """Made-up texts: some hold an insult, some are shouted."""
    rows, labels = [], []
    for i in range(n):
        words = ["".join(rng.choice("aeiou") + rng.choice("bdlmnrst") for _ in range(rng.randrange(1, 4))) for _ in range(60)]
        toxic, good = rng.random() < 0.3, rng.random() < 0.7
        if toxic:
            words[rng.randrange(60)] = "zwork" + rng.choice(["el", "ok", "ib"])
        text = " ".join(words)
        rows.append((i, text if good else text.upper() + "!!"))
        labels.append((i, int(good), int(toxic)))
    return rows, labels


def test_models_tell_held_out_texts_apart(spark, docs):
    rows, labels = _corpus(random.Random(2), 500)
    known = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    for score, column in ((toxicity.score_toxicity, 2), (quality.score_quality, 1)):
        found = {r.doc_id: r.score for r in score(docs(rows), known.where("doc_id >= 150")).collect()}
        assert np.mean([(found[row[0]] >= 0.5) == row[column] for row in labels[:150]]) > 0.95


def test_odd_rows(spark, docs, odd):
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    some = spark.createDataFrame([(1, 1, 0), (3, 0, 1), (5, None, None)], "doc_id long, quality int, toxic int")
    for score in (toxicity.score_toxicity, quality.score_quality):
        for labels in (none, some):
            assert all(0 <= r.score <= 1 for r in score(odd, labels).collect())
        assert score(docs([]), some).count() == 0


def test_fingerprints_follow_edits(docs):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(300)]
    texts = [" ".join(rng.sample(words, 80)) for _ in range(40)]
    rows = docs([(i, t) for i, t in enumerate(texts)])
    terms = fingerprints.lexicon(rows, (0.01, 0.9))
    pairs = rows.sparkSession.createDataFrame(
        [(t, " ".join(t.split()[8:]), texts[i - 1], " ".join(reversed(t.split()))) for i, t in enumerate(texts)],
        "text string, edited string, other string, reordered string")
    told = fingerprints.fingerprint(pairs, {"text": "a", "edited": "b", "other": "c", "reordered": "d"}, terms)
    found = fingerprints.compare(told, {"near": ("a", "b"), "far": ("a", "c"), "same": ("a", "d")}).toPandas()
    assert (found["near"] > found["far"]).mean() > 0.9 and (found["same"] == 1).all()


def test_fingerprints_of_odd_rows(docs, odd):
    terms = fingerprints.lexicon(odd)
    found = fingerprints.fingerprint(odd, {"text": "print"}, terms).collect()
    assert len({r["print"] for r in found if not (r.text or "").strip()}) == 1
    assert len(fingerprints.lexicon(docs([]))) == 0


def test_a_task_sends_each_term_once(monkeypatch):
    monkeypatch.setattr(fingerprints, "_COUNTED", 10)
    batches = [pa.record_batch({"text": ["a b c d", "a b"]})] * 8
    found = pa.Table.from_batches(fingerprints._frequencies(4)(iter(batches)))
    assert len(np.frombuffer(b"".join(found["terms"].to_pylist()), np.uint64)) == 4
    assert sorted(np.frombuffer(b"".join(found["counts"].to_pylist()), np.uint32)) == [8, 8, 16, 16]

import math
import random
import re
from collections import Counter

from chartlake.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, items, k):
    """Every document scored for every item."""
    counts = [(i, Counter(terms(t))) for i, t in docs]
    n, total = sum(bool(c) for _, c in counts), sum(sum(c.values()) for _, c in counts)
    found = set()
    for item, text in items:
        scored = []
        for i, own in counts:
            score = 0
            for term in terms(text):
                weight = math.floor(1000 * math.log((2 * n + 2) / (2 * sum(term in c for _, c in counts) + 1)))
                norm = 75 + 25 * sum(own.values()) * n // total
                score += weight * (10**9 * own[term] // (1000 * own[term] + 12 * norm))
            if score:
                scored.append((-score, i is None, i))
        found |= {(item, rank, i, -s) for rank, (s, _, i) in enumerate(sorted(scored)[:k], 1)}
    return found


def test_equals_scoring_every_document(docs, monkeypatch):
    rng = random.Random(5)
    word = lambda: rng.choice(["Één", "der", "DER", "a1", "x_y", "the", "zu", "日本", "É"]) + rng.choice(["", "s", "-s", "n", "nn"])
    texts = [(i, " ".join(word() for _ in range(rng.randrange(60)))) for i in range(150)]
    texts += [(500 + i, texts[3][1]) for i in range(30)] + [(None, texts[3][1]), (700, None), (701, " -- ")]
    items = [(i, " ".join(word() for _ in range(rng.randrange(1, 12)))) for i in range(12)] + [(50, None), (51, "nowhere"), (52, "the the zu")]
    spark = docs([]).sparkSession
    found = search.rank_documents(docs(texts).repartition(5), spark.createDataFrame([*items, items[0]], "item_id int, text string"), 7)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    expected = brute_force(texts, items, 7)
    assert {tuple(r) for r in found.collect()} == expected and found.count() == len(expected)
    # The same in several passes over the documents, and with texts worked through in pieces.
    monkeypatch.setattr(search, "INDEX_ITEMS", 4)
    again = search.rank_documents(docs(texts), spark.createDataFrame(items, "item_id int, text string"), 7)
    assert {tuple(r) for r in again.collect()} == expected


def test_long_texts_and_odd_rows(docs, odd):
    items = odd.sparkSession.createDataFrame([(None, "null x"), (1, "ONE"), (1, "one one"), (2, "")], "item_id long, text string")
    long = docs([(8, "y" * 3_000_000 + " one, " + "word " * 900_000 + "one")])
    found = {tuple(r)[:3] for r in search.rank_documents(odd.unionByName(long), items).collect()}
    assert found == {(None, 1, 5), (None, 2, None), (1, 1, 3), (1, 2, 3), (1, 3, 8)}
    assert search.rank_documents(docs([]), items).count() == 0
    assert search.rank_documents(odd, items.limit(0)).count() == 0

import random
from collections import Counter

from chartlake.llm import spelling


def near(a, b):
    """One inserted, deleted or replaced character apart."""
    if len(a) > len(b):
        a, b = b, a
    i = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
    return a != b and len(b) - len(a) < 2 and a[i + (len(a) == len(b)):] == b[i + 1:]


def brute_force(words, min_length, min_count, times):
    n = {w: c for w, c in Counter(words).items() if w and len(w) >= min_length and c >= min_count}
    close = {a: [b for b in n if near(a, b)] for a in n}
    form = {}
    for w in n:
        best = min(close[w], key=lambda b: (-n[b], b), default=None)
        form[w] = best if best and n[best] >= times * n[w] else None
    rows = set()
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, form[w], root, n[w], len(close[w]), n.get(form[w])))
    return rows


def test_equals_comparing_all_words(spark):
    rng = random.Random(3)
    words = []
    for base in ("letters", "élégance", "tttttttt", "abababab", "ÿþýüûúù", "x" * 40):
        family = {base}
        for _ in range(60):
            w = list(rng.choice(sorted(family)))
            at = rng.randrange(len(w))
            w[at:at + rng.randrange(2)] = rng.choice(["", "a", "b", "é", "t"])
            family.add("".join(w))
        for w in sorted(family):
            words += [w] * rng.choice([1, 2, 3, 7, 20, 45, 230])
        words += [base] * 2500
    rows = spark.createDataFrame([(w, 1) for w in [*words, None, "", "short"]], "word string, n int").repartition(6)
    found = spelling.group_variants(rows)
    expected = brute_force(words, 7, 2, 10)
    assert {tuple(r) for r in found.collect()} == expected and found.count() == len(expected)
    assert any(form and form != root for _, form, root, *_ in expected)
    assert spelling.group_variants(rows.limit(0)).count() == 0


def test_words_of_texts(docs, odd):
    found = spelling.word_occurrences(docs([(1, "Été, ABC_d É-x"), (2, None)]))
    assert [tuple(r) for r in found.collect()] == [(1, "Été"), (1, "abc"), (1, "d"), (1, "É"), (1, "x")]
    long = spelling.word_occurrences(odd, min_length=7).collect()
    assert [(r.doc_id, len(r.word)) for r in long] == [(4, 300_000)]

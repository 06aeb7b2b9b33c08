import random
import re
from pathlib import Path
from urllib.parse import urlparse

from chartlake.llm.ngram_join import near_duplicate_groups
from chartlake.session import checkpoint_root


def brute_force(rows, width=5, percent=75):
    """Smallest id of each text's linked group, comparing every pair."""
    sets = {}
    for i, text in rows:
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
        sets[i] = {tuple(words[j:j + width]) for j in range(max(1, len(words) - width + 1))} if words else set()
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    for a in sets:
        for b in sets:
            shared = len(sets[a] & sets[b])
            if a < b and shared and 100 * shared >= percent * len(sets[a] | sets[b]):
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    return {i: (len(s), find(i)) for i, s in sets.items()}


def test_equals_comparing_every_pair(docs):
    rng = random.Random(4)
    word = lambda: rng.choice("abcdefghijklmnop") + rng.choice("qrstuvwxyz")
    passage = [word() for _ in range(25)]
    rows = []
    for _ in range(40):
        rows.append([word() for _ in range(rng.randrange(1, 80))] + (passage if rng.random() < 0.3 else []))
    # Large groups of near copies, some of them too different to link directly.
    for base in (rows[0] + passage, passage * 2):
        for _ in range(60):
            copy = list(base)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(len(copy))] = word()
            rows.append(copy)
    rows = [(i, " ".join(w)) for i, w in enumerate(rows)] + [(900, ""), (901, None), (902, "A b"), (903, "a  B")]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(docs(rows)).collect()}
    assert found == brute_force(rows)


def test_odd_rows(docs, odd):
    found = near_duplicate_groups(odd).collect()
    assert len(found) == odd.count()
    assert all(r.component_id == r.doc_id for r in found)
    assert near_duplicate_groups(docs([])).count() == 0


def test_near_copies_are_not_stored_pair_by_pair(docs, spark):
    """What a run keeps stays well below the size of texts that nearly all have many near copies."""
    rng = random.Random(5)
    rows = []
    for _ in range(8):
        base = [str(rng.randrange(10 ** 6)) for _ in range(3000)]
        for _ in range(20):
            copy = list(base)
            copy[rng.randrange(3000)] = "changed"
            rows.append((len(rows), " ".join(copy)))
    stored = lambda: sum(f.stat().st_size for f in Path(urlparse(checkpoint_root(spark)).path).rglob("*") if f.is_file())
    before = stored()
    found = near_duplicate_groups(docs(rows)).collect()
    assert {r.component_id for r in found} == set(range(0, 160, 20))
    assert stored() - before < sum(len(text) for _, text in rows) // 2

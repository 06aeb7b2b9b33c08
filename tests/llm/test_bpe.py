import os
import random
import struct

import pytest
from tokenizers import Tokenizer

from chartlake.llm import bpe


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.FILE))


def test_equals_the_tokenizers_library(docs, library):
    rng = random.Random(1)
    letters = "aAbBeE'sSdD \t\n.,!<|>endoftext12½éÉñßΣσς  \x1c日🙂"
    texts = ["", None, "HELLO it's aaaaaa", "a<|endoftext|>b<|startoftext|>", "ΟΔΟΣ İ é"]
    texts += ["".join(rng.choice(letters) for _ in range(rng.randrange(80))) for _ in range(300)]
    rows = bpe.decode(bpe.encode(docs(enumerate(texts)))).collect()
    assert len(rows) == len(texts)
    for row in rows:
        ids = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert list(struct.unpack(f"<{row.n_tokens}I", row.ids)) == ids
        assert row.decoded == library.decode(ids, skip_special_tokens=False)


def test_odd_rows(docs, odd):
    assert bpe.decode(bpe.encode(odd)).count() == odd.count()
    assert bpe.decode(bpe.encode(docs([]))).count() == 0


def test_decoding_at_once_gives_the_same(docs, odd):
    rows = odd.unionByName(docs([(9, "Two words <|endoftext|> É")]))
    key = lambda r: (r.doc_id or 0, r.decoded)
    assert sorted(bpe.encode(rows, decoded=True).collect(), key=key) == sorted(bpe.decode(bpe.encode(rows)).collect(), key=key)


def test_short_words_merge_as_long_ones_do():
    codec = bpe.Codec(open(bpe.tokenizer_file(), encoding="utf-8").read())
    rng = random.Random(2)
    words = ["".join(rng.choice("aaeinstrhlé") for _ in range(rng.randint(1, 16))).encode() for _ in range(2000)]
    ids, sizes = codec.merge(words)
    short_ids, short_sizes = codec.merge_short(words, 32)
    assert short_ids.tolist() == ids.tolist()
    assert short_sizes.tolist() == sizes.tolist()

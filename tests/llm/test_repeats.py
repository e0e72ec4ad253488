import random
from collections import Counter
from hashlib import sha256

import pytest

from sluice.llm.repeats import BLOCK, repeated_spans


def expected(texts):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + 400] for d in data for i in range(len(d) - 399))
    for d in data:
        cut = bytearray(len(d))
        for i in range(len(d) - 399):
            if seen[d[i:i + 400]] > 1:
                cut[i:i + 400] = b"\1" * 400
        yield len(d), sum(cut), len([x for x in bytes(cut).split(b"\0") if x]), sha256(bytes(b for b, c in zip(d, cut, strict=True) if not c)).hexdigest()


@pytest.mark.parametrize("block", [BLOCK, 333])
def test_cuts_equal_brute_force(spark, block):
    rng = random.Random(3)
    make = lambda n: "".join(rng.choice("abcdeé ") for _ in range(n))
    shared = [make(n) for n in (330, 399, 400, 405, 700, 1500)]
    texts = [None, "", "short", "z" * 399, "y" * 400, "x" * 401, "ab" * 900, "q" * 2000, shared[4], shared[4], shared[5] + "!" + shared[5]]
    for _ in range(40):
        parts = [rng.choice([make(rng.randrange(300)), rng.choice(shared), rng.choice(shared)[rng.randrange(200):]]) for _ in range(rng.randrange(1, 5))]
        texts.append("".join(parts))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 AS first", "2 AS row_a")
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in repeated_spans(docs, block=block).collect()}
    want = dict(enumerate(expected(texts)))
    assert {k for k in want if got.get(k) != want[k]} == set()
    assert sum(v[1] > 0 for v in want.values()) > 15


def test_repeated_rows_and_ids(spark):
    text, other = "".join(map(str, range(300))), "".join(map(str, range(900, 1200)))
    docs = spark.createDataFrame([(1, text), (1, text), (None, other), (1, other + "x"), (2, None)], "doc_id long, text string")
    got = sorted((r.n_bytes, r.n_removed) for r in repeated_spans(docs).collect())
    assert got == [(0, 0), (len(text), len(text)), (len(text), len(text)), (len(other), len(other)), (len(other) + 1, len(other))]
    assert repeated_spans(docs.limit(0)).count() == 0

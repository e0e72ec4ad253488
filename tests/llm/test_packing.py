import os
import random

import pytest

from sluice.llm import packing
from sluice.llm.token_file import CorpusEncoder


@pytest.fixture(scope="module")
def encoder():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return CorpusEncoder(os.path.join(folder, "word_bpe_49k.json"))


def n_ids(encoder, text):
    return len(encoder.tokenizer.encode(text, add_special_tokens=False).ids)


def test_cut_text_joins_back(encoder):
    rng = random.Random(1)
    for n in (0, 1, 6, 7, 8, 13, 14, 15, 16, 50):
        text = rng.choice(["", " ", "\n"]) + "".join(rng.choice("aé日") + rng.choice([" ", "\t \n"]) for _ in range(n))
        pieces = packing.cut_text(text, 7, encoder)
        assert "".join(t for t, _ in pieces) == text
        assert sum(k for _, k in pieces) == n_ids(encoder, text) + 1 and all(1 <= k <= 7 for _, k in pieces)
        assert all(n_ids(encoder, t) == k for t, k in pieces[:-1])


def test_lengths_are_those_of_the_tokenizer(spark, encoder):
    rng = random.Random(3)
    letters = lambda alphabet, n: "".join(rng.choice(alphabet) for _ in range(n))
    texts = ["Unquestionably, it's 12,345.67! " * 900, letters("天地玄黃宇宙洪荒日月", 30000), "see " + letters("abcXYZ019+/", 40000) + " there",
             letters("etaoin", 9) + " <|endoftext|> x", "short", "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    pieces = {}
    for r in packing.text_pieces(docs).orderBy("doc_id", "piece").collect():
        pieces.setdefault(r.doc_id, []).append((r.text, r.n_tokens))
    for i, text in enumerate(texts):
        assert "".join(t for t, _ in pieces[i]) == (text or "")
        assert [k for _, k in pieces[i]] == [n_ids(encoder, t) + (t is pieces[i][-1][0]) for t, _ in pieces[i]]
        assert max(k for _, k in pieces[i]) <= max(packing.LENGTHS)
    assert all(len(pieces[i]) > 1 for i in range(3))


def test_best_fit_takes_the_tightest_room():
    bins = packing.BestFit([10])
    assert [bins.place(n) for n in (7, 6, 3, 4, 1)] == [(0, 0), (1, 0), (0, 7), (1, 6), (2, 0)]


@pytest.mark.parametrize(("n", "ahead", "length"), [
    (1500, {1500: 50}, 8192),  # five fill 7,500 of 8,192 places, two only 3,000 of 4,096
    (1000, {1000: 40}, 4096),
    (2040, {1500: 10}, 2048),  # with 1,500 more, 4,096 places would stay emptier
    (1020, {700: 1}, 1024),
    (1700, {}, 2048),
    (900, {100: 1}, 1024),
])
def test_opened_length_costs_least_with_the_pieces_ahead(n, ahead, length):
    assert packing.BestFit(packing.LENGTHS, ahead).length_for(n) == length


def test_sequences_hold_every_piece_once(spark):
    rng = random.Random(2)
    rows = [(i // 2, " ".join(["w"] * rng.choice([0, 3, 40, 700, 3000, 9000, 17000])), "s", 7) for i in range(120)]
    rows += [(None, None, None, None), (3, "same", "s", 1), (3, "same", "s", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, sequence string, start int")
    got = packing.pack(packing.text_pieces(docs)).collect()
    bins = {}
    for r in got:
        bins.setdefault((r.sequence, r.capacity), []).append((r.start, r.n_tokens))
    assert len({s for s, _ in bins}) == len(bins)
    for (_, capacity), held in bins.items():
        at = 0
        for start, n in sorted(held):
            assert start == at
            at += n
        assert at <= capacity and capacity == min(c for c in packing.LENGTHS if c >= at)
    assert sum(r.n_tokens for r in got) == sum(len((t or "").split()) + 1 for _, t, *_ in rows)
    assert sum(c for _, c in bins) < 1.35 * sum(r.n_tokens for r in got)


def test_empty_table(spark):
    assert packing.pack(packing.text_pieces(spark.createDataFrame([], "doc_id long, text string"))).count() == 0

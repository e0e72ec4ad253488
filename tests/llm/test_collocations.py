import random
import re
from collections import Counter

import pyarrow as pa

from sluice.llm import collocations
from sluice.llm.text_hashes import word_hashes


def brute_force(docs, least, per_language):
    out = []
    docs = [("und" if lang is None else lang, text) for lang, text in docs]
    for lang in {lang for lang, _ in docs}:
        f, n = Counter(), 0
        for own, text in docs:
            if own != lang:
                continue
            lower = "".join(c.lower() if c.isascii() else c for c in text or "")
            for piece in re.split("[.,;:!?\n-\r]", lower):
                words = re.findall("[^ \t]+", piece)
                n += len(words)
                f.update(tuple(words[i:i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        rows = []
        for p, a in candidates.items():
            if any(len(q) > len(p) and 100 * b >= 50 * a and p in (q[:-1], q[1:]) for q, b in candidates.items()):
                continue
            score, cut = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            rows.append((-score, -a, " ".join(p).encode(), f[p[:cut]], f[p[cut:]]))
        out += [(lang, i + 1, p.decode(), -a, left, right, n, -score) for i, (score, a, p, left, right) in enumerate(sorted(rows)[:per_language])]
    return sorted(out)


def made_up(seed, rows):
    """Invented texts from few words, so that phrases repeat."""
    rng = random.Random(seed)
    words = ["New", "york", "the", "of", "É", "straße", "x\x00y", "a-b", "日本", "City", "#1", "on"]
    marks = [" ", " ", " ", " ", "  ", "\t", ", ", ".", "\n", " ! "]
    texts = [(rng.choice(["en", "de", None, "und", ""]), "".join(rng.choice(words[:rng.randint(3, 12)]) + rng.choice(marks) for _ in range(rng.randint(0, 60))))
             for _ in range(rows)]
    return [*texts, ("en", None), ("en", ""), ("fr", " .. "), ("en", "of the city " * 500), ("en", "of the city " * 500)]


def test_equals_brute_force(spark):
    rows = made_up(1, 300)
    docs = spark.createDataFrame([(*r, 5, "x") for r in rows], "lang string, text string, n int, phrase string").repartition(3)
    assert sorted(map(tuple, collocations.collocations(docs).collect())) == brute_force(rows, 10, 2000)


def test_split_stripes_and_a_full_bit_map_change_nothing(spark, monkeypatch):
    rows = made_up(2, 150)
    monkeypatch.setattr(collocations, "BUSY", 5)
    monkeypatch.setattr(collocations, "SPLITS", 3)
    monkeypatch.setattr(collocations, "FILTER_BITS", 64)
    docs = spark.createDataFrame(rows, "lang string, text string")
    assert sorted(map(tuple, collocations.collocations(docs, least=4, per_language=7).collect())) == brute_force(rows, 4, 7)


def test_empty_table(spark):
    assert collocations.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_longer_phrases_travel_in_one_stripe_per_word():
    texts = ["new york city", "new york times", "new jersey city", "new york city"]
    new = collocations._extend(collocations._language("en"), word_hashes(pa.array(["new"]))[0])
    for busy, size in ((new[:0], 1), (new, 2)):
        found = collocations.stripes("en", texts, 3, None, busy).to_pylist()
        assert len(found) == size and {r["prefix"] for r in found} == {"new"}
        assert {k: n for r in found for k, n in zip(r["next"], r["n"])} == {"york city": 2, "york times": 1, "jersey city": 1}

import random
import re

import pytest

from sluice.llm import near_duplicates as nd
from sluice.llm.components import connected_components
from sluice.llm.near_duplicates import near_duplicates


def shingles(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected(rows):
    sets = {i: shingles(t) for i, t in rows}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {i: (len(s), find(i)) for i, s in sets.items()}


def test_components_of_paths_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(200, 200)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 130)}, 200: 200}


@pytest.mark.parametrize("seed", [1, 2])
def test_components_equal_brute_force(spark, seed):
    rng = random.Random(seed)
    word = lambda: rng.choice("abcdefgh") + rng.choice(["É", "x", "Q", "\x85"]) + str(rng.randrange(60))
    texts = [None, "", " \t\n", "one", "ONE", "one two", "one two three four", "a b c d e", "a b c d e f"]
    for _ in range(12):
        base = [word() for _ in range(rng.choice([8, 60, 200]))]
        for _ in range(rng.randrange(1, 14)):  # copies drift away from each other, so that some links go over others
            base = [word() if rng.random() < 0.012 else w for w in base]
            texts += [rng.choice([" ", "\n "]).join(base)] * rng.choice([1, 1, 2])
    rng.shuffle(texts)
    rows = [(3 * i + 1, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS component", "'k' AS key", "text AS a")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs).collect()}
    assert got == expected(rows)
    assert all(r.kept == (r.doc_id == r.component_id) for r in near_duplicates(docs).collect())


def test_missing_and_repeated_ids(spark):
    text = "a b c d e f g"
    docs = spark.createDataFrame([(None, text), (5, text), (5, text), (7, text), (7, "other words here")], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in near_duplicates(docs).collect())
    assert got == [(0, 0, True), (5, 5, True), (5, 5, True), (7, 5, False), (7, 7, True)]
    assert near_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize("seed", [1, 2])
def test_neighbours_of_a_large_group_are_not_compared_with_each_member(spark, monkeypatch, seed):
    rng = random.Random(seed)
    base = [f"w{i}" for i in range(150)]

    def edited(words, n):
        words = list(words)
        for at in rng.sample(range(len(words) // 8), n):  # places so far apart that each costs five shingles
            words[8 * at + 4] = f"x{rng.randrange(40)}"
        return words[:len(words) - rng.choice([0, 0, 0, 6])]

    texts = [edited(base, rng.choice([0, 1, 1, 2])) for _ in range(80)] + [edited(base, rng.choice([5, 5, 6])) for _ in range(60)]
    rng.shuffle(texts)
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)]
    compared, write = [], nd._write

    def counted(df, name):
        out = write(df, name)
        if name in ("near-pairs", "near-compared"):
            compared.append(out.count())
        return out

    monkeypatch.setattr(nd, "_write", counted)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == expected(rows)
    assert sum(compared) < 10 * len(rows)

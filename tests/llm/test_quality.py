import random
import re

import numpy as np

from sluice.llm import quality


def expected(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
    lines = text.split("\n")
    again = sum(bool(re.search(r"[^\x20\x09-\x0D]", x)) and x in lines[:i] for i, x in enumerate(lines))
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), again, len(inside)


def test_counts_equal_brute_force(spark):
    rng = random.Random(5)
    texts = [None, "", " \n\n \n", "a", "a b c d", "a b c d e a b c d e", "x y\x85z é日😀 #$", "same line\nsame line\n same line\nsame line"]
    texts += ["".join(rng.choice(["a", "b", "é", "#"]) + rng.choice([" ", " ", "\n", ""]) for _ in range(rng.randrange(90))) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "CAST(NULL AS STRING) AS lang", "1 AS n_words")
    got = quality.judge_quality(docs).collect()
    assert len(got) == len(texts)
    for r in got:
        want = expected(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (want[0] < 10 or 100 * want[4] > 20 * want[0]) and not (r.base_failed and r.kept)


def test_noise_is_far_from_every_language(spark):
    rng = random.Random(6)
    common = quality.COMMON_WORDS["en"].split()
    prose = lambda: " ".join(rng.choice(common) if rng.random() < 0.4 else "".join(rng.choice("etaoinshr") for _ in range(6)) for _ in range(150))
    noise = " ".join("".join(rng.choice("#$%&*|0123456789") for _ in range(6)) for _ in range(150))
    rows = [(i, prose(), "en") for i in range(40)] + [(100, noise, "en"), (101, noise[:200], "en")]
    got = {r.doc_id: r.kept for r in quality.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert not got.pop(100) and all(got.values())


def test_letters_without_common_words_are_far(spark):
    rng = random.Random(7)
    common = quality.COMMON_WORDS["en"].split()
    text = lambda share: " ".join(rng.choice(common) if rng.random() < share else "".join(rng.choice("etaoinshr") for _ in range(6)) for _ in range(300))
    rows = [(i, text(0.25), "en") for i in range(40)] + [(100 + i, text(0), "en") for i in range(3)]  # the last three are made-up junk
    got = {r.doc_id: r.kept for r in quality.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert all(kept == (i < 100) for i, kept in got.items())


def test_languages_without_common_words_are_kept(spark):
    rng = random.Random(8)
    make = lambda letters: " ".join("".join(rng.choice(letters) for _ in range(6)) for _ in range(150))
    common = quality.COMMON_WORDS["en"].split()
    english = lambda: " ".join(rng.choice(common) if rng.random() < 0.4 else make("etaoinshr")[:6] for _ in range(150))
    rows = [(i, english(), "en") for i in range(40)]
    rows += [(100 + i, make("абвгдежик"), "ru") for i in range(20)] + [(200, make("aeioulmnrst"), "it"), (201, make("абвгдежик"), None)]
    noise = make("#$%&*|0123456789")  # made-up damage
    rows += [(300, noise, "ru"), (301, noise, "en"), (302, make("абвгдежик"), "en"), (303, "", "pl")]
    got = {r.doc_id: r.kept for r in quality.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert {i for i, kept in got.items() if not kept} == {300, 301, 302, 303}


def test_distance_and_empty_table(spark):
    assert np.allclose(quality.js_distance(np.array([[1, 0], [2, 2]]), np.array([0, 5])), [1, 0.5579230452841438])
    assert quality.judge_quality(spark.createDataFrame([], "doc_id long, text string, lang string")).count() == 0

import math
import re
import zlib
from collections import Counter
from hashlib import sha256

from sluice.llm import resampling

DOCS = [(1, "The cat, the CAT!  sat on 3 mats " * 3), (2, None), (3, ""), (4, " .,\n"), (5, "Über den Dächern der Stadt; " * 6), (6, "a b c d e f g h i j k l m n o p q r s t"),
        (6, "a b c d e f g h i j k l m n o p q r s t"), (None, "the cat sat on the mat and looked at the other cats in the old house by the sea and slept"),
        (8, "\x00x\x1fy\x7fz " * 20), (9, "word " * 30000), (10, "日本語 テスト " * 12)]
TARGET = ["The cat sat on the mat.", None, "A b c, d e f!", "the cat sat"]


def buckets(text):
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lower)
    runs = [" ".join(words[i:i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1)]
    return len(words), [zlib.crc32(r.encode()) % 10000 for r in runs]


def brute_force(docs, target, percent):
    corpus, wanted = Counter(), Counter()
    for _, text in docs:
        corpus.update(buckets(text)[1])
    for text in target:
        wanted.update(buckets(text)[1])
    s_all, t_all = sum(corpus.values()), sum(wanted.values())
    out = []
    for doc_id, text in docs:
        n, found = buckets(text)
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * (s_all + 10000) / ((corpus[b] + 1) * (t_all + 10000)))) for b in found)
        h = int(sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        out.append((doc_id, n, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
    order = sorted((r for r in out if r[1] >= 20), key=lambda r: (-r[4], r[0] or 0))
    ranks = {}
    for i, r in enumerate(order[:percent * len(order) // 100]):
        ranks.setdefault(r, []).append(i + 1)
    return sorted(((*r, ranks[r].pop(0) if ranks.get(r) else None) for r in out), key=str)


def test_equals_brute_force(spark):
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in DOCS], "doc_id long, text string, rank string, weight int").repartition(3)
    target = spark.createDataFrame([(t,) for t in TARGET], "text string")
    got = resampling.resample(docs, target, percent=50)
    assert sorted(map(tuple, got.collect()), key=str) == brute_force(DOCS, TARGET, 50)


def test_documents_like_the_target_are_drawn_more_often(spark):
    near, far = "rivers carry cold water down to the sea " * 4, "prices of old cars rose again last month " * 4
    docs = spark.createDataFrame([(i, near if i % 4 == 0 else far) for i in range(400)], "doc_id long, text string")
    drawn = resampling.resample(docs, spark.createDataFrame([(near,)], "text string"), percent=10).where("rank IS NOT NULL").collect()
    assert sorted(r["rank"] for r in drawn) == list(range(1, 41)) and all(r.doc_id % 4 == 0 for r in drawn)


def test_parts_of_a_long_text_join_up(monkeypatch):
    text = "One two  three, four. " * 50
    whole = resampling.feature_buckets(text)
    monkeypatch.setattr(resampling, "PART_BYTES", 7)
    parts = resampling.feature_buckets(text)
    assert parts[0] == whole[0] == 200 and (parts[1] == whole[1]).all()


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert resampling.resample(none, none).count() == 0
    assert resampling.resample(spark.createDataFrame(DOCS, none.schema), none).count() == len(DOCS)

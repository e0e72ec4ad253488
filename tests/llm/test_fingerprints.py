import random
from hashlib import sha256

import numpy as np

from sluice.llm import fingerprints

WORDS = "river stone old green walk house light under morning quiet table yellow seven window garden".split()


def prose(seed, n):
    """Invented text with a line break now and then."""
    rng = random.Random(seed)
    return "".join(rng.choice(WORDS) + str(rng.randint(0, 99)) + rng.choice("     \n") for _ in range(n))


def test_order_of_paragraphs_does_not_matter_but_their_number_does():
    a, b, twice, other = fingerprints.fingerprints([b"one line\nanother\n", b"another\n\none line", b"one line\none line\nanother\n", b"one\nline another\n"])
    assert (a == b).all() and (a != twice).any() and (a != other).any()


def test_insert_and_delete():
    whole, rest, gone = fingerprints.fingerprints([prose(1, 50).encode() + b"\nmiddle part\n" + b"end", prose(1, 50).encode() + b"\nend", b"middle part"])
    assert (whole - gone == rest).all() and (rest + gone == whole).all()
    assert (fingerprints.from_text(fingerprints.as_text(whole)) == whole).all()


def test_likeness_follows_the_shared_part():
    base = prose(2, 400)
    for share in (0.9, 0.75, 0.5, 0.0):
        cut = int(len(base) * share)
        a, b = fingerprints.fingerprints([base.encode(), (base[:cut] + prose(3, 400)[:len(base) - cut]).encode()])
        assert abs(fingerprints.likeness(a[None], b[None])[0] - share) < 0.25


def test_every_document_against_its_successor(spark):
    texts = [prose(i, n) for i, n in enumerate([60, 3, 1, 500, 40, 40, 2000])] + [None, "", "É́日本" * 9, "same", "same", "\n\n"]
    rows = [(7 * i - 20, t) for i, t in enumerate(texts)] + [(None, "no id"), (1, "same id a"), (1, "same id b"), (2**62 + 1, "far"), (2**62, "farther")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, range string").repartition(5)
    got = sorted(map(tuple, fingerprints.compare_edited(docs).collect()), key=lambda r: (r[0] is not None, r[0], r[2]))
    order = sorted(((i, t or "") for i, t in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
    want = []
    for (doc_id, text), (_, after) in zip(order, order[1:] + order[:1]):
        n = len(text)
        edited = text[:n - n // 4] + after[:n // 4]
        own, new, following = fingerprints.fingerprints([t.encode() for t in (text, edited, after)])
        near = fingerprints.likeness(np.array([own, own]), np.array([new, following]))
        want.append((doc_id, n, sha256(edited.encode()).hexdigest(), fingerprints.as_text(own), fingerprints.as_text(new), *near))
    assert got == sorted(want, key=lambda r: (r[0] is not None, r[0], r[2]))


def test_one_row_and_none(spark):
    one = spark.createDataFrame([(5, "abcdefgh")], "doc_id long, text string")
    row, = fingerprints.compare_edited(one).collect()
    assert row.edited_sha256 == sha256(b"abcdefab").hexdigest() and row.near_next == 1.0
    assert fingerprints.compare_edited(one.where("doc_id < 0")).count() == 0

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest

from sluice.llm import token_file
from sluice.session import new_run_dir


@pytest.fixture(scope="module")
def vocabulary():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "word_bpe_49k.json")


def test_any_position_reads_back():
    rng = np.random.default_rng(3)
    for ids in ([], [0], [255, 256, 65535, 65536, 2**32 - 1], rng.integers(0, 50000, 3000), rng.integers(0, 200, 70)):
        ids = np.array(ids, dtype=np.uint32)
        codes = token_file.DirectCodes(token_file.DirectCodes.pack(ids))
        where = rng.permutation(len(ids))
        assert codes.size == len(ids) and (codes.take(where) == ids[where]).all()


def test_file_equals_encoding_each_text_whole(spark, vocabulary):
    from tokenizers import Tokenizer

    texts = ["Hello, World! it's (fine).", None, "", "  \t\n", "<|endoftext|> and <|ENDOFTEXT|>x", "É́a. é, 12,3 $5'sx",
             "a b\x85c'll DON'T ... don't.́", "word " * 3000, "日本語。テスト, ok", "same text", "same text"]
    rows = [(100 - i, t, "extra", i) for i, t in enumerate(texts)] + [(None, "no id", "x", 1), (5, "same id", "x", 1), (5, "same id too", "x", 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string, n_tokens int").repartition(3)
    path = new_run_dir(spark, "tokens")
    token_file.write_token_file(docs, path, vocabulary, 2, segment_tokens=50)
    got = sorted((r.start, r.doc_id, r.n_tokens, r.ids_crc32) for r in token_file.read_token_index(spark, path).collect())
    assert [r[1] for r in got] == sorted((r[0] for r in rows), key=lambda x: (x is not None, x))
    tokenizer, at = Tokenizer.from_file(vocabulary), 0
    left = {}
    for doc_id, text, *_ in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        left.setdefault(doc_id, []).append((len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
    for start, doc_id, n, crc in got:
        assert start == at
        left[doc_id].remove((n, crc))
        at += n
    assert not any(left.values())


def test_new_words_share_calls_of_the_tokenizer(vocabulary):
    words = [a + b + c for a in "abcdefghij" for b in ("é", "xyz", "ß") for c in ("", "ing", "qqq", "1", "'s")]
    encoder, texts = token_file.CorpusEncoder(vocabulary), []
    one_by_one = [encoder.tokenizer.encode(w, add_special_tokens=False).ids for w in words]
    encode = encoder._encode_all
    encoder._encode_all = lambda strings: texts.extend(strings) or encode(strings)
    assert [ids.tolist() for ids in encoder.encode(pa.array(words))] == one_by_one
    assert len(texts) == 62  # 60 words with a digit or an apostrophe, and 90 plain ones in two lines
    encoder.known.clear()
    encoder.ends_word[[ids[-1] for ids in one_by_one[:5]]] = False  # as if these words had no end
    assert [ids.tolist() for ids in encoder.encode(pa.array(words))] == one_by_one


def test_empty_table(spark, vocabulary):
    path = new_run_dir(spark, "tokens")
    token_file.write_token_file(spark.createDataFrame([], "doc_id long, text string"), path, vocabulary, 2)
    assert token_file.read_token_index(spark, path).count() == 0

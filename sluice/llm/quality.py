"""Quality rules for documents: counts of damage, and distance from real language.

Every text gives two histograms, one of character classes and one of the most common
words of several languages. The reference of a language is the sum over all documents
marked as that language, wherein single bad documents vanish. A document is rejected
if one of its histograms is far, by Jensen-Shannon distance, from every language's.
Languages without a list of common words have a reference too, for their own documents
and for character classes alone.
Most words of any text are not common ones, so even a text without common words is only
partly distant from a language; its distance is the measure of what is far in words.
Texts under ``MIN_WORDS`` words say too little about a distribution and pass this rule.

Before that, texts under 10 words fail, and texts of which over 20% of words lie in
5-word windows that occur twice or more.

Defined cases: a null text is an empty one and fails; documents without a language have no
reference and pass this rule; repeated rows and ids are each judged; an empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.text_batches import text_slices
from sluice.llm.text_hashes import shingle_hashes, word_hashes
from sluice.session import new_run_dir
from sluice.sources.tables import read_table

#: The most common words of each language.
COMMON_WORDS = {
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als",
    "en": "the of and to in a is that for it as was with be by on not he this are",
    "es": "de la que el en y a los se del las un por con no una su para es al",
    "fr": "de la le et les des en un du une que est pour qui dans a par plus pas au",
}
WORDS = {w: i for i, w in enumerate(sorted({w for words in COMMON_WORDS.values() for w in words.split()}))}
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
#: The limit for words is a share of the distance that a text without common words has.
FARTHEST_CLASSES, FARTHEST_WORDS = 0.27, 0.85

#: Classes of bytes: small letters, capitals, digits, white space, marks of a sentence, other ASCII,
#: first bytes of two-, three- and four-byte characters. Later bytes of a character have no class.
_CLASS = np.full(256, 9)
for _k, _bytes in enumerate((range(97, 123), range(65, 91), range(48, 58), (9, 10, 11, 12, 13, 32), b".,;:!?'\"()-",
                             (), range(192, 224), range(224, 240), range(240, 256))):
    _CLASS[list(_bytes)] = _k
_CLASS[:128][_CLASS[:128] == 9] = 5
N_CLASSES = 9


def repeated_words(texts: pa.Array, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Per text the number of words, and of those inside a window of ``size`` words that occurs again."""
    words, counts = word_hashes(texts)
    windows, sizes = shingle_hashes(words, counts, size)
    owner = np.repeat(np.arange(len(counts)), sizes)
    order = np.lexsort((windows, owner))
    same = (windows[order][1:] == windows[order][:-1]) & (owner[order][1:] == owner[order][:-1])
    again = np.zeros(len(windows), dtype=bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    first = np.flatnonzero(again) + np.repeat(np.cumsum(counts) - counts - np.cumsum(sizes) + sizes, sizes)[again]
    cover = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(cover, first, 1)
    np.add.at(cover, first + size, -1)
    inside = np.concatenate([[0], np.cumsum(np.cumsum(cover)[:-1] > 0)])
    ends = np.concatenate([[0], np.cumsum(counts)])
    return counts, inside[ends[1:]] - inside[ends[:-1]]


def repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [x for x in text.split("\n") if x.strip(" \t\r\x0b\x0c")]
    return len(lines) - len(set(lines))


def histograms(text: str) -> np.ndarray:
    """Counts by character class, then of every common word, then of all other words."""
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    classes = np.bincount(_CLASS[data], minlength=10)[:N_CLASSES]
    found = Counter(w.strip(".,;:!?'\"()") for w in text.lower().split())
    words = np.zeros(len(WORDS) + 1, dtype=np.int64)
    for w in found.keys() & WORDS.keys():
        words[WORDS[w]] = found[w]
    words[-1] = found.total() - words.sum()
    return np.concatenate([classes, words])


def js_distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance, 0 to 1, between each row of counts ``p`` and the counts ``q``."""
    p, q = p / np.maximum(p.sum(axis=-1, keepdims=True), 1), q / max(q.sum(), 1)
    m = (p + q) / 2
    part = lambda x: np.sum(np.where(x > 0, x * np.log2(np.where(x > 0, x, 1) / np.where(m > 0, m, 1)), 0), axis=-1)
    return np.sqrt(np.maximum((part(p) + part(q)) / 2, 0))


def word_shares(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Distance of each row of word counts from ``reference``, as a share of that of a text without common words."""
    without = np.zeros(len(reference))
    without[-1] = 1
    farthest = js_distance(without, reference)
    return js_distance(counts, reference) / farthest if farthest else np.zeros(len(counts))


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, "text", 2 << 20):
        texts = batch["text"].to_pylist()
        n_words, n_repeat = repeated_words(batch["text"])
        columns = [n_words, [len(t) - sum(map(t.count, " \t\n\r\x0b\x0c")) for t in texts],
                   [sum(map(t.count, SYMBOLS)) for t in texts], [repeated_lines(t) for t in texts], n_repeat]
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["lang"], *(pa.array(c, pa.int64()) for c in columns),
             pa.array([histograms(t).tolist() for t in texts], pa.list_(pa.int64()))],
            names=["doc_id", "lang", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "counts"])


def references(measured: DataFrame) -> dict[str, np.ndarray]:
    """The summed histograms of each language over all its documents."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            counts = batch["counts"].flatten().to_numpy().reshape(batch.num_rows, -1)
            langs = np.array(batch["lang"].to_pylist(), dtype=object)
            for lang in set(langs):
                sums[lang] = sums.get(lang, 0) + counts[langs == lang].sum(axis=0)
        for lang, total in sums.items():
            yield pa.RecordBatch.from_pydict({"lang": [lang] * len(total), "n": list(range(len(total))), "total": total.tolist()},
                                             schema=pa.schema([("lang", pa.string()), ("n", pa.int32()), ("total", pa.int64())]))

    marked = measured.where(F.col("lang").isNotNull()).select("lang", "counts")
    sums = marked.mapInArrow(add, "lang string, n int, total bigint").groupBy("lang", "n").agg(F.sum("total").alias("total"))
    out: dict[str, np.ndarray] = {}
    for r in sums.collect():  # one number per language and histogram entry
        out.setdefault(r.lang, np.zeros(N_CLASSES + len(WORDS) + 1))[r.n] = r.total
    return {lang: total for lang, total in out.items() if total.any()}


def judge_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Per row the counts, ``base_failed``, the distances from the nearest language, and ``kept``."""
    slim = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang"))
    path, spark = new_run_dir(docs.sparkSession, "quality-counts"), docs.sparkSession
    base = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint"
    slim.mapInArrow(_measure, f"doc_id bigint, lang string, {base}, counts array<bigint>").write.parquet(path)
    measured = spark.read.parquet(path)
    known = references(measured)
    listed = [r for lang, r in known.items() if lang in COMMON_WORDS]
    classes, words = slice(0, N_CLASSES), slice(N_CLASSES, None)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            counts = batch["counts"].flatten().to_numpy().reshape(batch.num_rows, -1)
            far = [np.min([distance(counts[:, part], r[part]) for r in listed] or [np.ones(len(counts))], axis=0)
                   for distance, part in ((js_distance, classes), (js_distance, words), (word_shares, words))]
            langs = np.array(batch["lang"].to_pylist(), dtype=object)
            for lang in set(langs) & known.keys() - COMMON_WORDS.keys():
                own = langs == lang
                far[0][own] = np.minimum(far[0][own], js_distance(counts[own, classes], known[lang][classes]))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *map(pa.array, far)],
                                             names=[*batch.schema.names[:-1], "class_distance", "word_distance", "_word_share"])

    judged = measured.mapInArrow(judge, f"doc_id bigint, lang string, {base}, class_distance double, word_distance double, _word_share double")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    far_words = F.col("lang").isin(*COMMON_WORDS) & (F.col("_word_share") > FARTHEST_WORDS)
    strange = F.col("lang").isNotNull() & (F.col("n_words") >= MIN_WORDS) & ((F.col("class_distance") > FARTHEST_CLASSES) | far_words)
    return judged.withColumn("base_failed", failed).withColumn("kept", ~failed & ~strange).drop("_word_share", "lang")


def quality_query(spark: SparkSession, root: str) -> DataFrame:
    """Counts and verdict for every document."""
    return judge_quality(read_table(spark, root, "documents"))

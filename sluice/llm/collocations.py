"""Find the fixed phrases of every language in a corpus, by merging stripes.

A stripe belongs to a word and counts the words, or runs of words, that follow it. Tasks
count stripes over slices of text, and stripes of one word are merged element by element.
The merged stripes answer all questions: an element is the frequency of a phrase, the stripe
of no word holds the frequencies of words and their total, and the largest element around a
phrase tells whether it is only part of a longer one.

What follows grows by a word per pass; as a stripe's word stays one word, longer phrases
travel in few rows. A phrase can be frequent only if it is so without its
first and without its last word, so a pass counts only phrases whose parts were frequent.
Tasks learn these from a bit map of fixed size: a chance match costs time, never a result.
Stripes of busy words, at most ``BUSY`` of them, are split by the last word that follows, so
that no task gets one whole.

Phrases never cross punctuation or lines.

Defined cases: a null language is ``und``; null and empty texts hold no words; repeated
rows are all counted; an empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.llm.text_batches import text_slices
from sluice.llm.text_hashes import mix, word_hashes
from sluice.session import new_run_dir
from sluice.sources.tables import read_table

LONGEST = 3
LEAST = 10
PER_LANGUAGE = 2000
#: A phrase is dropped if one that contains it has this share of its frequency.
SUBSUMED_PERCENT = 50
#: Punctuation and line ends become points, tabs become spaces.
PIECES = bytes.maketrans(b",;:!?\n\v\f\r\t", b"......... ")
SLICE_BYTES = 16 << 20
FILTER_BITS = 1 << 26
BUSY = 1000
SPLITS = 64
TOTAL = ""  # stands in the stripe of the empty prefix for all words together
STRIPE = "lang string, prefix string, split int, next array<string>, n array<bigint>"


def _extend(phrases: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Hashes of phrases with one more word."""
    return mix(phrases * np.uint64(0x9E3779B97F4A7C15) + words)


def _language(lang: str) -> np.ndarray:
    return mix(word_hashes(pa.array([f"{lang} lang"]))[0][:1])


def _words(texts: list[str]) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct words, the number of the word at every place, and the places that hold none but a border."""
    joined = "\n".join(texts).encode().lower().translate(PIECES).replace(b".", b" . ").decode()
    coded = pc.ascii_split_whitespace(pa.array([joined], pa.large_string())).flatten().dictionary_encode()
    words = pc.if_else(pc.equal(coded.dictionary, ""), ".", coded.dictionary)
    at = coded.indices.to_numpy().astype(np.int64)
    return words, at, pc.equal(words, ".").to_numpy(zero_copy_only=False)[at]


def stripes(lang: str, texts: list[str], length: int, frequent: np.ndarray | None, busy: np.ndarray) -> pa.RecordBatch:
    """The stripes of all phrases of ``length`` words in ``texts``.

    ``frequent`` marks the hashes of phrases one word shorter that are frequent enough, and
    ``busy`` holds those of words whose stripes are split.
    """
    words, at, border = _words(texts)
    hashes = word_hashes(words)[0]
    places = np.flatnonzero(~border)
    total = len(places)
    for k in range(1, length):
        places = places[places + k < len(at)]
        places = places[~border[places + k]]
    start = _language(lang)
    if frequent is not None:
        for first in (0, 1):
            shorter = reduce(_extend, (hashes[at[places + first + k]] for k in range(length - 1)), start)
            index = shorter % np.uint64(64 * len(frequent))
            places = places[(frequent[index >> np.uint64(6)] >> (index & np.uint64(63)) & np.uint64(1)).astype(bool)]

    word = words.cast(pa.string())
    prefix = at[places] if length > 1 else np.zeros(len(places), np.int64)
    rest, following = at[places + min(length - 1, 1)], word  # a single word follows the empty prefix
    for k in range(2, length):
        pairs, rest = np.unique(rest * len(words) + at[places + k], return_inverse=True)
        shorter, last = np.divmod(pairs, max(len(words), 1))
        following = pc.binary_join_element_wise(following.take(pa.array(shorter)), word.take(pa.array(last)), " ")
    split = np.isin(_extend(start, hashes), busy)[prefix] if length > 1 else np.ones(len(places), bool)
    splits = np.where(split, hashes[at[places + length - 1]] % np.uint64(SPLITS), 0).astype(np.int64)
    keys, counts = np.unique((prefix * SPLITS + splits) * max(len(following), 1) + rest, return_counts=True)
    rows, elements = np.divmod(keys, max(len(following), 1))
    first = np.flatnonzero(np.diff(rows, prepend=-1))
    ends = pa.array(np.append(first, len(rows)), pa.int32())
    names = word.take(pa.array(rows[first] // SPLITS)) if length > 1 else pa.array([""] * len(first), pa.string())
    out = pa.RecordBatch.from_arrays(
        [pa.array([lang] * len(first), pa.string()), names, pa.array(rows[first] % SPLITS, pa.int32()),
         pa.ListArray.from_arrays(ends, following.take(pa.array(elements))), pa.ListArray.from_arrays(ends, pa.array(counts, pa.int64()))],
        names=["lang", "prefix", "split", "next", "n"])
    if length > 1:
        return out
    every = pa.RecordBatch.from_pylist([{"lang": lang, "prefix": "", "split": 0, "next": [TOTAL], "n": [total]}], schema=out.schema)
    return pa.Table.from_batches([out, every]).combine_chunks().to_batches()[0]


def merged_stripes(docs: DataFrame, length: int, least: int, frequent: np.ndarray | None, busy: np.ndarray) -> DataFrame:
    """Frequent elements (lang, prefix, next, n) of the stripes of ``docs`` (lang, text)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", SLICE_BYTES):
            for lang in batch["lang"].unique().to_pylist():
                yield stripes(lang, batch["text"].filter(pc.equal(batch["lang"], lang)).to_pylist(), length, frequent, busy)

    # Stripes travel whole; their elements are summed where they arrive.
    elements = (docs.mapInArrow(count, STRIPE).repartition("lang", "prefix", "split")
                .select("lang", "prefix", "split", F.inline(F.arrays_zip("next", "n"))))
    merged = elements.groupBy("lang", "prefix", "split", "next").agg(F.sum("n").alias("n"))
    path = new_run_dir(docs.sparkSession, f"stripes-{length}")
    merged.where((F.col("n") >= least) | (F.col("next") == TOTAL)).drop("split").write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def _phrase() -> Column:
    return F.when(F.col("prefix") == "", F.col("next")).otherwise(F.concat_ws(" ", "prefix", "next"))


def hashed(phrases: DataFrame) -> DataFrame:
    """The hashes of phrases (lang, phrase) of equal length, as signed numbers."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = np.zeros(batch.num_rows, np.uint64)
            for lang in batch["lang"].unique().to_pylist():
                start[pc.equal(batch["lang"], lang).to_numpy(zero_copy_only=False)] = _language(lang)
            words = word_hashes(batch["phrase"])[0].reshape(batch.num_rows, -1) if batch.num_rows else np.zeros((0, 1), np.uint64)
            yield pa.RecordBatch.from_arrays([pa.array(reduce(_extend, words.T, start).view(np.int64))], names=["hash"])

    return phrases.select("lang", "phrase").mapInArrow(add, "hash bigint")


def bit_map(phrases: DataFrame) -> np.ndarray:
    """A map of ``FILTER_BITS`` bits with those set that the phrases' hashes name."""
    place = hashed(phrases).select((F.col("hash").bitwiseAND(FILTER_BITS - 1)).alias("place"))
    found = (place.groupBy(F.shiftright("place", 6).alias("at")).agg(F.expr("bit_or(shiftleft(1L, CAST(place % 64 AS INT)))").alias("bits"))
             .toArrow())  # at most FILTER_BITS / 64 rows
    out = np.zeros(FILTER_BITS // 64, np.uint64)
    out[found["at"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return out


def phrase_counts(docs: DataFrame, longest: int = LONGEST, least: int = LEAST) -> DataFrame:
    """Frequent phrases of one to ``longest`` words: lang, phrase, words and n. The row with the phrase ``TOTAL`` counts all words."""
    levels, frequent, busy = [], None, np.zeros(0, np.uint64)
    for length in range(1, longest + 1):
        found = merged_stripes(docs, length, least, frequent, busy).select("lang", _phrase().alias("phrase"), F.lit(length).alias("words"), "n")
        levels.append(found)
        if length == 1:
            every = found.where(F.col("phrase") == TOTAL).agg(F.sum("n")).first()[0] or 0
            # At most BUSY words can be this frequent.
            busy = hashed(found.where((F.col("phrase") != TOTAL) & (F.col("n") * BUSY >= every))).toArrow()["hash"].to_numpy().view(np.uint64)
        if length < longest:
            frequent = bit_map(found.where(F.col("phrase") != TOTAL))
    return reduce(DataFrame.union, levels)


def collocations(docs: DataFrame, lang_col: str = "lang", text_col: str = "text", longest: int = LONGEST, least: int = LEAST,
                 per_language: int = PER_LANGUAGE) -> DataFrame:
    """The ``per_language`` strongest phrases of each language: lang, rank, phrase, a, l, r, n and score.

    A phrase found ``a`` times is cut into a first part, found ``l`` times, and a rest, found
    ``r`` times. The score is a * a / (l * r) in millionths, at the cut where it is lowest.
    """
    docs = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    counts = phrase_counts(docs, longest, least)
    totals = counts.where(F.col("phrase") == TOTAL).select("lang", F.col("n").alias("total"))
    known = counts.where(F.col("phrase") != TOTAL)
    found = known.where("words > 1").select("lang", "phrase", "words", F.col("n").alias("a"))

    words = F.split("phrase", " ")
    parts = F.explode(F.expr("flatten(transform(sequence(2, words - 1), size -> transform(sequence(1, words - size + 1), at -> "
                             "array_join(slice(split(phrase, ' '), at, size), ' '))))"))
    largest = found.where("words > 2").select("lang", parts.alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("around"))
    free = found.join(largest, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("around") < SUBSUMED_PERCENT * F.col("a"), F.lit(True)))

    side = lambda name, count: known.select("lang", F.col("phrase").alias(name), F.col("n").alias(count))
    cuts = free.select("lang", "phrase", "words", "a", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut"))
    cuts = cuts.select("*", F.array_join(F.slice(words, F.lit(1), F.col("cut")), " ").alias("first"),
                       F.array_join(F.slice(words, F.col("cut") + 1, F.col("words") - F.col("cut")), " ").alias("rest"))
    exact = lambda name: f"CAST({name} AS DECIMAL(14, 0))"
    score = F.expr(f"({exact('a')} * {exact('a')} * 1000000) DIV ({exact('l')} * {exact('r')})")
    scored = (cuts.join(side("first", "l"), ["lang", "first"]).join(side("rest", "r"), ["lang", "rest"]).withColumn("score", score)
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("best")).select("lang", "phrase", "a", "best.*"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= per_language)
    return best.join(totals, "lang").select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", F.col("total").alias("n"), "score")


def collocations_query(spark: SparkSession, root: str) -> DataFrame:
    """The strongest phrases of two and three words of every language."""
    return collocations(read_table(spark, root, "documents"))

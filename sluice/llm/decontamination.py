"""Find passages of benchmark items in documents.

For an item of n words, every window of n words of a document is a candidate. Items and
windows get 64-bit SimHash fingerprints of their 5-word shingles. The fingerprints of
items of one length are indexed by four 16-bit blocks: two fingerprints within the radius
must agree in one block up to a quarter of the radius, so looking up near blocks misses
none. Windows within the radius are then compared exactly, by the weighted similarity of
their shingles (sum of smaller counts over sum of larger ones), and count from 0.75 on.
Windows that share no shingle with any item have similarity 0 and get no fingerprint.
An item that a text holds several times is reported for each passage: of windows that
overlap by half or more, the most similar one counts. An item under five words is one
shingle as a whole, so its passages are those that equal it.

The items are taken in blocks of ``BLOCK_ITEMS``, each compared with all documents, so that
what tasks receive stays bounded however many items there are.

Long texts are summed in blocks of ``BLOCK_SHINGLES``, and only where they share a shingle.

Defined cases: null and empty texts hold no passage, and so do items without words; repeated items and rows are each reported; an empty table on either side gives no passage;
other columns pass through, and ``leaks`` is replaced.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.llm.text_batches import text_slices
from sluice.llm.text_hashes import mix, shingle_hashes, word_hashes
from sluice.sources.tables import read_table

SHINGLE = 5
SIMILARITY = 0.75
#: At a similarity of 0.75 fingerprints differ in 11 bits on average, with a deviation of 3.
RADIUS = 24
BLOCK_ITEMS = 20_000
#: Window starts whose bits are summed at a time, at some 800 bytes of memory each.
BLOCK_SHINGLES = 1 << 16
LEAK = "array<struct<item_id:bigint,start:int,similarity:double>>"
LEAK_ARROW = pa.list_(pa.struct([("item_id", pa.int64()), ("start", pa.int32()), ("similarity", pa.float64())]))


def bit_sums(shingles: np.ndarray) -> np.ndarray:
    """Running sums, over the shingles, of +1 or -1 for each of 64 hash bits."""
    bits = np.unpackbits(mix(shingles).view(np.uint8).reshape(-1, 8), axis=1).astype(np.int32) * 2 - 1
    return np.concatenate([np.zeros((1, 64), np.int32), np.cumsum(bits, axis=0, dtype=np.int32)])


def fingerprints(sums: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """SimHash of ``size`` shingles from each start."""
    return np.packbits(sums[starts + size] - sums[starts] > 0, axis=1).view(np.uint64).ravel()


class HammingIndex:
    """Find all fingerprints within a radius of a given one."""

    _ones = np.bitwise_count(np.arange(1 << 16, dtype=np.uint16))

    def __init__(self, prints: np.ndarray, radius: int = RADIUS):
        self.prints, self.radius = prints, radius
        values = np.arange(1 << 16, dtype=np.uint16)
        self.near = np.zeros((4, 1 << 16), dtype=bool)
        for block, held in enumerate(prints.view(np.uint16).reshape(-1, 4).T):
            for value in np.unique(held):
                self.near[block] |= self._ones[values ^ value] <= radius // 4

    def search(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of positions: in ``prints``, and in the index."""
        blocks = prints.view(np.uint16).reshape(-1, 4)
        live = np.flatnonzero(np.any([self.near[b][blocks[:, b]] for b in range(4)], axis=0))
        found, item = np.nonzero(np.bitwise_count(prints[live, None] ^ self.prints[None, :]) <= self.radius)
        return live[found], item


def separate(windows: list[tuple[float, int]], size: int) -> list[tuple[float, int]]:
    """Of windows (similarity, start) of ``size`` words, the best ones that overlap by less than half."""
    taken, starts = [], []
    for similarity, start in sorted(windows, key=lambda w: (-w[0], w[1])):
        at = bisect_left(starts, start)
        if all(2 * abs(start - s) > size for s in starts[max(at - 1, 0):at + 1]):
            starts.insert(at, start)
            taken.append((similarity, start))
    return taken


class Benchmark:
    """A block of items, ready for comparison with texts."""

    def __init__(self, items: list[tuple[int, str]]):
        words, counts = word_hashes(pa.array([t or "" for _, t in items], pa.string()), lower=True)
        shingles, sizes = shingle_hashes(words, counts, SHINGLE)
        self.items, by_size = defaultdict(list), defaultdict(list)
        self.short: dict[int, dict[int, list]] = defaultdict(lambda: defaultdict(list))  # item ids by words and hash
        known = [np.zeros(0, np.uint64)]
        for (item_id, _), n, own in zip(items, counts, np.split(shingles, np.cumsum(sizes)[:-1]), strict=True):
            if n >= SHINGLE:
                self.items[len(own)].append((item_id, dict(zip(*(x.tolist() for x in np.unique(own, return_counts=True)), strict=True))))
                by_size[len(own)].append(fingerprints(bit_sums(own), np.zeros(1, np.int64), len(own)))
                known.append(own)
            elif n:
                self.short[int(n)][int(own[0])].append(item_id)
        self.index = {size: HammingIndex(np.concatenate(p)) for size, p in by_size.items()}
        self.known = np.unique(np.concatenate(known))
        self.maybe = np.zeros(1 << 20, dtype=bool)
        self.maybe[self.known >> np.uint64(44)] = True

    def shared(self, shingles: np.ndarray) -> np.ndarray:
        """Positions of the shingles that some item has."""
        at = np.flatnonzero(self.maybe[shingles >> np.uint64(44)])
        return at[np.isin(shingles[at], self.known)]

    def leaks(self, shingles: np.ndarray, shared: np.ndarray, block: int = BLOCK_SHINGLES) -> list[tuple]:
        """Similarity, start and item of every passage that one text holds, given its shingles and the shared positions."""
        starts, near = {}, defaultdict(list)
        for size in self.index:
            width = min(size, len(shingles))
            marks = np.zeros(len(shingles) + 1, dtype=np.int32)
            np.add.at(marks, np.maximum(shared - width + 1, 0), 1)
            np.add.at(marks, shared + 1, -1)
            starts[size] = np.flatnonzero(np.cumsum(marks[:-1])[:len(shingles) - width + 1] > 0)
        for first in range(0, len(shingles), block):
            own = {size: s[slice(*np.searchsorted(s, [first, first + block]))] for size, s in starts.items()}
            ends = [s[-1] + min(size, len(shingles)) for size, s in own.items() if len(s)]
            if not ends:
                continue
            sums = bit_sums(shingles[first:max(ends)])
            for size, index in self.index.items():
                width = min(size, len(shingles))
                for at, item in zip(*index.search(fingerprints(sums, own[size] - first, width)), strict=True):
                    start, weights = int(own[size][at]), self.items[size][item][1]
                    held: dict[int, int] = defaultdict(int)
                    for x in shingles[start:start + width].tolist():
                        held[x] += 1
                    common = sum(min(n, weights.get(x, 0)) for x, n in held.items())
                    similarity = common / (width + size - common)
                    if similarity >= SIMILARITY:
                        near[size, item].append((similarity, start))
        return [(x, s, self.items[size][item][0]) for (size, item), windows in near.items()
                for x, s in separate(windows, min(size, len(shingles)) + SHINGLE - 1)]

    def short_leaks(self, words: np.ndarray, counts: np.ndarray) -> dict[int, list[tuple]]:
        """By text, the passages that equal an item under ``SHINGLE`` words."""
        found = defaultdict(list)
        for n, items in self.short.items():
            shingles, sizes = shingle_hashes(words, counts, n)
            ends = np.cumsum(sizes)
            at: dict[tuple[int, int], list] = defaultdict(list)
            for i in np.flatnonzero(np.isin(shingles, np.array(list(items), np.uint64))).tolist():
                text = int(np.searchsorted(ends, i, side="right"))
                if counts[text] >= n:
                    at[text, int(shingles[i])].append((1.0, i - int(ends[text] - sizes[text])))
            for (text, shingle), windows in at.items():
                found[text] += [(x, s, item) for x, s in separate(windows, n) for item in items[shingle]]
        return found


def _sorted_leaks(found: list[tuple]) -> list[dict]:
    return [{"item_id": i, "start": s, "similarity": x} for x, s, i in sorted(found, key=lambda f: (f[1], f[2] or 0))]


def with_leaks(docs: DataFrame, items: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with ``leaks``: item_id, start (word of the text) and similarity of every passage
    of ``items`` (item_id, text) that the text holds."""
    docs = docs.drop("leaks").withColumn("leaks", F.array().cast(LEAK))
    schema, spark = T.StructType(list(docs.schema)), docs.sparkSession

    def add(block):
        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            benchmark = Benchmark(block.value)
            for whole in batches:
                found = []
                for batch in text_slices(iter([whole]), text_col, 2 << 20):
                    words, counts = word_hashes(batch[text_col], lower=True)
                    shingles, sizes = shingle_hashes(words, counts, SHINGLE)
                    shared, ends = benchmark.shared(shingles), np.cumsum(sizes)
                    borders = np.searchsorted(shared, np.concatenate([[0], ends]))
                    short = benchmark.short_leaks(words, counts)
                    for i, size in enumerate(sizes):
                        own = shared[borders[i]:borders[i + 1]]
                        first = ends[i] - size
                        long = benchmark.leaks(shingles[first:ends[i]], own - first) if len(own) else []
                        found.append(_sorted_leaks(long + short.get(i, [])))
                before = whole["leaks"].to_pylist()
                yield pa.RecordBatch.from_arrays([*whole.columns[:-1], pa.array([a + b for a, b in zip(before, found, strict=True)], LEAK_ARROW)],
                                                 names=whole.schema.names)
        return search

    block: list[tuple[int, str]] = []
    for row in items.select(F.col("item_id").cast("bigint"), "text").toLocalIterator():
        block.append(tuple(row))
        if len(block) == BLOCK_ITEMS:
            docs, block = docs.mapInArrow(add(spark.sparkContext.broadcast(block)), schema), []
    return docs.mapInArrow(add(spark.sparkContext.broadcast(block)), schema) if block else docs


def decontamination_query(spark: SparkSession, root: str) -> DataFrame:
    """Every benchmark passage in every document: doc_id, item_id, start and similarity."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return with_leaks(docs, read_table(spark, root, "benchmark")).select("doc_id", F.inline("leaks"))

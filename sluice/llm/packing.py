"""Pack documents into training sequences of several permitted lengths.

Each partition places its pieces from long to short. A piece goes into the open
sequence whose free room is smallest yet sufficient. If none fits, a new sequence is
opened. Its length is the one that will cost least per token once the pieces still to be
placed have filled it; how many of each length those are is counted over all pieces first.
At the end every sequence shrinks to the shortest permitted length that holds its contents.

The cost of a sequence is a fixed part, a part per token and a part per pair of tokens
(attention), so neither very short nor very long sequences are opened without need.

Length is the number of token ids that the tokenizer gives, plus one end mark per
document. Documents above the longest permitted length are cut at white space into
pieces that give the text back when joined; a word that alone exceeds it, as in scripts
without spaces, is cut between its tokens. Each piece has the length it has when encoded
on its own.

Defined cases: null and empty texts take one place, the end mark; repeated ids and rows
are all packed; ties go by key; an empty table gives no sequences; other columns pass
through, and those named like the results are replaced.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.llm.text_batches import text_slices
from sluice.llm.token_file import CorpusEncoder, corpus_encoder, default_tokenizer
from sluice.session import new_run_dir
from sluice.sources.tables import read_table

LENGTHS = (1024, 2048, 4096, 8192)
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def sequence_cost(length: int, fixed: float = 256.0, per_pair: float = 1 / 65536) -> float:
    return fixed + length + per_pair * length * length


def cut_word(word: str, longest: int, encoder: CorpusEncoder) -> list[tuple[str, int]]:
    """Parts of a word that holds more than ``longest`` tokens, and their lengths."""
    parts = []
    while word:
        end = 4 * longest
        while len((coded := encoder.tokenizer.encode(word[:end], add_special_tokens=False)).ids) <= longest and end < len(word):
            end *= 2
        end = min(end, len(word))
        while len(coded.ids) > longest and end > 1:  # a cut may change the tokens before it
            end = max(coded.offsets[longest][0], 1)
            coded = encoder.tokenizer.encode(word[:end], add_special_tokens=False)
        parts.append((word[:end], len(coded.ids)))
        word = word[end:]
    return parts


def cut_text(text: str, longest: int, encoder: CorpusEncoder) -> list[tuple[str, int]]:
    """Pieces of ``text`` and their lengths; the last one holds the end mark."""
    words = list(pairwise([*(m.start() for m in WORD.finditer(text)), len(text)]))
    sizes = encoder.count(pa.array([text[a:b] for a, b in words], pa.string())).tolist()
    pieces, first, held = [], 0, 0
    for (start, end), n in zip(words, sizes, strict=True):
        if held and held + n > longest:
            pieces.append((text[first:start], held))
            first, held = start, 0
        if n > longest:
            *full, (rest, n) = cut_word(text[first:end], longest, encoder)
            pieces += full
            first = end - len(rest)
        held += n
    if held >= longest:  # no room for the end mark
        return [*pieces, (text[first:], held), ("", 1)]
    return [*pieces, (text[first:], held + 1)]


def text_pieces(docs: DataFrame, text_col: str = "text", longest: int = max(LENGTHS), keep_text: bool = True,
                tokenizer_path: str | None = None) -> DataFrame:
    """One row per piece: the columns of ``docs``, ``piece`` (from 0) and ``n_tokens``."""
    tokenizer_path = tokenizer_path or default_tokenizer()
    docs = docs.drop("piece", "n_tokens")
    kept = [f for f in docs.schema if keep_text or f.name != text_col]

    def rows(batch: pa.RecordBatch, text: pa.Array, piece, n_tokens) -> pa.RecordBatch:
        columns = [text if f.name == text_col else batch[f.name] for f in kept]
        return pa.RecordBatch.from_arrays([*columns, pa.array(piece, pa.int32()), pa.array(n_tokens, pa.int32())], names=[*(f.name for f in kept), "piece", "n_tokens"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = corpus_encoder(tokenizer_path)
        for batch in text_slices(batches, text_col):
            lengths = encoder.count(batch[text_col])
            whole = batch.filter(pa.array(lengths < longest))
            yield rows(whole, whole[text_col], np.zeros(whole.num_rows), lengths[lengths < longest] + 1)
            for i in np.flatnonzero(lengths >= longest).tolist():
                texts, sizes = zip(*cut_text(batch[text_col][i].as_py(), longest, encoder), strict=True)
                others = batch.slice(i, 1).drop_columns(text_col).take(pa.array([0] * len(texts)))
                yield rows(others, pa.array(texts, pa.string()), range(len(texts)), sizes)

    schema = T.StructType([T.StructField(f.name, f.dataType) for f in kept]).add("piece", T.IntegerType()).add("n_tokens", T.IntegerType())
    return docs.mapInArrow(cut, schema)


class BestFit:
    """Open sequences by free room; ``place`` returns the number of the sequence and the start in it.

    ``ahead`` tells how many pieces of each length are still to be placed, from long to short.
    """

    def __init__(self, lengths: Sequence[int], ahead: Mapping[int, int] | None = None):
        self.lengths = sorted(lengths)
        self.ahead = dict(ahead or {})
        self.coming = sum(1 << n for n, count in self.ahead.items() if count)  # bit n is set if pieces of n tokens are ahead
        self.open: list[list[tuple[int, int]]] = [[] for _ in range(max(lengths) + 1)]
        self.rooms = 0  # bit r is set if a sequence with r free places is open
        self.count = 0

    def cost_when_filled(self, length: int, n: int) -> float:
        """Cost per token of a sequence opened at ``length`` for a piece of ``n`` tokens and filled with the longest pieces that fit."""
        used, coming = n, self.coming
        while fitting := coming & ((1 << (length - used + 1)) - 1):
            size = fitting.bit_length() - 1
            used += size * min(self.ahead[size], (length - used) // size)
            coming ^= 1 << size
        return sequence_cost(next(c for c in self.lengths if c >= used)) / used

    def length_for(self, n: int) -> int:
        """The length to open for a piece of ``n`` tokens; of equal costs the shortest."""
        return min((c for c in self.lengths if c >= n), key=lambda c: self.cost_when_filled(c, n))

    def _take(self, n: int) -> None:
        self.coming &= (1 << (n + 1)) - 1  # longer pieces have all been placed
        if self.coming >> n:
            self.ahead[n] -= 1
            if not self.ahead[n]:
                self.coming ^= 1 << n

    def place(self, n: int) -> tuple[int, int]:
        self._take(n)
        fitting = self.rooms >> n
        if fitting:
            room = n + (fitting & -fitting).bit_length() - 1
            number, start = self.open[room].pop()
            if not self.open[room]:
                self.rooms ^= 1 << room
        else:
            room = self.length_for(n)
            number, start = self.count, 0
            self.count += 1
        if room > n:
            self.open[room - n].append((number, start + n))
            self.rooms |= 1 << (room - n)
        return number, start


def pack(pieces: DataFrame, key: str = "doc_id", lengths: Sequence[int] = LENGTHS) -> DataFrame:
    """``pieces`` with ``sequence`` (id), ``start`` (place in it) and ``capacity``.

    Partitions are packed apart, so each may leave a few sequences partly filled.
    ``pieces`` is written once, since it is counted before it is packed.
    """
    spark = pieces.sparkSession
    path = new_run_dir(spark, "pieces")
    pieces.drop("sequence", "start", "capacity").write.parquet(path)
    pieces = spark.read.parquet(path)
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    counted = pieces.groupBy("n_tokens").count().orderBy("n_tokens").collect()  # a row per length, up to the longest permitted one
    share = np.diff(np.cumsum([r["count"] for r in counted]) // partitions, prepend=0).tolist()
    ahead = {r["n_tokens"]: n for r, n in zip(counted, share, strict=True)}

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins, base = BestFit(lengths, ahead), TaskContext.get().partitionId() << 40
        for batch in batches:
            placed = [bins.place(n) for n in batch["n_tokens"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([base + s for s, _ in placed], pa.int64()), pa.array([a for _, a in placed], pa.int32())],
                names=[*batch.schema.names, "sequence", "start"])

    schema = T.StructType(list(pieces.schema)).add("sequence", T.LongType()).add("start", T.IntegerType())
    placed = (pieces.repartition(partitions, F.xxhash64(key, "piece", "n_tokens"))
              .sortWithinPartitions(F.desc("n_tokens"), key, "piece").mapInArrow(place, schema))
    used = F.sum("n_tokens").over(Window.partitionBy("sequence"))
    fitting = F.array_min(F.filter(F.array(*map(F.lit, lengths)), lambda c: c >= F.col("_used")))
    return placed.withColumn("_used", used).withColumn("capacity", fitting).drop("_used")


def packing_query(spark: SparkSession, root: str) -> DataFrame:
    """The sequence, place and sequence length of every piece of every document."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return pack(text_pieces(docs, keep_text=False))

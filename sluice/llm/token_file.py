"""Token-id files with direct access to any token.

``write_token_file`` encodes every document, appends an end id and stores the ids
in document order. Ids are kept as directly addressable codes: an id is cut into
8-bit chunks, the first chunks of all ids form level 0, the second chunks of those
ids that need one form level 1, and so on. A bitmap per level marks the ids that go
on, and a rank directory counts the marks before every 64th position, so the chunks
of any token are found by arithmetic, without decoding what lies before it.

The container is a Parquet folder, which every Spark store can hold: one row is a
segment of whole documents with their ids, token counts and one code blob.

Defined cases: a null text is encoded as an empty one (only the end id); rows with
a null id come first; repeated ids and repeated rows are all kept, ordered by text;
an empty table gives an empty file; other columns are ignored.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from array import array
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.llm.text_batches import text_slices
from sluice.session import new_run_dir
from sluice.sources.tables import read_table

SEGMENT_SCHEMA = ("part int, segment int, start_in_part bigint, n_tokens bigint, "
                  "doc_ids array<bigint>, lengths array<bigint>, codes binary")
#: A letter followed by ASCII punctuation other than an apostrophe always lies on a token border.
WORD_BORDER = r"([a-zÀ-ÖØ-öø-ÿ])([!-&(-/:-@\[-`{-~])"
#: Words of lower-case letters alone, which no normalisation changes and no tokenizer pattern cuts.
PLAIN_WORD = re.compile("[a-zß-öø-ÿ]+")
#: A remembered word takes some 200 bytes.
CACHED_WORDS = 200_000
#: A call of the tokenizer costs more than a short word, so plain words are encoded this many at a time.
WORDS_PER_CALL = 64


class DirectCodes:
    """Read any position of a blob made by ``pack``."""

    def __init__(self, blob: bytes):
        magic, levels, self.size = struct.unpack_from("<4sIQ", blob)
        if magic != b"DAC1":
            raise ValueError("not a token code blob")
        self.levels, at = [], 16
        for level in range(levels):
            n, = struct.unpack_from("<Q", blob, at)
            chunks = np.frombuffer(blob, np.uint8, n, at + 8)
            at += 8 + n
            marks = ranks = None
            if level < levels - 1:
                words = -(-n // 64)
                marks = np.frombuffer(blob, "<u8", words, at)
                ranks = np.frombuffer(blob, "<u4", words, at + 8 * words)
                at += 12 * words
            self.levels.append((chunks, marks, ranks))

    @staticmethod
    def pack(ids: np.ndarray) -> bytes:
        rest = np.asarray(ids, dtype=np.uint32)
        levels = max(1, -(-int(rest.max(initial=0)).bit_length() // 8))
        out = [struct.pack("<4sIQ", b"DAC1", levels, len(rest))]
        for level in range(levels):
            out += [struct.pack("<Q", len(rest)), (rest & 255).astype(np.uint8).tobytes()]
            rest = rest >> 8
            if level < levels - 1:
                more = rest > 0
                bits = np.zeros(-(-len(more) // 64) * 64, dtype=bool)
                bits[:len(more)] = more
                marks = np.packbits(bits, bitorder="little").view("<u8")
                ranks = np.cumsum(np.bitwise_count(marks), dtype=np.int64) - np.bitwise_count(marks)
                out += [marks.tobytes(), ranks.astype("<u4").tobytes()]
                rest = rest[more]
        return b"".join(out)

    def take(self, positions: np.ndarray) -> np.ndarray:
        """The ids at ``positions``, in that order."""
        positions = np.asarray(positions, dtype=np.int64)
        out = np.zeros(len(positions), dtype=np.uint32)
        live = np.arange(len(positions))
        for level, (chunks, marks, ranks) in enumerate(self.levels):
            out[live] |= chunks[positions].astype(np.uint32) << np.uint32(8 * level)
            if marks is None:
                break
            word, bit = positions >> 6, (positions & 63).astype(np.uint64)
            held = marks[word]
            more = (held >> bit & np.uint64(1)).astype(bool)
            before = np.bitwise_count(held & ((np.uint64(1) << bit) - np.uint64(1)))
            positions, live = (ranks[word].astype(np.int64) + before)[more], live[more]
        return out


class CorpusEncoder:
    """Encode columns of texts with a tokenizer file whose tokens never cross white space.

    Each distinct word of a batch is encoded once and remembered. Texts that hold one
    of the tokenizer's special strings are encoded whole, since those may cross word borders.
    """

    def __init__(self, tokenizer_path: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.known: dict[str, bytes] = {}  # ids as unsigned 32-bit integers
        suffix, vocabulary = getattr(self.tokenizer.model, "end_of_word_suffix", None), self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)  # whether an id marks the end of a word
        if suffix:
            self.ends_word[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True

    def _encode_all(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: list[str]) -> None:
        """Remember the ids of new words."""
        plain = [w for w in words if PLAIN_WORD.fullmatch(w)] if self.ends_word.any() else []
        alone = [w for w in words if not PLAIN_WORD.fullmatch(w)] if plain else words
        lines = [plain[i:i + WORDS_PER_CALL] for i in range(0, len(plain), WORDS_PER_CALL)]
        for line, ids in zip(lines, self._encode_all([" ".join(line) for line in lines]), strict=True):
            coded = np.array(ids, dtype=np.uint32)
            ends = 4 * (np.flatnonzero(self.ends_word[coded]) + 1)
            if len(ends) == len(line):
                held = coded.tobytes()
                self.known.update(zip(line, (held[a:b] for a, b in pairwise([0, *ends.tolist()])), strict=True))
            else:  # the tokenizer has no id for the end of some word
                alone = alone + line
        self.known.update(zip(alone, (array("I", ids).tobytes() for ids in self._encode_all(alone)), strict=True))

    def _words(self, texts: pa.Array) -> tuple[list[bytes], np.ndarray, np.ndarray]:
        """The ids of each distinct word, the number of the word at every place, and the places where texts begin and end."""
        split = pc.ascii_split_whitespace(pc.replace_substring_regex(pc.ascii_lower(texts), WORD_BORDER, r"\1 \2"))
        coded = split.flatten().dictionary_encode()
        words = coded.dictionary.to_pylist()
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        self._learn([w for w in words if w not in self.known])
        borders = np.concatenate([[0], np.cumsum(pc.list_value_length(split).to_numpy())])
        return [self.known[w] for w in words], coded.indices.to_numpy(), borders

    def _with_special(self, texts: pa.Array) -> Iterator[tuple[int, list[int]]]:
        """Place and ids of the texts that hold a special string."""
        for special in self.special:
            for i in np.flatnonzero(pc.match_substring(texts, special).to_numpy(zero_copy_only=False)):
                yield i, self._encode_all([texts[int(i)].as_py()])[0]

    def count(self, texts: pa.Array) -> np.ndarray:
        """The number of token ids of every text (no nulls)."""
        found, at, borders = self._words(texts)
        sizes = np.fromiter(map(len, found), dtype=np.int64, count=len(found)) // 4
        out = np.diff(np.concatenate([[0], np.cumsum(sizes[at])])[borders])
        for i, ids in self._with_special(texts):
            out[i] = len(ids)
        return out

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Token ids of every text (no nulls)."""
        found, at, borders = self._words(texts)
        sizes = np.fromiter(map(len, found), dtype=np.int64, count=len(found)) // 4
        flat = np.frombuffer(b"".join(found), np.uint32)
        firsts = np.cumsum(sizes) - sizes
        lengths = sizes[at]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        ids = flat[np.repeat(firsts[at] - ends[:-1], lengths) + np.arange(ends[-1])]
        out = np.split(ids, ends[borders[1:-1]])
        for i, whole in self._with_special(texts):
            out[i] = np.array(whole, dtype=np.uint32)
        return out


_encoders: dict[str, CorpusEncoder] = {}


def corpus_encoder(path: str) -> CorpusEncoder:
    """One encoder per Python worker, so that words stay known from task to task."""
    if path not in _encoders:
        _encoders[path] = CorpusEncoder(path)
    return _encoders[path]


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def write_token_file(docs: DataFrame, path: str, tokenizer_path: str, end_id: int, id_col: str = "doc_id",
                     text_col: str = "text", segment_tokens: int = 1 << 20) -> None:
    """Write the ids of all documents in ascending id order to the new folder ``path``.

    A segment is closed once it holds ``segment_tokens`` ids, always after a whole document.
    """
    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = corpus_encoder(tokenizer_path), TaskContext.get().partitionId()
        number, start, doc_ids, held, size = 0, 0, [], [], 0

        def segment() -> pa.RecordBatch:
            row = {"part": part, "segment": number, "start_in_part": start, "n_tokens": size, "doc_ids": doc_ids,
                   "lengths": [len(x) for x in held], "codes": DirectCodes.pack(np.concatenate(held))}
            return pa.RecordBatch.from_pylist([row], schema=SEGMENT_ARROW)

        for batch in text_slices(batches, "text"):
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoder.encode(batch["text"]), strict=True):
                doc_ids.append(doc_id)
                held.append(np.append(ids, np.uint32(end_id)))
                size += len(ids) + 1
                if size >= segment_tokens:
                    yield segment()
                    number, start, doc_ids, held, size = number + 1, start + size, [], [], 0
        if held:
            yield segment()

    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slim = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    ordered = slim.repartitionByRange(partitions, "doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id", F.xxhash64("text"), "text")
    ordered.mapInArrow(segments, SEGMENT_SCHEMA).write.parquet(path)


SEGMENT_ARROW = pa.schema([("part", pa.int32()), ("segment", pa.int32()), ("start_in_part", pa.int64()),
                           ("n_tokens", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                           ("lengths", pa.list_(pa.int64())), ("codes", pa.binary())])


def read_segments(spark: SparkSession, path: str) -> DataFrame:
    """The stored segments with ``start``, the number of ids in the file before each.

    Only one sum per partition is put in order, so the ordering task reads as many rows
    as the file has partitions.
    """
    stored = spark.read.parquet(path)
    sums = stored.groupBy("part").agg(F.sum("n_tokens").alias("held"))
    before = sums.select("part", (F.sum("held").over(Window.orderBy("part")) - F.col("held")).alias("before"))
    return stored.join(before, "part").withColumn("start", F.col("before") + F.col("start_in_part")).drop("before")


def read_token_index(spark: SparkSession, path: str) -> DataFrame:
    """Per document, from the file alone: doc_id, start (ids before it), n_tokens, and
    ids_crc32, the checksum of its ids as little-endian unsigned 32-bit integers."""
    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                codes = DirectCodes(batch["codes"][row].as_py())
                doc_ids = batch["doc_ids"][row].values
                lengths = batch["lengths"][row].values.to_numpy()
                starts = np.cumsum(lengths) - lengths
                sums = [zlib.crc32(codes.take(np.arange(s, s + n)).astype("<u4").tobytes())
                        for s, n in zip(starts.tolist(), lengths.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [doc_ids, pa.array(starts + batch["start"][row].as_py()), pa.array(lengths), pa.array(sums, pa.int64())],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"])

    segments = read_segments(spark, path).select("start", "doc_ids", "lengths", "codes")
    return segments.mapInArrow(documents, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def token_file_query(spark: SparkSession, root: str, tokenizer_path: str | None = None) -> DataFrame:
    """Write the token file of all documents and return its index, read back from it."""
    tokenizer_path = tokenizer_path or default_tokenizer()
    path = new_run_dir(spark, "token-file")
    write_token_file(read_table(spark, root, "documents"), path, tokenizer_path, end_id=2)
    return read_token_index(spark, path)

import tempfile

import pytest
from pyspark.sql import functions as F

from sluice.plans import notes
from sluice.streaming import notes as notes_stream
from tests.oracle import assert_same, duckdb_result
from tests.streaming_util import stage_parts

CASES = [
    ("split_notes_query", "SPLIT_NOTES_SQL"),
    ("note_word_count_query", "NOTE_WORD_COUNT_SQL"),
    ("word_count_stopwords_query", "WORD_COUNT_STOPWORDS_SQL"),
    ("note_serial_number_query", "NOTE_SERIAL_NUMBER_SQL"),
]


@pytest.mark.parametrize("fn,sql", CASES)
def test_notes_match_sql(spark, sf001, fn, sql):
    got = getattr(notes, fn)(spark, sf001)
    assert_same(got, duckdb_result(sf001, getattr(notes, sql)))


SCHEMA = "inst_note_ver_id bigint, inst_no string, note_text string"


def test_split_laws_on_edge_rows(spark):
    rows = [(1, "a", "lead N12-x N8287 - y"), (2, "a", "N1-first n3 - no N12x no N/A noN5-yes"),
            (3, "a", None), (4, "a", ""), (5, "a", "N1234567890-ten digits"), (6, "a", "café N7 -déjà ")]
    df = spark.createDataFrame(rows, SCHEMA)
    got = {}
    for r in notes.split_notes(df).collect():
        got.setdefault(r.inst_note_ver_id, []).append((r.piece_no, r.piece))
    assert got[1] == [(1, "lead "), (2, "N12-x "), (3, "N8287 - y")]
    assert got[2] == [(1, "N1-first n3 - no N12x no N/A no"), (2, "N5-yes")]
    assert 3 not in got and 4 not in got
    assert got[5] == [(1, "N1234567890-ten digits")]
    assert "".join(p for _, p in got[6]) == "café N7 -déjà "


def test_serial_number_with_repeated_ids(spark):
    df = spark.createDataFrame([(i % 7,) for i in range(50)], "inst_note_ver_id bigint")
    got = notes.serial_number(spark, df, "inst_note_ver_id", partitions=4).collect()
    assert sorted(r.serial for r in got) == list(range(1, 51))
    by_id = sorted(got, key=lambda r: r.serial)
    assert [r.inst_note_ver_id for r in by_id] == sorted(r.inst_note_ver_id for r in got)


def test_stopwords_count_original_token(spark):
    df = spark.createDataFrame([(1, "a", "The AND and, And- - café Café of-1 x")], SCHEMA)
    got = {r.word: r["count"] for r in notes.word_count_without(df).collect()}
    assert got == {"The": 1, "-": 1, "café": 1, "Café": 1, "x": 1}


def test_streams_equal_batch(spark, sf0001):
    feed = spark.read.parquet(f"{sf0001}/note_texts.parquet")
    stage = tempfile.mkdtemp(prefix="notes-stage-")
    stage_parts([feed.where(F.col("inst_note_ver_id") % 2 == i) for i in range(2)], stage, "note_texts")
    kw = dict(source_dir=stage, max_files_per_trigger=1, glob="note_texts-*.parquet")
    counts = notes_stream.stream_word_count_job(spark, sf0001, out_dir=tempfile.mkdtemp(), **kw)
    assert_same(counts, notes.word_count(feed).toPandas())
    pairs, upper = notes_stream.stream_map_values_job(spark, sf0001, out_dir=tempfile.mkdtemp(), **kw)
    assert pairs.count() == feed.count() and upper.count() == feed.count()


def test_upper_full_case_mapping(spark):
    df = spark.createDataFrame([(1, "a", "façade straße"), (2, "a", None)], SCHEMA)
    got = {r.inst_note_ver_id: r.upper for r in notes.upper_pairs(df).collect()}
    assert got == {1: "FAÇADE STRASSE", 2: None}

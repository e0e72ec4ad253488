"""Field notes: cutting notes at numbered markers, token counts and serials.

A marker is 'N', one to nine digits, at most one whitespace character, then
'-' ('N72-', 'N8287 - '). Tokens are the pieces between single spaces, kept
exactly as written (case, punctuation and accents).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.text import space_tokens, stop_word_key
from sluice.operators.windows import serial_number
from sluice.sources.tables import read_table

# Zero-width split point just before every numbered note marker.
MARKER_SPLIT = r"(?=N[0-9]{1,9}\s?-)"

# Default stop words (an English list); tokens whose normalised key is one of
# these are not counted.
STOP_WORDS = ("a", "about", "after", "again", "all", "and", "any", "at", "by", "for", "from", "in", "into",
              "is", "of", "off", "on", "or", "out", "over", "up", "with")


def split_notes(notes: DataFrame, text_col: str = "note_text") -> DataFrame:
    """One row per piece; text before the first marker is a piece of its own."""
    pieces = F.split(F.col(text_col), MARKER_SPLIT, -1)
    return notes.where(F.col(text_col).isNotNull() & (F.length(text_col) > 0)) \
        .select("inst_note_ver_id", "inst_no", F.posexplode(pieces).alias("pos", "piece")) \
        .where(F.length("piece") > 0) \
        .select("inst_note_ver_id", "inst_no", (F.col("pos") + 1).cast("int").alias("piece_no"), "piece")


def tokens(notes: DataFrame, text_col: str = "note_text") -> DataFrame:
    return notes.select(F.explode(space_tokens(text_col)).alias("word"))


def word_count(notes: DataFrame, text_col: str = "note_text") -> DataFrame:
    return tokens(notes, text_col).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_count_without(notes: DataFrame, stop_words=STOP_WORDS, text_col: str = "note_text") -> DataFrame:
    """Counts of original tokens whose normalised key is not a stop word.

    The stop list is a literal set inside the filter, so no join is needed.
    """
    key = stop_word_key("word")
    return tokens(notes, text_col).where(~key.isin(*stop_words)) \
        .groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def upper_pairs(notes: DataFrame, text_col: str = "note_text") -> DataFrame:
    return notes.select("inst_note_ver_id", F.col(text_col).alias("original"), F.upper(text_col).alias("upper"))


# ---------------------------------------------------------------- queries

def _notes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "note_texts", parallel=True)


def split_notes_query(spark: SparkSession, root: str) -> DataFrame:
    return split_notes(_notes(spark, root))


def note_word_count_query(spark: SparkSession, root: str) -> DataFrame:
    return word_count(_notes(spark, root))


def word_count_stopwords_query(spark: SparkSession, root: str) -> DataFrame:
    return word_count_without(_notes(spark, root))


def note_serial_number_query(spark: SparkSession, root: str) -> DataFrame:
    return serial_number(spark, _notes(spark, root).select("inst_note_ver_id"), "inst_note_ver_id")


# ------------------------------ the same results in SQL (DuckDB), for tests

SPLIT_NOTES_SQL = r"""
SELECT inst_note_ver_id, inst_no, CAST(piece_no AS INTEGER) AS piece_no, piece FROM (
  SELECT inst_note_ver_id, inst_no, generate_subscripts(p, 1) AS piece_no, unnest(p) AS piece
  FROM (SELECT inst_note_ver_id, inst_no,
               list_filter(string_split(regexp_replace(note_text, '(N[0-9]{1,9}\s?-)', chr(1) || '\1', 'g'),
                                        chr(1)), lambda x: x <> '') AS p
        FROM note_texts WHERE note_text IS NOT NULL AND note_text <> ''))
WHERE piece <> ''"""

NOTE_WORD_COUNT_SQL = """
SELECT word, count(*) AS count FROM (SELECT unnest(string_split(note_text, ' ')) AS word FROM note_texts)
WHERE word <> '' GROUP BY word"""

WORD_COUNT_STOPWORDS_SQL = """
SELECT word, count(*) AS count FROM (SELECT unnest(string_split(note_text, ' ')) AS word FROM note_texts)
WHERE word <> '' AND regexp_replace(trim(lower(word)), '[^a-z]', '', 'g') NOT IN
  ('a', 'about', 'after', 'again', 'all', 'and', 'any', 'at', 'by', 'for', 'from', 'in', 'into',
   'is', 'of', 'off', 'on', 'or', 'out', 'over', 'up', 'with')
GROUP BY word"""

NOTE_SERIAL_NUMBER_SQL = """
SELECT inst_note_ver_id, row_number() OVER (ORDER BY inst_note_ver_id) AS serial FROM note_texts"""

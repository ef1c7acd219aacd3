"""Word counting jobs over the ``text_lines`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.operators import words
from tidewater.sources.sinks import write_key_value
from tidewater.sources.tables import read_table


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "text_lines", ["line_id", "value"])


def word_frequency_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(word, count)`` over every line of the corpus, repeated lines included."""
    return words.word_frequency(_lines(spark, tables_dir))


def write_word_frequency(spark: SparkSession, tables_dir: str, output: str) -> None:
    """Write ``word<TAB>count`` lines in UTF-8 byte order of word."""
    write_key_value(word_frequency_job(spark, tables_dir), output, "word", "count")


def file_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten words that best characterise each file against the rest of the corpus."""
    lines = read_table(spark, tables_dir, "text_lines", ["file_name", "value"])
    return words.keywords(lines, "file_name")


def word_index_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """In which files and lines of the corpus each word stands."""
    lines = read_table(spark, tables_dir, "text_lines", ["file_name", "line_no", "value"])
    return words.word_index(lines, "file_name", "line_no")


def approx_top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hundred most frequent words, counts within 0.05% of the token total."""
    return words.approx_top_words(_lines(spark, tables_dir), k=100, error=0.0005)


def approx_vocabulary_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact token total and estimated number of distinct words."""
    return words.vocabulary_size(_lines(spark, tables_dir))


# Reference SQL: word counts with Java whitespace splitting. DuckDB's lower()
# maps letters one to one, so the two multi-letter and context mappings of
# full case folding (dotted capital I, final sigma) are applied explicitly.
_WORDS_SQL = r"""
WITH toks AS (
  SELECT file_name, line_no, unnest(CASE
      WHEN value = '' THEN ['']
      WHEN regexp_matches(value, '^[ \t\n\x0B\f\r]+$') THEN []::VARCHAR[]
      ELSE regexp_split_to_array(regexp_replace(value, '[ \t\n\x0B\f\r]+$', ''),
                                 '[ \t\n\x0B\f\r]+')
    END) AS token
  FROM text_lines
), low AS (
  SELECT file_name, line_no, lower(replace(token, 'İ', 'i' || chr(775))) AS w FROM toks
), words AS (
  SELECT file_name, line_no, regexp_replace(w, '(\pL[\pM''.]*)σ([\pM''.]*)$', '\1ς\2') AS word FROM low
)"""

WORD_COUNTS_SQL = f"""{_WORDS_SQL}
SELECT word, CAST(count(*) AS BIGINT) AS count FROM words GROUP BY word
"""

WORD_INDEX_SQL = f"""{_WORDS_SQL}
SELECT word, file_name, CAST(count(*) AS BIGINT) AS count,
       list_sort(list_distinct(list(line_no))) AS line_nos
FROM words WHERE word <> '' GROUP BY word, file_name
"""

FILE_KEYWORDS_SQL = f"""{_WORDS_SQL},
c AS (SELECT file_name, word, count(*) AS n FROM words WHERE word <> '' GROUP BY ALL),
s AS (
  SELECT *, count(*) OVER (PARTITION BY word) AS files,
         round(n * ln((SELECT count(DISTINCT file_name) FROM text_lines)
                      / count(*) OVER (PARTITION BY word)), 9) AS score
  FROM c
), r AS (
  SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY score DESC, word) AS position
  FROM s WHERE score > 0
)
SELECT file_name, CAST(position AS INTEGER) AS position, word, CAST(n AS BIGINT) AS count,
       CAST(files AS BIGINT) AS files, score
FROM r WHERE position <= 10
"""

"""Text jobs over ``text_lines`` (line_id, file_path, line_no, value).

* word_count: final count per whitespace token.
* whitespace_tokens / word_tokens: one row per token with its position in the line.
* word_count_alnum: final count per ASCII word.
* running_word_count: each token occurrence with its running count in reading order.
* text_file_word_count: the word count as run on real text files.
* text_length: UTF-16 length per line.
* upper_prefix_filter: upper-cased lines that start with 'F'.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.functions.text import upper_text, utf16_length
from rivulet.operators.callers import table_function
from rivulet.operators.counts import count_by
from rivulet.operators.scan import running_aggregate
from rivulet.operators.tokens import (
    whitespace_token_column, whitespace_tokens, word_column, word_tokens,
)
from rivulet.plans.results import persist_result, write_table
from rivulet.session import new_work_dir
from rivulet.sources.tables import read_table
from rivulet.sources.text_files import read_text_lines, write_text_files

# Whitespace tokens of a line in DuckDB SQL, with the line-split rules of the library.
_WS_TOKENS_SQL = r"""
    CASE WHEN value = '' THEN ['']
         WHEN regexp_matches(value, '^[ \t\n\x0B\f\r]+[^ \t\n\x0B\f\r]')
              THEN list_concat([''], regexp_extract_all(value, '[^ \t\n\x0B\f\r]+'))
         ELSE regexp_extract_all(value, '[^ \t\n\x0B\f\r]+') END"""

WORD_COUNT_SQL = f"""
SELECT w AS word, count(*)::BIGINT AS count
FROM (SELECT unnest({_WS_TOKENS_SQL}) AS w FROM text_lines WHERE value IS NOT NULL)
GROUP BY w
"""

WHITESPACE_TOKENS_SQL = f"""
WITH t AS (SELECT line_id, {_WS_TOKENS_SQL} AS toks FROM text_lines WHERE value IS NOT NULL)
SELECT line_id, i::INTEGER AS position, toks[i] AS token
FROM t, range(1, len(toks) + 1) r(i)
"""

WORD_TOKENS_SQL = """
WITH t AS (SELECT line_id, regexp_extract_all(value, '[A-Za-z0-9_]+') AS toks
           FROM text_lines WHERE value IS NOT NULL)
SELECT line_id, i::INTEGER AS position, toks[i] AS word
FROM t, range(1, len(toks) + 1) r(i)
"""

WORD_COUNT_ALNUM_SQL = """
SELECT w AS word, count(*)::BIGINT AS count
FROM (SELECT unnest(regexp_extract_all(value, '[A-Za-z0-9_]+')) AS w
      FROM text_lines WHERE value IS NOT NULL)
GROUP BY w
"""

RUNNING_WORD_COUNT_SQL = f"""
WITH t AS (SELECT line_id, {_WS_TOKENS_SQL} AS toks FROM text_lines WHERE value IS NOT NULL),
tok AS (SELECT line_id, i::INTEGER AS position, toks[i] AS word
        FROM t, range(1, len(toks) + 1) r(i))
SELECT line_id, position, word,
       row_number() OVER (PARTITION BY word ORDER BY line_id, position)::BIGINT AS count
FROM tok
"""

TEXT_FILE_WORD_COUNT_SQL = """
WITH lines AS (SELECT regexp_replace(value, '\\r$', '') AS value
               FROM text_lines WHERE value IS NOT NULL)
""" + WORD_COUNT_SQL.replace("FROM text_lines WHERE value IS NOT NULL", "FROM lines")

TEXT_LENGTH_SQL = r"""
SELECT line_id,
       (length(value) + length(regexp_replace(value, '[^\x{10000}-\x{10FFFF}]', '', 'g')))::INTEGER
         AS length
FROM text_lines
"""

# DuckDB upper-cases 'ß' to 'ẞ'; full case mapping gives 'SS', so it is replaced first.
UPPER_PREFIX_FILTER_SQL = """
SELECT line_id, u AS value
FROM (SELECT line_id, upper(replace(value, 'ß', 'ss')) AS u FROM text_lines
      WHERE value IS NOT NULL)
WHERE starts_with(u, 'F')
"""

NEXT_WORD_SUGGESTIONS_SQL = """
WITH t AS (SELECT regexp_extract_all(value, '[A-Za-z0-9_]+') AS w FROM text_lines),
p AS (SELECT w[i] AS word, w[i + 1] AS next_word FROM t, range(1, len(w)) r(i)),
c AS (SELECT word, next_word, count(*)::BIGINT AS count FROM p GROUP BY ALL)
SELECT word, (row_number() OVER (PARTITION BY word ORDER BY count DESC, next_word))::INT AS rank, next_word, count
FROM c QUALIFY rank <= 3
"""

FILE_KEYWORDS_SQL = """
WITH t AS (SELECT file_path, unnest(regexp_extract_all(value, '[A-Za-z0-9_]+')) AS w FROM text_lines),
c AS (SELECT file_path, lower(w) AS word, count(*)::BIGINT AS count FROM t GROUP BY ALL),
s AS (SELECT *, count(*) OVER (PARTITION BY word) AS files, (SELECT count(DISTINCT file_path) FROM c) AS f FROM c),
r AS (SELECT *, round(count * ln(f / files), 6) AS score FROM s)
SELECT file_path, (row_number() OVER (PARTITION BY file_path ORDER BY score DESC, word))::INT AS rank,
       word, count, files, score
FROM r QUALIFY rank <= 10
"""


def lines(spark: SparkSession, folder: str) -> DataFrame:
    """The text_lines table with its fixed schema."""
    return read_table(spark, folder, "text_lines")


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    """(word, count) per distinct whitespace token over all lines."""
    return count_by(whitespace_token_column(lines(spark, folder)), "word")


def word_count_table(spark: SparkSession, folder: str) -> DataFrame:
    """word_count written to a result table under the shared folder."""
    return persist_result(word_count(spark, folder), "word_count")


def whitespace_token_rows(spark: SparkSession, folder: str) -> DataFrame:
    """(line_id, position, token) for every whitespace token."""
    return whitespace_tokens(lines(spark, folder), keep=["line_id"], out="token")


def word_token_rows(spark: SparkSession, folder: str) -> DataFrame:
    """(line_id, position, word) for every ASCII word."""
    return word_tokens(lines(spark, folder), keep=["line_id"], out="word")


def word_count_alnum(spark: SparkSession, folder: str) -> DataFrame:
    """(word, count) per distinct ASCII word over all lines."""
    return count_by(word_column(lines(spark, folder)), "word")


def word_count_alnum_table(spark: SparkSession, folder: str) -> DataFrame:
    """word_count_alnum written to a result table under the shared folder."""
    return persist_result(word_count_alnum(spark, folder), "word_count_alnum")


def running_word_counts(tokens: DataFrame, *, segments: int | None = None,
                        bounds: tuple[int, int] | None = None) -> DataFrame:
    """(line_id, position, word, count): occurrences of the word up to this one."""
    return running_aggregate(tokens, keys=["word"], order=["line_id", "position"],
                             value=F.lit(1), how="count", out="count", segments=segments,
                             bounds=bounds)


def running_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """(line_id, position, word, count): every token with its running count.

    Segment bounds come from the table's line ids, which saves tokenizing every line once
    more to find them."""
    source = lines(spark, folder)
    ids = source.agg(F.min("line_id").alias("lo"), F.max("line_id").alias("hi")).first()
    tokens = whitespace_tokens(source, keep=["line_id"], out="word")
    return running_word_counts(tokens, bounds=(ids["lo"], ids["hi"])).select(
        "line_id", "position", "word", "count")


def text_file_word_count_job(spark: SparkSession, folder: str, work_dir: str) -> DataFrame:
    """Write the lines as text files, read them back as lines, count whitespace tokens,
    and write the counts; returns the written counts."""
    files = f"{work_dir}/text"
    write_text_files(lines(spark, folder), files)
    counts = count_by(whitespace_token_column(read_text_lines(spark, files)), "word")
    return write_table(counts, f"{work_dir}/counts")


def text_file_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """text_file_word_count_job in a fresh folder under the shared folder."""
    return text_file_word_count_job(spark, folder, new_work_dir(spark, "text_file_word_count"))


def line_lengths(df: DataFrame) -> DataFrame:
    """(line_id, length) with the UTF-16 length of each line; works on streams too."""
    return df.select("line_id", utf16_length("value").alias("length"))


def text_length(spark: SparkSession, folder: str) -> DataFrame:
    """(line_id, length) with the UTF-16 length of every line."""
    return line_lengths(lines(spark, folder))


def upper_prefix(df: DataFrame, prefix: str = "F") -> DataFrame:
    """(line_id, value) of upper-cased lines starting with ``prefix``; works on streams."""
    upper = df.where(F.col("value").isNotNull()).select(
        "line_id", upper_text("value").alias("value"))
    return upper.where(F.col("value").startswith(prefix))


def upper_prefix_lines(spark: SparkSession, folder: str) -> DataFrame:
    """(line_id, value): upper-cased lines that start with 'F'."""
    return upper_prefix(lines(spark, folder))


def upper_prefix_filter(spark: SparkSession, folder: str) -> DataFrame:
    """The kept upper-cased lines, written out and read back."""
    return persist_result(upper_prefix_lines(spark, folder), "upper_prefix_filter")


def word_pairs(line: str) -> Iterator[tuple[str, str]]:
    """Every two successive ASCII words of a line."""
    return pairwise(re.findall("[A-Za-z0-9_]+", line))


def next_word_suggestions(spark: SparkSession, folder: str, pairs: Callable[[str], Iterable[tuple[str, str]]] = word_pairs,
                          top: int = 3) -> DataFrame:
    """(word, rank, next_word, count): the words that most often follow each word, from the
    pairs that a caller's function draws from each line."""
    drawn = table_function(lines(spark, folder), pairs, "value", "word string, next_word string")
    counts = drawn.groupBy("word", "next_word").agg(F.count(F.lit(1)).alias("count"))
    order = Window.partitionBy("word").orderBy(F.desc("count"), "next_word")
    return counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select(
        "word", "rank", "next_word", "count")


def file_keywords(spark: SparkSession, folder: str, top: int = 10) -> DataFrame:
    """(file_path, rank, word, count, files, score): the words that are frequent in a file and
    rare in the others, by count * ln(all files / files with the word)."""
    words = word_tokens(lines(spark, folder), keep=["file_path"], out="word")
    counts = words.groupBy("file_path", F.lower("word").alias("word")).agg(F.count(F.lit(1)).alias("count")).checkpoint()
    files = counts.groupBy("word").agg(F.count(F.lit(1)).alias("files"))
    total = counts.select("file_path").distinct().count()
    score = F.round(F.col("count") * F.log(F.lit(total) / F.col("files")), 6)
    order = Window.partitionBy("file_path").orderBy(F.desc("score"), "word")
    return counts.join(files, "word").withColumn("score", score).withColumn("rank", F.row_number().over(order)).where(
        F.col("rank") <= top).select("file_path", "rank", "word", "count", "files", "score")

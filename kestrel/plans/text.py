"""Jobs over lines of text: files (the ``word_lines`` table) and recorded socket connections (``socket_feed``).

Tokens are the pieces between single spaces (U+0020), split the way a JVM
``String.split(" ")`` does: trailing empty pieces are dropped, leading and
inner ones kept.  Words compare exactly (case, accents, Unicode form).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import words
from kestrel.operators.feeds import assembled_lines
from kestrel.plans.inputs import word_line_blocking
from kestrel.session import prepare
from kestrel.sources.tables import read_table


def _lines(spark: SparkSession, root: str, columns: list[str]) -> DataFrame:
    prepare(spark)
    return read_table(spark, root, "word_lines", columns)


def tokenize(spark: SparkSession, root: str) -> DataFrame:
    """One row per token (line_id, pos, token), empty leading and inner tokens kept."""
    return words.tokenize(_lines(spark, root, ["line_id", "line"]), "line", ["line_id"])


TOKENS_SQL = """
SELECT line_id, CAST(generate_subscripts(t, 1) AS INTEGER) AS pos, unnest(t) AS token
FROM (SELECT line_id,
             CASE WHEN line <> '' AND rtrim(line, ' ') = '' THEN []::VARCHAR[]
                  ELSE string_split(rtrim(line, ' '), ' ') END AS t
      FROM word_lines)
"""
TOKENIZE_SQL = TOKENS_SQL


def word_count(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of each distinct token over all lines, the empty token included."""
    return words.word_count(tokenize(spark, root))


WORD_COUNT_SQL = f"SELECT token AS word, count(*) AS n FROM ({TOKENS_SQL}) GROUP BY token"


def word_count_running(spark: SparkSession, root: str) -> DataFrame:
    """For each non-empty token occurrence (line_id, pos), the count of its word so far."""
    tokens = words.nonempty_tokens(_lines(spark, root, ["line_id", "line"]), "line", ["line_id"])
    out = words.running_word_count(tokens, ["line_id", "pos"], blocking=word_line_blocking(spark, root))
    return out.select("line_id", "pos", "word", "n")


WORD_COUNT_RUNNING_SQL = """
WITH t AS (SELECT line_id, CAST(generate_subscripts(w, 1) AS INTEGER) AS pos, unnest(w) AS word
           FROM (SELECT line_id, list_filter(string_split(line, ' '), lambda x: x <> '') AS w FROM word_lines))
SELECT line_id, pos, word, count(*) OVER (PARTITION BY word ORDER BY line_id, pos
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS n FROM t
"""


def text_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every line of every file as (file, line_no, line), exactly as stored."""
    return _lines(spark, root, ["file", "line_no", "line"])


TEXT_LINES_SQL = "SELECT file, line_no, line FROM word_lines"


def word_relevance(spark: SparkSession, root: str) -> DataFrame:
    """Words that set a file apart: occurrences in the file times ln(all files / files that hold the word)."""
    lines = _lines(spark, root, ["file", "line"])
    counts = words.nonempty_tokens(lines, "line", ["file"]).groupBy("file", "word").agg(F.count(F.lit(1)).alias("n"))
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("n_files"))
    files = lines.select(F.count_distinct("file")).scalar()
    return counts.join(spread, "word").select("file", "word", "n", "n_files", (F.col("n") * F.log(files / F.col("n_files"))).alias("score"))


WORD_RELEVANCE_SQL = f"""
WITH t AS (SELECT file, word, count(*) AS n
           FROM (SELECT file, unnest(string_split(line, ' ')) AS word FROM word_lines) WHERE word <> '' GROUP BY file, word),
f AS (SELECT word, count(*) AS n_files FROM t GROUP BY word)
SELECT file, word, n, n_files, n * ln((SELECT count(DISTINCT file) FROM word_lines) / n_files) AS score FROM t JOIN f USING (word)
"""


def socket_lines(spark: SparkSession, root: str) -> DataFrame:
    """(conn_id, line_no, line) of a recorded socket feed, put together from the pieces that arrived."""
    prepare(spark)
    feed = read_table(spark, root, "socket_feed")
    lines = assembled_lines(feed, "conn_id", "segment_id", "chunk", "received_at")
    return lines.select("conn_id", "line_no", "line")


SOCKET_LINES_SQL = """
WITH c AS (SELECT conn_id, string_split(string_agg(chunk, '' ORDER BY segment_id), chr(10)) AS parts FROM socket_feed GROUP BY conn_id),
l AS (SELECT conn_id, len(parts) AS n, generate_subscripts(parts, 1) AS line_no, unnest(parts) AS line FROM c)
SELECT conn_id, line_no, CASE WHEN ends_with(line, chr(13)) THEN left(line, -1) ELSE line END AS line FROM l WHERE line_no < n OR line <> ''
"""

"""Jobs over raw comma-separated sensor lines (the ``sensor_lines`` table).

A line is valid when, split on commas, it has at least three fields, the
second is 1-18 ASCII digits with an optional minus and the third, trimmed of
characters <= U+0020, is a finite decimal number.  ``line_id`` is the arrival
order and ``arrived_at`` the arrival time.  Every job here uses that rule and
ignores invalid lines; :func:`parse_readings` also keeps them apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from kestrel.functions.readings import reading_text, search_document
from kestrel.operators import keyed as keyed_ops
from kestrel.operators import routing, running, watermarks
from kestrel.operators.alerts import last_clock, rise_alerts
from kestrel.operators.scan import plan_blocks
from kestrel.operators.smoothing import smoothed
from kestrel.plans.inputs import line_blocking, lines_to_readings, parsed_lines, rejected_lines, valid
from kestrel.session import attempt_folder, prepare, stream_run
from kestrel.sources.csv_table import typed_fields
from kestrel.sources.tables import read_table

WINDOW_S, DELAY_S, LATENESS_S = 15, 3, 60
THRESHOLD, JUMP = 30.0, 10.0
RISE_INTERVAL_S = 10
SMOOTHING_WEIGHT = 0.1
SELECTED_SENSOR = "sensor_1"
INDEX_NAME = "sensor"
# Declared schema of the reading topic table: id, event time in seconds, temperature.
READING_TOPIC_SCHEMA = StructType([StructField("id", StringType()), StructField("ts", LongType()),
                                   StructField("temperature", DoubleType())])

VALID_LINES_SQL = r"""
SELECT line_id, arrived_at, id, CAST(ts_txt AS BIGINT) AS ts, CAST(t_txt AS DOUBLE) AS temperature
FROM (
  SELECT line_id, arrived_at, f[1] AS id, f[2] AS ts_txt, len(f) AS nf,
         regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t_txt
  FROM (SELECT line_id, arrived_at, string_split(line, ',') AS f FROM sensor_lines WHERE line IS NOT NULL)
)
WHERE nf >= 3 AND regexp_full_match(ts_txt, '-?[0-9]{1,18}')
  AND regexp_full_match(t_txt, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
  AND isfinite(TRY_CAST(t_txt AS DOUBLE))
"""


def parse_readings(spark: SparkSession, root: str) -> DataFrame:
    """Valid lines as typed readings (line_id, id, ts, temperature)."""
    return parsed_lines(spark, root)


PARSE_READINGS_SQL = f"SELECT line_id, id, ts, temperature FROM ({VALID_LINES_SQL})"


def parse_rejects(spark: SparkSession, root: str) -> DataFrame:
    """The invalid lines, unchanged with their line_id: the rejects output of the parser."""
    prepare(spark)
    return rejected_lines(read_table(spark, root, "sensor_lines", ["line_id", "line"]))


def sensor_running_min(spark: SparkSession, root: str) -> DataFrame:
    """Per sensor in arrival order: lowest temperature so far, the line holding it and this line's ts."""
    df = parsed_lines(spark, root)
    return running.running_min_by(df, "id", "line_id", "temperature", "ts", blocking=line_blocking(spark, root))


SENSOR_RUNNING_MIN_SQL = f"""
WITH v AS ({VALID_LINES_SQL}),
m AS (SELECT *, min({{'t': temperature, 'l': line_id, 's': ts}})
          OVER (PARTITION BY id ORDER BY line_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS b FROM v)
SELECT line_id, id, ts, b.t AS min_temperature, b.l AS min_line_id, b.s AS min_ts FROM m
"""


def threshold_side_output(spark: SparkSession, root: str) -> DataFrame:
    """Valid lines with their route: 'high' above 30 degrees (main output), else 'low' (side output)."""
    df = parsed_lines(spark, root)
    return routing.route_threshold(df, "temperature", THRESHOLD)


THRESHOLD_SIDE_OUTPUT_SQL = f"""
SELECT line_id, id, ts, temperature, CASE WHEN temperature > 30.0 THEN 'high' ELSE 'low' END AS route
FROM ({VALID_LINES_SQL})
"""


def jump_alert(spark: SparkSession, root: str) -> DataFrame:
    """Lines whose temperature differs from the sensor's previous line by more than 10 degrees."""
    df = parsed_lines(spark, root)
    out = running.jump_alerts(df, "id", "line_id", "temperature", JUMP, blocking=line_blocking(spark, root))
    return out.select("line_id", "id", "prev_temperature", "temperature")


JUMP_ALERT_SQL = f"""
WITH v AS ({VALID_LINES_SQL}),
p AS (SELECT *, lag(temperature) OVER (PARTITION BY id ORDER BY line_id) AS prev_temperature FROM v)
SELECT line_id, id, prev_temperature, temperature FROM p
WHERE prev_temperature IS NOT NULL AND abs(temperature - prev_temperature) > 10.0
"""


def rise_alert(spark: SparkSession, root: str) -> DataFrame:
    """Rises not followed by a fall within 10 s of arrival time: (id, fired_at, interval_s)."""
    df = parsed_lines(spark, root, ["arrived_at"])
    return rise_alerts(df, "id", "line_id", "temperature", "arrived_at", RISE_INTERVAL_S,
                       blocking=line_blocking(spark, root))


def window_lateness(spark: SparkSession, root: str) -> DataFrame:
    """Final per-sensor 15 s window results with a 3 s bound, 1 min lateness and too-late lines left out."""
    df = parsed_lines(spark, root)
    classified = watermarks.classify_lateness(df, "line_id", "ts", WINDOW_S, DELAY_S, LATENESS_S,
                                              blocking=line_blocking(spark, root))
    return watermarks.windows_after_lateness(classified, "id", "line_id", "ts", "temperature", WINDOW_S)


WINDOW_LATENESS_SQL = f"""
WITH v AS ({VALID_LINES_SQL}),
m AS (SELECT *, ts - ((ts % 15) + 15) % 15 AS ws,
             max(ts) OVER (ORDER BY line_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 3 AS wm FROM v)
SELECT id, ws AS window_start, ws + 15 AS window_end, min(temperature) AS min_temperature,
       arg_max(ts, line_id) AS last_ts
FROM m WHERE wm IS NULL OR wm < ws + 75 GROUP BY id, ws
"""


def late_rows(spark: SparkSession, root: str) -> DataFrame:
    """The side output of the windowed job: lines that arrive after their window's lateness has passed."""
    df = parsed_lines(spark, root)
    classified = watermarks.classify_lateness(df, "line_id", "ts", WINDOW_S, DELAY_S, LATENESS_S,
                                              blocking=line_blocking(spark, root))
    return (classified.where(F.col("class") == watermarks.TOO_LATE)
            .select("line_id", "id", "ts", "temperature", "window_start", "wm"))


LATE_ROWS_SQL = f"""
WITH v AS ({VALID_LINES_SQL}),
m AS (SELECT *, ts - ((ts % 15) + 15) % 15 AS ws,
             max(ts) OVER (ORDER BY line_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 3 AS wm FROM v)
SELECT line_id, id, ts, temperature, ws AS window_start, wm FROM m WHERE wm >= ws + 75
"""


def select_sensor(readings: DataFrame, sensor_id: str, view: str = "sensor_readings") -> tuple[DataFrame, DataFrame]:
    """One sensor's ``(line_id, id, temperature)``, as a table expression and as SQL over a view.

    Works on batch and streaming frames alike; the two forms give the same
    rows and an append-only result.
    """
    spark = readings.sparkSession
    by_expr = routing.filter_equals(readings, "id", sensor_id).select("line_id", "id", "temperature")
    readings.createOrReplaceTempView(view)
    by_sql = spark.sql(f"SELECT line_id, id, temperature FROM {view} WHERE id = :sensor",
                       args={"sensor": sensor_id})
    return by_expr, by_sql


def stream_table_filter(spark: SparkSession, root: str) -> DataFrame:
    """The 'sensor_1' selection over the parsed line table, answered through SQL on a view."""
    _, by_sql = select_sensor(parsed_lines(spark, root), SELECTED_SENSOR)
    return by_sql


STREAM_TABLE_FILTER_SQL = f"SELECT line_id, id, temperature FROM ({VALID_LINES_SQL}) WHERE id = 'sensor_1'"


def csv_table_sql(spark: SparkSession, root: str) -> DataFrame:
    """Lines registered as a typed reading table, then a SQL selection of 'sensor_1'."""
    typed = parsed_lines(spark, root).withColumnRenamed("ts", "timestamp")
    typed.createOrReplaceTempView("sensor_csv")
    return spark.sql("SELECT line_id, id, temperature FROM sensor_csv WHERE id = :sensor",
                     args={"sensor": SELECTED_SENSOR})


CSV_TABLE_SQL_SQL = STREAM_TABLE_FILTER_SQL


def sensor_count_changelog(spark: SparkSession, root: str) -> DataFrame:
    """The running count of lines per sensor as a retract changelog (line_id, id, is_add, cnt)."""
    parsed_lines(spark, root).createOrReplaceTempView("sensor_line_table")
    table = spark.table("sensor_line_table")
    out = keyed_ops.count_changelog(table, "id", "line_id", blocking=line_blocking(spark, root))
    return out.select("line_id", "id", "is_add", "cnt")


SENSOR_COUNT_CHANGELOG_SQL = f"""
WITH v AS ({VALID_LINES_SQL}),
k AS (SELECT line_id, id, row_number() OVER (PARTITION BY id ORDER BY line_id) AS k FROM v)
SELECT line_id, id, true AS is_add, k AS cnt FROM k
UNION ALL SELECT line_id, id, false, k - 1 FROM k WHERE k > 1
"""


def decode_csv_messages(messages: DataFrame, value: str = "line") -> DataFrame:
    """Decode every comma-separated message into ``(id, ts, temperature)``, nulls for bad fields.

    No message is dropped: fields are typed by the declared reading schema
    with the strict CSV rules, and a field that fails its type is null.
    """
    cols, _ = typed_fields(F.col(value), READING_TOPIC_SCHEMA)
    return messages.select("*", *cols)


def kafka_csv_table(spark: SparkSession, root: str) -> DataFrame:
    """Every line decoded with the declared reading schema and registered as the table ``sensor_topic``."""
    prepare(spark)
    raw = read_table(spark, root, "sensor_lines", ["line_id", "line"])
    decoded = decode_csv_messages(raw).select("line_id", "id", "ts", "temperature")
    decoded.createOrReplaceTempView("sensor_topic")
    return spark.table("sensor_topic")


KAFKA_CSV_TABLE_SQL = r"""
SELECT line_id, f[1] AS id,
       CASE WHEN regexp_full_match(f[2], '-?[0-9]{1,18}') THEN CAST(f[2] AS BIGINT) END AS ts,
       CASE WHEN regexp_full_match(t, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(t AS DOUBLE))
            THEN CAST(t AS DOUBLE) END AS temperature
FROM (SELECT line_id, f, regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t
      FROM (SELECT line_id, string_split(line, ',') AS f FROM sensor_lines))
"""


def union_sources(spark: SparkSession, root: str) -> DataFrame:
    """Valid readings and valid lines merged into one stream of readings, duplicates kept."""
    a = valid(spark, root, ["seq", "id", "ts", "temperature"]).select(
        F.lit("readings").alias("source"), F.col("seq").alias("src_id"), "id", "ts", "temperature")
    b = parsed_lines(spark, root).select(
        F.lit("sensor_lines").alias("source"), F.col("line_id").alias("src_id"), "id", "ts", "temperature")
    return routing.union_all(a, b)


UNION_SOURCES_SQL = f"""
SELECT 'readings' AS source, seq AS src_id, id, ts, temperature FROM readings
WHERE temperature IS NOT NULL AND NOT isnan(temperature)
UNION ALL SELECT 'sensor_lines', line_id, id, ts, temperature FROM ({VALID_LINES_SQL})
"""


def file_sink_records(spark: SparkSession, root: str) -> DataFrame:
    """Each valid line as the text line written to the part files of its hour-of-arrival bucket."""
    df = parsed_lines(spark, root, ["arrived_at"])
    return df.select("line_id", F.date_format("arrived_at", "yyyy-MM-dd--HH").alias("bucket"),
                     reading_text(F.col("id"), F.col("ts"), F.col("temperature")).alias("line"))


FILE_SINK_RECORDS_SQL = f"""
SELECT line_id, strftime(arrived_at AT TIME ZONE 'UTC', '%Y-%m-%d--%H') AS bucket,
       'SensorReading(' || id || ',' || CAST(ts AS VARCHAR) || ',' || CAST(temperature AS VARCHAR) || ')' AS line
FROM ({VALID_LINES_SQL})
"""


def kafka_sink_messages(spark: SparkSession, root: str) -> DataFrame:
    """Each valid line's message payload, published without a key."""
    df = parsed_lines(spark, root)
    return df.select("line_id", reading_text(F.col("id"), F.col("ts"), F.col("temperature")).alias("message"))


KAFKA_SINK_MESSAGES_SQL = f"""
SELECT line_id, 'SensorReading(' || id || ',' || CAST(ts AS VARCHAR) || ',' || CAST(temperature AS VARCHAR) || ')' AS message
FROM ({VALID_LINES_SQL})
"""


def search_index_documents(spark: SparkSession, root: str) -> DataFrame:
    """One search document per valid line for the index 'sensor': id, temperature and ts as strings."""
    df = parsed_lines(spark, root)
    return df.select("line_id", F.lit(INDEX_NAME).alias("index_name"),
                     search_document(F.col("id"), F.col("ts"), F.col("temperature")).alias("doc"))


SEARCH_INDEX_DOCUMENTS_SQL = f"""
SELECT line_id, 'sensor' AS index_name,
       MAP {{'id': id, 'temperature': CAST(temperature AS VARCHAR), 'ts': CAST(ts AS VARCHAR)}} AS doc
FROM ({VALID_LINES_SQL})
"""


def jdbc_upsert_table(spark: SparkSession, root: str) -> DataFrame:
    """The latest-temperature table after upserting every valid line into ``sensor_temps``."""
    prepare(spark)
    current = read_table(spark, root, "sensor_temps", ["id", "temp"])
    return keyed_ops.upsert_latest(current, parsed_lines(spark, root), "id", "line_id", "temperature", "temp")


JDBC_UPSERT_TABLE_SQL = f"""
WITH l AS (SELECT id, arg_max(temperature, line_id) AS t FROM ({VALID_LINES_SQL}) GROUP BY id)
SELECT coalesce(s.id, l.id) AS id, CASE WHEN l.id IS NOT NULL THEN l.t ELSE s.temp END AS temp
FROM sensor_temps s FULL OUTER JOIN l ON s.id = l.id
"""


def alert_feed(spark: SparkSession, root: str) -> DataFrame:
    """Jump alerts and rise alerts over typed readings, merged into one stream tagged by kind."""
    df = valid(spark, root, ["seq", "id", "temperature", "ingest_ts"])
    blocking = plan_blocks(read_table(spark, root, "readings", ["seq"]), "seq")
    # One previous-value scan serves both alert kinds.
    with_prev = running.keyed_previous(df, "id", "seq", "temperature", blocking=blocking)
    prev = F.col("prev_temperature")
    jumps = with_prev.where(prev.isNotNull() & (F.abs(F.col("temperature") - prev) > F.lit(JUMP))).select(
        F.lit("jump").alias("kind"), "id", F.col("ingest_ts").alias("alert_at"), "seq")
    rises = rise_alerts(with_prev, "id", "seq", "temperature", "ingest_ts", RISE_INTERVAL_S, blocking=blocking,
                        prev="prev_temperature", end_clock=last_clock(df, "ingest_ts")).select(
        F.lit("rise").alias("kind"), "id", F.col("fired_at").alias("alert_at"),
        F.lit(None).cast("bigint").alias("seq"))
    return routing.union_all(jumps, rises)


def write_parsed(spark: SparkSession, root: str, out: str, mode: str = "errorifexists") -> None:
    """Write valid lines to ``out/readings`` and invalid lines, unchanged, to ``out/rejects``."""
    prepare(spark)
    raw = read_table(spark, root, "sensor_lines", ["line_id", "line"])
    lines_to_readings(raw).write.mode(mode).parquet(f"{out.rstrip('/')}/readings")
    rejected_lines(raw).write.mode(mode).parquet(f"{out.rstrip('/')}/rejects")


def write_routes(routed: DataFrame, out: str, route: str = "route", mode: str = "errorifexists") -> None:
    """Write both outputs in one pass: ``route=high`` is the main output, ``route=low`` the side output."""
    routed.write.mode(mode).partitionBy(route).parquet(out)


def route_batches(out: str, route: str = "route"):
    """A ``foreachBatch`` function writing each micro-batch's main and side outputs in one pass.

    Each attempt at a batch gets its own folder (see
    :func:`kestrel.session.attempt_folder`), so a replay never deletes output.
    """
    def run(batch: DataFrame, batch_id: int) -> None:
        batch.write.partitionBy(route).parquet(attempt_folder(out, batch_id, stream_run(batch)))
    return run


def sensor_smoothing(spark: SparkSession, root: str) -> DataFrame:
    """Every valid line with its sensor's exponentially smoothed temperature, a tenth of it new at each line."""
    return smoothed(parsed_lines(spark, root), "id", "line_id", "temperature", SMOOTHING_WEIGHT, blocking=line_blocking(spark, root))


SENSOR_SMOOTHING_SQL = f"""
WITH RECURSIVE v AS (SELECT line_id, id, temperature, row_number() OVER (PARTITION BY id ORDER BY line_id) AS rn
                     FROM ({VALID_LINES_SQL})),
s AS (SELECT line_id, id, temperature, rn, temperature AS smoothed FROM v WHERE rn = 1
      UNION ALL
      SELECT v.line_id, v.id, v.temperature, v.rn, 0.9 * s.smoothed + 0.1 * v.temperature FROM s JOIN v ON v.id = s.id AND v.rn = s.rn + 1)
SELECT line_id, id, temperature, smoothed FROM s
"""

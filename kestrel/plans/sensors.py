"""Jobs over typed sensor readings (the ``readings`` table).

Valid readings are those whose temperature is neither null nor NaN; ids are
compared exactly; ``seq`` is the arrival order and ``ts`` the event time in
epoch seconds.  Each job has a ``*_SQL`` constant stating the same result in
plain SQL over the same tables, used by the tests as an independent check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.readings import reading_csv_line, reading_label
from kestrel.operators import keyed as keyed_ops
from kestrel.operators import feeds, routing, running, watermarks, windows
from kestrel.operators.alerts import event_deadlines as deadlines_op
from kestrel.operators.scan import BLOCK, Scan, keyed_running, plan_blocks
from kestrel.plans.inputs import readings, valid

WINDOW_S = 15          # tumbling window length, seconds
DELAY_S = 3            # disorder bound of the windowed jobs, seconds
LATENESS_S = 60        # allowed lateness, seconds
THRESHOLD = 30.0       # routing threshold, degrees
JUMP = 10.0            # jump-alert threshold, degrees
PREFIX = "sensor_1"    # id prefix kept by the prefix filter
MARKER = "sensor_1"    # sensor whose readings advance the marked watermark
HISTORY_N = 5          # readings kept by the history state
LONG_GAP_S = 60        # the longer session gap, seconds
GRID_S = 60            # step of the common time grid, seconds
SPIKE_REACH = 5        # readings before and after one that say what is typical
CURRENT_S = 300        # how long a reading stays current on the grid, seconds

VALID_READINGS_SQL = "SELECT * FROM readings WHERE temperature IS NOT NULL AND NOT isnan(temperature)"


def window_tumbling(spark: SparkSession, root: str) -> DataFrame:
    """Per sensor and 15 s event-time window: lowest temperature and last-arrived ts (no lateness cut)."""
    df = valid(spark, root, ["seq", "id", "ts", "temperature"])
    out = windows.tumbling(df, "id", "ts", WINDOW_S, windows.min_and_last("temperature", "ts", "seq"))
    return out.select("id", "window_start", "window_end", "min_temperature", "last_ts")


WINDOW_TUMBLING_SQL = f"""
WITH v AS ({VALID_READINGS_SQL})
SELECT id, ts - ((ts % 15) + 15) % 15 AS window_start, ts - ((ts % 15) + 15) % 15 + 15 AS window_end,
       min(temperature) AS min_temperature, arg_max(ts, seq) AS last_ts
FROM v GROUP BY id, window_start
"""


def running_sum(spark: SparkSession, root: str) -> DataFrame:
    """Per sensor in arrival order: sum so far, ts frozen at the first reading."""
    df = valid(spark, root, ["seq", "id", "ts", "temperature"])
    return running.running_sum(df, "id", "seq", "temperature", "ts")


RUNNING_SUM_SQL = f"""
WITH v AS ({VALID_READINGS_SQL})
SELECT seq, id, first_value(ts) OVER (PARTITION BY id ORDER BY seq) AS ts,
       sum(temperature) OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_sum
FROM v
"""


def running_min(spark: SparkSession, root: str) -> DataFrame:
    """Per sensor in arrival order: lowest temperature so far, ts frozen at the first reading."""
    df = valid(spark, root, ["seq", "id", "ts", "temperature"])
    return running.running_min(df, "id", "seq", "temperature", "ts")


RUNNING_MIN_SQL = f"""
WITH v AS ({VALID_READINGS_SQL})
SELECT seq, id, first_value(ts) OVER (PARTITION BY id ORDER BY seq) AS ts,
       min(temperature) OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS min_temperature
FROM v
"""


def running_min_max_ts(spark: SparkSession, root: str) -> DataFrame:
    """Per sensor in arrival order: lowest temperature and greatest event time so far."""
    df = valid(spark, root, ["seq", "id", "ts", "temperature"])
    return running.running_min_max_ts(df, "id", "seq", "temperature", "ts")


RUNNING_MIN_MAX_TS_SQL = f"""
WITH v AS ({VALID_READINGS_SQL})
SELECT seq, id,
       min(temperature) OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS min_temperature,
       max(ts) OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS max_ts
FROM v
"""


def group_count(spark: SparkSession, root: str) -> DataFrame:
    """Number of readings per sensor, null and NaN temperatures included."""
    return keyed_ops.group_count(readings(spark, root, ["id"]), "id")


GROUP_COUNT_SQL = "SELECT id, count(*) AS cnt FROM readings GROUP BY id"


def keyed_previous(spark: SparkSession, root: str) -> DataFrame:
    """Every reading with the sensor's previous temperature in arrival order."""
    df = valid(spark, root, ["seq", "id", "temperature"])
    out = running.keyed_previous(df, "id", "seq", "temperature")
    return out.select("seq", "id", "temperature", "prev_temperature")


KEYED_PREVIOUS_SQL = f"""
WITH v AS ({VALID_READINGS_SQL})
SELECT seq, id, temperature, lag(temperature) OVER (PARTITION BY id ORDER BY seq) AS prev_temperature FROM v
"""


def keyed_history(spark: SparkSession, root: str) -> DataFrame:
    """Every reading with the sensor's last five temperatures, oldest first."""
    df = valid(spark, root, ["seq", "id", "temperature"])
    return running.keyed_history(df, "id", "seq", "temperature", HISTORY_N).select("seq", "id", "history")


KEYED_HISTORY_SQL = f"""
WITH v AS ({VALID_READINGS_SQL})
SELECT seq, id, list(temperature) OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS history
FROM v
"""


def keyed_latest_map(spark: SparkSession, root: str) -> DataFrame:
    """Per sensor: map from UTC hour of day ('00'-'23') to the latest-arrived temperature."""
    df = valid(spark, root, ["seq", "id", "ts", "temperature"])
    hour = F.lpad(F.pmod(F.floor(F.col("ts") / 3600), F.lit(24)).cast("string"), 2, "0")
    return keyed_ops.latest_by_subkey(df, "id", hour, "seq", "temperature")


KEYED_LATEST_MAP_SQL = f"""
WITH v AS ({VALID_READINGS_SQL}),
h AS (SELECT id, lpad(CAST(((ts // 3600) % 24 + 24) % 24 AS VARCHAR), 2, '0') AS hr, arg_max(temperature, seq) AS t
      FROM v GROUP BY id, hr)
SELECT id, map_from_entries(list(struct_pack(k := hr, v := t))) AS latest FROM h GROUP BY id
"""


def keyed_reduce(spark: SparkSession, root: str) -> DataFrame:
    """Per sensor: lowest temperature and the ts of the last-arrived reading."""
    df = valid(spark, root, ["seq", "id", "ts", "temperature"])
    return keyed_ops.keyed_reduce(df, "id", "seq", "temperature", "ts")


KEYED_REDUCE_SQL = f"""
WITH v AS ({VALID_READINGS_SQL})
SELECT id, min(temperature) AS min_temperature, arg_max(ts, seq) AS last_ts FROM v GROUP BY id
"""


def jump_alert_zero_seed(spark: SparkSession, root: str) -> DataFrame:
    """Jumps of more than 10 degrees, the first reading compared with 0.0."""
    df = valid(spark, root, ["seq", "id", "temperature"])
    out = running.jump_alerts(df, "id", "seq", "temperature", JUMP, seed=0.0)
    return out.select("seq", "id", "prev_temperature", "temperature")


JUMP_ALERT_ZERO_SEED_SQL = f"""
WITH v AS ({VALID_READINGS_SQL}),
p AS (SELECT seq, id, temperature, lag(temperature, 1, 0.0) OVER (PARTITION BY id ORDER BY seq) AS prev_temperature FROM v)
SELECT seq, id, prev_temperature, temperature FROM p WHERE abs(temperature - prev_temperature) > 10.0
"""


def filter_prefix(spark: SparkSession, root: str) -> DataFrame:
    """Readings whose id starts with 'sensor_1' exactly."""
    df = readings(spark, root, ["seq", "id", "ts", "temperature"])
    return routing.filter_prefix(df, "id", PREFIX)


FILTER_PREFIX_SQL = "SELECT seq, id, ts, temperature FROM readings WHERE starts_with(id, 'sensor_1')"


def label_rows(spark: SparkSession, root: str) -> DataFrame:
    """A text label '<id> temperature' for each valid reading."""
    df = valid(spark, root, ["seq", "id"])
    return df.select("seq", reading_label(F.col("id")).alias("label"))


LABEL_ROWS_SQL = f"WITH v AS ({VALID_READINGS_SQL}) SELECT seq, id || ' temperature' AS label FROM v"


def project(spark: SparkSession, root: str) -> DataFrame:
    """Valid readings as (seq, id, temperature, ts), the field order ahead of a keyed window."""
    df = valid(spark, root, ["seq", "id", "ts", "temperature"])
    return routing.project(df, ["seq", "id", "temperature", "ts"])


PROJECT_SQL = f"WITH v AS ({VALID_READINGS_SQL}) SELECT seq, id, temperature, ts FROM v"


def route_tags(spark: SparkSession, root: str) -> DataFrame:
    """Readings tagged ['high'] above 30 degrees or ['low'], selected by the tags {high, low}."""
    df = valid(spark, root, ["seq", "id", "temperature"])
    tagged = routing.tag_threshold(df, "temperature", THRESHOLD)
    return routing.select_tags(tagged, ["high", "low"]).select("seq", "id", "temperature", "tags")


ROUTE_TAGS_SQL = f"""
WITH v AS ({VALID_READINGS_SQL})
SELECT seq, id, temperature, CASE WHEN temperature > 30.0 THEN ['high'] ELSE ['low'] END AS tags FROM v
"""


def connect_map(spark: SparkSession, root: str) -> DataFrame:
    """High readings as warnings (id, temperature) and the rest as normal notices (id only)."""
    df = valid(spark, root, ["seq", "id", "temperature"])
    high, low = routing.split_routes(routing.route_threshold(df, "temperature", THRESHOLD))
    return routing.connect_map(
        high, low,
        [F.col("seq"), F.col("id"), F.col("temperature"), F.lit("high temp warning").alias("status")],
        [F.col("seq"), F.col("id"), F.lit("normal").alias("status")],
    ).select("seq", "id", "temperature", "status")


CONNECT_MAP_SQL = f"""
WITH v AS ({VALID_READINGS_SQL})
SELECT seq, id, CASE WHEN temperature > 30.0 THEN temperature END AS temperature,
       CASE WHEN temperature > 30.0 THEN 'high temp warning' ELSE 'normal' END AS status FROM v
"""


def sink_csv_lines(spark: SparkSession, root: str) -> DataFrame:
    """The headerless CSV line 'id,ts,temperature' of every valid reading."""
    df = valid(spark, root, ["seq", "id", "ts", "temperature"])
    return df.select("seq", reading_csv_line(F.col("id"), F.col("ts"), F.col("temperature")).alias("line"))


SINK_CSV_LINES_SQL = f"""
WITH v AS ({VALID_READINGS_SQL})
SELECT seq, id || ',' || CAST(ts AS VARCHAR) || ',' || CAST(temperature AS VARCHAR) AS line FROM v
"""


def window_session(spark: SparkSession, root: str) -> DataFrame:
    """Per sensor, event-time sessions split by gaps of more than 10 s."""
    df = valid(spark, root, ["seq", "id", "ts", "temperature"])
    out = windows.gap_sessions(df, "id", "ts", 10, "seq", "temperature")
    return out.select("id", "session_start", "session_end", "n", "min_temperature", "last_ts")


WINDOW_SESSION_SQL = f"""
WITH v AS ({VALID_READINGS_SQL}),
g AS (SELECT *, CASE WHEN ts - lag(ts) OVER (PARTITION BY id ORDER BY ts, seq) <= 10 THEN 0 ELSE 1 END AS brk FROM v),
s AS (SELECT *, sum(brk) OVER (PARTITION BY id ORDER BY ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g)
SELECT id, min(ts) AS session_start, max(ts) + 10 AS session_end, count(*) AS n,
       min(temperature) AS min_temperature, arg_max(ts, seq) AS last_ts
FROM s GROUP BY id, sid
"""


def window_session_long_gap(spark: SparkSession, root: str) -> DataFrame:
    """Per sensor, event-time sessions split by gaps of more than one minute."""
    df = valid(spark, root, ["seq", "id", "ts", "temperature"])
    out = windows.gap_sessions(df, "id", "ts", LONG_GAP_S, "seq", "temperature")
    return out.select("id", "session_start", "session_end", "n", "min_temperature", "last_ts")


WINDOW_SESSION_LONG_GAP_SQL = f"""
WITH v AS ({VALID_READINGS_SQL}),
g AS (SELECT *, CASE WHEN ts - lag(ts) OVER (PARTITION BY id ORDER BY ts, seq) <= 60 THEN 0 ELSE 1 END AS brk FROM v),
s AS (SELECT *, sum(brk) OVER (PARTITION BY id ORDER BY ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g)
SELECT id, min(ts) AS session_start, max(ts) + 60 AS session_end, count(*) AS n,
       min(temperature) AS min_temperature, arg_max(ts, seq) AS last_ts
FROM s GROUP BY id, sid
"""


def running_min_latest(spark: SparkSession, root: str) -> DataFrame:
    """Per sensor in arrival order: lowest temperature so far beside the current reading's own ts."""
    df = valid(spark, root, ["seq", "id", "ts", "temperature"])
    return running.running_min_latest(df, "id", "seq", "temperature", "ts")


RUNNING_MIN_LATEST_SQL = f"""
WITH v AS ({VALID_READINGS_SQL})
SELECT seq, id, ts,
       min(temperature) OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS min_temperature
FROM v
"""


def window_count_tumbling(spark: SparkSession, root: str) -> DataFrame:
    """Per sensor, every 10 consecutive readings in arrival order; incomplete tails dropped."""
    df = valid(spark, root, ["seq", "id", "ts", "temperature"])
    return windows.count_tumbling(df, "id", "seq", "temperature", "ts", 10)


WINDOW_COUNT_TUMBLING_SQL = f"""
WITH v AS ({VALID_READINGS_SQL}),
n AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq) AS rn FROM v)
SELECT id, (rn - 1) // 10 + 1 AS window_no, min(seq) AS first_seq, max(seq) AS last_seq,
       min(temperature) AS min_temperature, arg_max(ts, seq) AS last_ts
FROM n GROUP BY id, window_no HAVING count(*) = 10
"""


def window_count_sliding(spark: SparkSession, root: str) -> DataFrame:
    """Per sensor, on every second reading, a summary of the last 10 readings or fewer."""
    df = valid(spark, root, ["seq", "id", "ts", "temperature"])
    return windows.count_sliding(df, "id", "seq", "temperature", "ts", 10, 2)


WINDOW_COUNT_SLIDING_SQL = f"""
WITH v AS ({VALID_READINGS_SQL}),
n AS (SELECT *, row_number() OVER w AS rn,
             count(*) OVER (w ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS cnt,
             min(temperature) OVER (w ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS mt
      FROM v WINDOW w AS (PARTITION BY id ORDER BY seq))
SELECT id, seq AS end_seq, cnt AS n, mt AS min_temperature, ts AS last_ts FROM n WHERE rn % 2 = 0
"""


def window_min_by(spark: SparkSession, root: str) -> DataFrame:
    """Per sensor and 15 s window, the reading with the lowest temperature (earliest wins ties)."""
    df = valid(spark, root, ["seq", "id", "ts", "temperature"])
    return windows.min_by_window(df, "id", "ts", WINDOW_S, "temperature", "seq")


WINDOW_MIN_BY_SQL = f"""
WITH v AS ({VALID_READINGS_SQL}),
r AS (SELECT *, ts - ((ts % 15) + 15) % 15 AS window_start,
             row_number() OVER (PARTITION BY id, ts - ((ts % 15) + 15) % 15 ORDER BY temperature, seq) AS rk FROM v)
SELECT id, window_start, seq, ts, temperature FROM r WHERE rk = 1
"""


def window_tumbling_offset(spark: SparkSession, root: str) -> DataFrame:
    """Per sensor, one-day processing-time windows starting at 08:00 UTC."""
    df = valid(spark, root, ["seq", "id", "ts", "temperature", "ingest_ts"])
    return windows.time_windows(df, "id", "ingest_ts", "1 day", None, "8 hours",
                                windows.min_and_last("temperature", "ts", "seq"))


WINDOW_TUMBLING_OFFSET_SQL = f"""
WITH v AS ({VALID_READINGS_SQL}),
b AS (SELECT *, (epoch_us(ingest_ts) - 28800000000) // 86400000000 * 86400000000 + 28800000000 AS s FROM v)
SELECT id, make_timestamp(s) AS window_start, make_timestamp(s + 86400000000) AS window_end,
       min(temperature) AS min_temperature, arg_max(ts, seq) AS last_ts
FROM b GROUP BY id, s
"""


def window_sliding_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Per sensor, 15 s processing-time windows sliding every 3 s."""
    df = valid(spark, root, ["seq", "id", "ts", "temperature", "ingest_ts"])
    return windows.time_windows(df, "id", "ingest_ts", "15 seconds", "3 seconds", None,
                                windows.min_and_last("temperature", "ts", "seq"))


WINDOW_SLIDING_INGEST_SQL = f"""
WITH v AS ({VALID_READINGS_SQL}),
b AS (SELECT *, unnest([0, 1, 2, 3, 4]) AS k, epoch_us(ingest_ts) // 3000000 * 3000000 AS s0 FROM v),
c AS (SELECT *, s0 - k * 3000000 AS s FROM b)
SELECT id, make_timestamp(s) AS window_start, make_timestamp(s + 15000000) AS window_end,
       min(temperature) AS min_temperature, arg_max(ts, seq) AS last_ts
FROM c GROUP BY id, s
"""


def window_sliding_count(spark: SparkSession, root: str) -> DataFrame:
    """Per sensor, readings counted in 15 s windows sliding every 5 s, under a 1 s disorder bound."""
    df = valid(spark, root, ["seq", "id", "ts"])
    return watermarks.sliding_counts_with_watermark(df, "id", "seq", "ts", 15, 5, 1)


WINDOW_SLIDING_COUNT_SQL = f"""
WITH v AS ({VALID_READINGS_SQL}),
m AS (SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1 AS wm FROM v),
e AS (SELECT id, wm, ts - ((ts % 5) + 5) % 5 - unnest([0, 5, 10]) AS window_start FROM m)
SELECT id, window_start, count(*) AS n FROM e WHERE wm IS NULL OR wm < window_start + 15 GROUP BY id, window_start
"""


def lateness_audit(spark: SparkSession, root: str) -> DataFrame:
    """Every reading with the watermark (1 s bound) it met on arrival and whether it was behind it."""
    df = readings(spark, root, ["seq", "id", "ts"])
    out = watermarks.arrival_watermark(df, "seq", "ts", 1)
    return out.select("seq", "id", "ts", "wm", watermarks.behind(F.col("ts"), F.col("wm")).alias("behind"))


LATENESS_AUDIT_SQL = """
WITH m AS (SELECT seq, id, ts, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1 AS wm
           FROM readings)
SELECT seq, id, ts, wm, coalesce(ts <= wm, false) AS behind FROM m
"""


def lateness_audit_marked(spark: SparkSession, root: str) -> DataFrame:
    """Like the lateness audit, but only readings of the marker sensor advance the watermark."""
    df = readings(spark, root, ["seq", "id", "ts"])
    out = watermarks.arrival_watermark(df, "seq", "ts", 1, marker=F.col("id") == F.lit(MARKER))
    return out.select("seq", "id", "ts", "wm", watermarks.behind(F.col("ts"), F.col("wm")).alias("behind"))


LATENESS_AUDIT_MARKED_SQL = """
WITH m AS (SELECT seq, id, ts,
                  max(CASE WHEN id = 'sensor_1' THEN ts END) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1 AS wm
           FROM readings)
SELECT seq, id, ts, wm, coalesce(ts <= wm, false) AS behind FROM m
"""


def late_data_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per 15 s window (all sensors): readings on time, late but accepted, and too late."""
    df = valid(spark, root, ["seq", "ts"])
    classified = watermarks.classify_lateness(df, "seq", "ts", WINDOW_S, DELAY_S, LATENESS_S)
    return watermarks.lateness_summary(classified).select("window_start", "on_time", "accepted", "too_late")


LATE_DATA_SUMMARY_SQL = f"""
WITH v AS ({VALID_READINGS_SQL}),
m AS (SELECT ts - ((ts % 15) + 15) % 15 AS ws,
             max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 3 AS wm FROM v)
SELECT ws AS window_start,
       count(*) FILTER (WHERE wm IS NULL OR wm < ws + 15) AS on_time,
       count(*) FILTER (WHERE wm >= ws + 15 AND wm < ws + 75) AS accepted,
       count(*) FILTER (WHERE wm >= ws + 75) AS too_late
FROM m GROUP BY ws
"""


def watermark_ascending(spark: SparkSession, root: str) -> DataFrame:
    """15 s windows per sensor under an ascending watermark: rows behind a closed window are dropped."""
    df = valid(spark, root, ["seq", "id", "ts", "temperature"])
    return watermarks.ascending_windows(df, "id", "seq", "ts", "temperature", WINDOW_S)


WATERMARK_ASCENDING_SQL = f"""
WITH v AS ({VALID_READINGS_SQL}),
m AS (SELECT *, ts - ((ts % 15) + 15) % 15 AS ws,
             max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mx FROM v)
SELECT id, ws AS window_start, ws + 15 AS window_end, min(temperature) AS min_temperature, arg_max(ts, seq) AS last_ts
FROM m WHERE mx IS NULL OR mx < ws + 15 GROUP BY id, ws
"""


def window_allowed_lateness(spark: SparkSession, root: str) -> DataFrame:
    """Every result of 15 s windows with a 3 s bound and 1 min lateness: first firings and revisions."""
    df = valid(spark, root, ["seq", "id", "ts", "temperature"])
    return watermarks.allowed_lateness_emissions(df, "id", "seq", "ts", "temperature",
                                                 WINDOW_S, DELAY_S, LATENESS_S)


WINDOW_ALLOWED_LATENESS_SQL = f"""
WITH v AS ({VALID_READINGS_SQL}),
m AS (SELECT *, ts - ((ts % 15) + 15) % 15 AS ws,
             max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - 3 AS wm_in,
             max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 3 AS wm_ex FROM v),
c AS (SELECT * FROM m WHERE wm_ex IS NULL OR wm_ex < ws + 75),
w AS (SELECT DISTINCT id, ws FROM c),
f AS (SELECT w.id, w.ws, (SELECT min(seq) FROM m WHERE m.wm_in >= w.ws + 15) AS fire FROM w),
a AS (SELECT f.id, f.ws, f.fire AS emit_seq, min(c.temperature) AS min_temperature, arg_max(c.ts, c.seq) AS last_ts
      FROM f JOIN c ON c.id = f.id AND c.ws = f.ws AND c.seq <= f.fire
      WHERE f.fire IS NOT NULL GROUP BY f.id, f.ws, f.fire),
b AS (SELECT r.id, r.ws, r.seq AS emit_seq, min(c.temperature) AS min_temperature, arg_max(c.ts, c.seq) AS last_ts
      FROM c r JOIN f ON f.id = r.id AND f.ws = r.ws AND r.seq > f.fire
      JOIN c ON c.id = r.id AND c.ws = r.ws AND c.seq <= r.seq GROUP BY r.id, r.ws, r.seq),
z AS (SELECT f.id, f.ws, NULL::BIGINT AS emit_seq, min(c.temperature) AS min_temperature, arg_max(c.ts, c.seq) AS last_ts
      FROM f JOIN c ON c.id = f.id AND c.ws = f.ws WHERE f.fire IS NULL GROUP BY f.id, f.ws)
SELECT id, ws AS window_start, emit_seq, min_temperature, last_ts FROM a
UNION ALL SELECT id, ws, emit_seq, min_temperature, last_ts FROM b
UNION ALL SELECT id, ws, emit_seq, min_temperature, last_ts FROM z
"""


def event_deadlines(spark: SparkSession, root: str) -> DataFrame:
    """Per sensor, deadlines ts + 60 s registered above 30 degrees that expire uncancelled."""
    df = valid(spark, root, ["seq", "id", "ts", "temperature"])
    return deadlines_op(df, "id", "seq", "ts", F.col("temperature") > F.lit(THRESHOLD), 60)


EVENT_DEADLINES_SQL = f"""
WITH v AS ({VALID_READINGS_SQL})
SELECT id, ts + 60 AS deadline FROM v GROUP BY id, ts + 60 HAVING arg_max(temperature > 30.0, seq)
"""


def distinct_readings(spark: SparkSession, root: str) -> DataFrame:
    """Each reading once, as it first arrived, with the number of its deliveries."""
    return feeds.distinct_deliveries(readings(spark, root, ["seq", "id", "ts", "temperature"]), "seq", ["id", "ts", "temperature"])


DISTINCT_READINGS_SQL = """
SELECT min(seq) AS seq, id, ts, temperature + 0.0 AS temperature, count(*) AS deliveries
FROM readings GROUP BY id, ts, temperature + 0.0
"""


def minute_grid(spark: SparkSession, root: str) -> DataFrame:
    """Per sensor and full minute, its latest reading of the last five minutes."""
    return feeds.latest_on_grid(valid(spark, root, ["seq", "id", "ts", "temperature"]), "id", "seq", "ts", "temperature", GRID_S, CURRENT_S)


MINUTE_GRID_SQL = f"""
WITH e AS (SELECT id, seq, ts, temperature, unnest(generate_series(ts + ((-ts) % 60 + 60) % 60, ts + 299, 60)) AS grid_ts
           FROM ({VALID_READINGS_SQL})),
r AS (SELECT *, row_number() OVER (PARTITION BY id, grid_ts ORDER BY ts DESC, seq DESC) AS newest FROM e)
SELECT id, grid_ts, ts AS reading_ts, temperature FROM r WHERE newest = 1
"""


def hot_sensor_count(spark: SparkSession, root: str) -> DataFrame:
    """How many sensors are above 30 degrees at once, at every reading that changes the number."""
    df = valid(spark, root, ["seq", "id", "ingest_ts", "temperature"])
    blocking = plan_blocks(df, "seq")
    before = running.keyed_previous(df, "id", "seq", "temperature", blocking=blocking)
    hot = lambda name: F.coalesce(F.col(name) > THRESHOLD, F.lit(False)).cast("bigint")
    changes = before.select("seq", "id", "ingest_ts", (hot("temperature") - hot("prev_temperature")).alias("change")).where("change <> 0")
    counted = keyed_running(changes.withColumn(BLOCK, blocking.column("seq")), [], ["seq"],
                            [Scan("hot_sensors", "sum", F.col("change"))], blocking=blocking)
    return counted.select("seq", "id", "ingest_ts", "hot_sensors")


HOT_SENSOR_COUNT_SQL = f"""
WITH p AS (SELECT seq, id, ingest_ts, temperature > 30 AS hot,
                  coalesce(lag(temperature) OVER (PARTITION BY id ORDER BY seq) > 30, false) AS was FROM ({VALID_READINGS_SQL}))
SELECT seq, id, ingest_ts, CAST(sum(CASE WHEN hot THEN 1 ELSE -1 END) OVER (ORDER BY seq) AS BIGINT) AS hot_sensors
FROM p WHERE hot <> was
"""


def sensor_spikes(spark: SparkSession, root: str) -> DataFrame:
    """Every finite reading with the median of the eleven around it, and whether it is over 10 degrees away from that."""
    finite = valid(spark, root, ["seq", "id", "ts", "temperature"]).where(F.abs("temperature") < float("inf"))
    typical = feeds.neighbourhood_median(finite, "id", "seq", "ts", "temperature", SPIKE_REACH)
    away = F.abs(F.col("temperature") - F.col("typical")) > F.lit(JUMP + 1e-6)
    return typical.select("seq", "id", "ts", "temperature", "typical", away.alias("is_spike"))


SENSOR_SPIKES_SQL = f"""
WITH t AS (SELECT seq, id, ts, temperature,
                  median(temperature) OVER (PARTITION BY id ORDER BY ts, seq ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING) AS typical
           FROM ({VALID_READINGS_SQL}) WHERE NOT isinf(temperature))
SELECT *, abs(temperature - typical) > 10.000001 AS is_spike FROM t
"""

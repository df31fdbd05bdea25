"""Rise alerts and the merged alert feed against a plain sequential replay of the rule."""

import datetime
import random

import pytest

from kestrel.operators import alerts
from kestrel.plans import lines
from oracle import _norm, data_dir, duck

INTERVAL_US = 10_000_000


def replay_rise_alerts(rows):
    """The rule, row by row: rows are (id, value, clock_us) in arrival order."""
    last, deadline, fired = {}, {}, []
    for key, value, clock in rows:
        for k in [k for k, d in deadline.items() if d is not None and clock >= d]:
            fired.append((k, deadline[k]))
            deadline[k] = None
        prev = last.get(key, 0.0)
        if value > prev and deadline.get(key) is None:
            deadline[key] = clock + INTERVAL_US
        elif value < prev:
            deadline[key] = None
        last[key] = value
    end = rows[-1][2]
    fired += [(k, d) for k, d in deadline.items() if d is not None and d <= end]
    return sorted(fired)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_rise_alert_job(spark, scale):
    root = data_dir(scale)
    rows = duck(root, f"SELECT id, temperature, arrived_at FROM ({lines.VALID_LINES_SQL}) ORDER BY line_id")
    want = replay_rise_alerts([(i, v, _norm(t)) for i, v, t in rows])
    got = sorted((r.id, _norm(r.fired_at)) for r in lines.rise_alert(spark, root).collect())
    assert got == want
    assert {r.interval_s for r in lines.rise_alert(spark, root).select("interval_s").distinct().collect()} == {10}


def test_alert_feed(spark):
    root = data_dir("sf0.01")
    valid = ("SELECT seq, id, temperature, ingest_ts FROM readings "
             "WHERE temperature IS NOT NULL AND NOT isnan(temperature) ORDER BY seq")
    rows = duck(root, valid)
    rises = [("rise", k, d, None) for k, d in replay_rise_alerts([(i, v, _norm(t)) for _, i, v, t in rows])]
    prev, jumps = {}, []
    for seq, key, value, t in rows:
        if key in prev and abs(value - prev[key]) > 10.0:
            jumps.append(("jump", key, _norm(t), seq))
        prev[key] = value
    got = sorted((r.kind, r.id, _norm(r.alert_at), r.seq) for r in lines.alert_feed(spark, root).collect())
    assert got == sorted(rises + jumps, key=lambda r: (r[0], r[1], r[2], r[3] or 0))


def test_the_final_clock_comes_from_all_valid_lines(spark, tmp_path):
    """The latest arrival need not be the last line; made-up lines whose clock steps back at the end."""
    base = datetime.datetime(2026, 3, 14, tzinfo=datetime.timezone.utc)
    rows = [(1, "a,100,1.0", 0), (2, "b,101,2.0", 10), (3, "b,102,2.0", 4), (4, "junk", 30)]
    rows = [(i, line, base + datetime.timedelta(seconds=s)) for i, line, s in rows]
    spark.createDataFrame(rows, "line_id BIGINT, line STRING, arrived_at TIMESTAMP") \
        .write.parquet(str(tmp_path / "sensor_lines.parquet"))
    fired = lines.rise_alert(spark, str(tmp_path)).collect()
    assert [(r.id, _norm(r.fired_at)) for r in fired] == [("a", int(base.timestamp() + 10) * 1_000_000)]


@pytest.mark.parametrize("block_rows", [7, 60, 100_000])
def test_series_that_rise_through_many_blocks(spark, block_rows):
    """Made-up series: one never falls, others seldom do; rises come in bursts and after long breaks, some at one moment."""
    random.seed(block_rows)
    last, clock, rows = dict.fromkeys("abcd", 0.0), 1_700_000_000_000_000, []
    for _ in range(900):
        key = random.choice("aaaabcd")
        last[key] += -50.0 if key != "a" and random.random() < 0.05 else random.choice([0.0, 0.5, 1.0])
        clock += random.choice([0, 300_000, 1_000_000, 2_500_000] + [30_000_000] * (random.random() < 0.1))
        rows.append((key, last[key], clock))
    df = spark.createDataFrame([(i, *x) for i, x in enumerate(rows)], "seq BIGINT, id STRING, value DOUBLE, us BIGINT")
    df = df.selectExpr("seq", "id", "value", "timestamp_micros(us) AS clock")
    found = alerts.rise_alerts(df, "id", "seq", "value", "clock", 10, block_rows)
    assert sorted((r.id, _norm(r.fired_at)) for r in found.collect()) == replay_rise_alerts(rows)
    assert alerts.rise_alerts(df.limit(0), "id", "seq", "value", "clock", 10, block_rows).count() == 0

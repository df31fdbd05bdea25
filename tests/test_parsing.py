"""Parsing rules on small hand-built rows, odd ones included."""

from pyspark.sql import functions as F

from kestrel.functions.purchases import purchase_fields
from kestrel.functions.text import space_tokens
from kestrel.plans.inputs import lines_to_readings, rejected_lines
from kestrel.plans.lines import decode_csv_messages

# Sensor lines; the second column says whether the line is valid.
LINES = [
    ("sensor_1,1773450000,31.4", True),
    ("sensor_1,1773450000,31.4\r", True),            # trailing carriage return
    ("sensor_1,1773450000, \t31.4 ", True),          # spaces and tab around the number
    ("sensor_1,1773450000,31.4,extra", True),        # extra field ignored
    ("sensor_1,1773450000,31.4sensor_2,1,2", False),  # glued readings: third field is not a number
    ("Sensor_1 ,-5,-999.0", True),                   # id kept as sent, negative ts
    ("sensor_1,1773450000,1e3", True),
    ("sensor_1,1773450000,+2", True),
    ("sensor_1, 1773450000,31.4", False),            # space before ts
    ("sensor_1,1773450000,NaN", False),
    ("sensor_1,1773450000,Infinity", False),
    ("sensor_1,1773450000,31.4C", False),
    ("sensor_1,1773450000,", False),
    ("sensor_1,1773450000,1e400", False),            # overflows to infinity
    ("sensor_1,1773450000,.5", False),
    ("sensor_1,12345678901234567890,31.4", False),   # 20 digits
    ("sensor_1,1773450000", False),
    ("", False),
    (None, False),
]


def test_reading_lines(spark):
    rows = [(i, line) for i, (line, _) in enumerate(LINES)]
    raw = spark.createDataFrame(rows, "line_id BIGINT, line STRING")
    good = {r.line_id for r in lines_to_readings(raw).collect()}
    assert good == {i for i, (_, ok) in enumerate(LINES) if ok}
    bad = {r.line_id for r in rejected_lines(raw).collect()}
    assert bad == {i for i, (_, ok) in enumerate(LINES) if not ok}
    parsed = {r.line_id: r for r in lines_to_readings(raw).collect()}
    assert parsed[5].id == "Sensor_1 " and parsed[5].ts == -5 and parsed[5].temperature == -999.0


def test_glued_line_is_rejected_by_the_number_rule(spark):
    raw = spark.createDataFrame([(1, "sensor_1,1773450000,31.4sensor_2,1,2")], "line_id BIGINT, line STRING")
    assert lines_to_readings(raw).count() == 0


def test_topic_table_keeps_every_row(spark):
    raw = spark.createDataFrame([(i, line) for i, (line, _) in enumerate(LINES)], "line_id BIGINT, line STRING")
    out = {r.line_id: r for r in decode_csv_messages(raw).collect()}
    assert len(out) == len(LINES)
    assert out[18].id is None and out[9].temperature is None and out[8].ts is None
    assert out[3].temperature == 31.4 and out[6].temperature == 1000.0


# Purchase messages (user, item, time, each followed by a tab), made up for the test.
MESSAGES = [
    ("7\tOat Flakes\t2026-03-14 00:00:12\t\n", (7, "Oat Flakes", "2026-03-14 00:00:12", False)),
    (" 7 \t\x0bSoy Sauce\x00\t2026-03-14 00:00:12\t\n", (7, "Soy Sauce", "2026-03-14 00:00:12", False)),
    ("7\tTea\t2026-02-30 10:00:00\t\n", (7, "Tea", "1970-01-01 00:00:00", True)),
    ("7\tTea\t2026-03-14 24:00:00\t\n", (7, "Tea", "1970-01-01 00:00:00", True)),
    ("7\tTea\t2026-3-14 10:00:00\t\n", (7, "Tea", "1970-01-01 00:00:00", True)),
    ("7\tTea\t2026-03-14T10:00:00\t\n", (7, "Tea", "1970-01-01 00:00:00", True)),
    ("7\tTea\t2026-03-14 10:00:00Z\t\n", (7, "Tea", "1970-01-01 00:00:00", True)),
    ("-2147483648\tTea\t2026-03-14 10:00:00", (-2147483648, "Tea", "2026-03-14 10:00:00", False)),
    ("2147483648\tTea\t2026-03-14 10:00:00", None),   # beyond 32 bits
    ("12.0\tTea\t2026-03-14 10:00:00", None),
    ("u5\tTea\t2026-03-14 10:00:00", None),
    ("7\tTea", None),                                 # date field missing
    ("", None),
    (None, None),
]


def test_purchase_messages(spark):
    df = spark.createDataFrame([(i, m) for i, (m, _) in enumerate(MESSAGES)], "msg_id BIGINT, message STRING")
    out = {r.msg_id: r.p for r in df.select("msg_id", purchase_fields(F.col("message")).alias("p")).collect()}
    for i, (_, want) in enumerate(MESSAGES):
        p = out[i]
        if want is None:
            assert not p.accepted, MESSAGES[i][0]
        else:
            assert p.accepted and (p.userid, p.items, p.create_date, p.date_fallback) == want, MESSAGES[i][0]


# Book payloads, made up for the test; the second value is the expected status.
BOOKS = [
    ('{"title": "A", "pages": 12, "price": "1.5", "published": "2020-01-01", "isbn": "978-1-09834-007-6"}', "ok"),
    ('{"title": "B", "pages": 12.5, "isbn": 9781098340076}', "ok"),
    ('{"title": "C", "pages": 3000000000, "isbn": null}', "null"),
    ('{"title": "D", "meta": {"isbn": "x"}}', "null"),
    ('{"title": "E", "isbn": "000-978-1"}', "ok"),
    ('{"title": "F", "isbn": "+978-1"}', "ok"),
    ('{"title": "G", "isbn": " 978-1"}', "reject"),
    ('{"title": "H", "isbn": "1.5"}', "reject"),
    ('{"title": "I", "isbn": "1e3"}', "reject"),
    ('{"title": "J", "isbn": "--"}', "reject"),
    ('{"title": "K", "isbn": "' + "1" * 39 + '"}', "reject"),
    ('{"title": "L", "pages": ', "reject"),
]


def test_space_tokens(spark):
    lines = ["", "   ", " a", "a  b", "a b  ", "\tx y", "é é"]
    df = spark.createDataFrame([(line,) for line in lines], "line STRING")
    got = [list(r.t) for r in df.select(space_tokens(F.col("line")).alias("t")).collect()]
    assert got == [[""], [], ["", "a"], ["a", "", "b"], ["a", "b"], ["\tx", "y"], ["é", "é"]]

import datetime as dt

from textops.sources.log_events import format_log_events, parse_log_lines

# Made-up log lines for the test, valid and broken.
LINES = [
    ("a.log", 1, '{"ts": "2026-10-01T01:56:08", "level": "info", "logger": "api", "message": "café ok"}'),
    ("a.log", 2, '{"ts": "2026-10-01T01:56:08.123Z", "level": "ERROR", "logger": "api", "message": "x\\ny", "exc": "Trace\\nback", "site": "mk-001"}'),
    ("a.log", 3, '{"ts": "2026-10-01T01:56:08", "level": "INFO", "logger": "api", "message": "trunc'),
    ("a.log", 4, ''),
    ("a.log", 5, 'plain text line'),
    ("a.log", 6, '{"ts": 5, "level": "INFO", "logger": "api", "message": "m"}'),
    ("a.log", 7, '{"ts": "2026-13-01T01:56:08", "level": "INFO", "logger": "api", "message": "m"}'),
    ("a.log", 8, '[1, 2]'),
    ("a.log", 1, '{"ts": "2026-10-01T01:56:08", "level": "info", "logger": "api", "message": "café ok"}'),
    ("b.log", 1, '{"ts": "2026-10-02T00:00:00.5", "level": "Warning", "logger": "m", "message": "n"}'),
]


def _lines(spark):
    return spark.createDataFrame(LINES, "file string, line_no long, line string")


def test_parse(spark):
    events, quarantine = parse_log_lines(_lines(spark))
    ev = {(r["file"], r["line_no"]): r for r in events.collect()}
    assert set(ev) == {("a.log", 1), ("a.log", 2), ("b.log", 1)}
    assert ev[("a.log", 1)]["level"] == "INFO" and ev[("a.log", 1)]["message"] == "café ok"
    assert ev[("a.log", 1)]["exc"] is None
    assert ev[("a.log", 2)]["ts"] == dt.datetime(2026, 10, 1, 1, 56, 8, 123000)
    assert ev[("a.log", 2)]["message"] == "x\ny" and ev[("a.log", 2)]["exc"] == "Trace\nback"
    assert ev[("b.log", 1)]["ts"] == dt.datetime(2026, 10, 2, 0, 0, 0, 500000)
    q = {r["line_no"]: r["reason"] for r in quarantine.where("file = 'a.log'").collect()}
    assert set(q) == {3, 4, 5, 6, 7, 8} and q[4] == "empty" and q[6] == "missing_or_non_string_field"


def test_write_and_round_trip(spark):
    events, _ = parse_log_lines(_lines(spark))
    lines = format_log_events(events)
    out = {(r["file"], r["line_no"]): r["line"] for r in lines.collect()}
    assert out[("a.log", 1)] == '{"ts": "2026-10-01T01:56:08", "level": "INFO", "logger": "api", "message": "café ok"}'
    assert out[("a.log", 2)].endswith('"message": "x\\ny", "exc": "Trace\\nback"}')
    again, bad = parse_log_lines(lines)
    assert bad.count() == 0
    back = {(r["file"], r["line_no"]): r for r in again.collect()}
    assert back[("a.log", 2)]["ts"] == dt.datetime(2026, 10, 1, 1, 56, 8)
    assert back[("b.log", 1)]["level"] == "WARNING"


def test_text_behind_the_object_is_not_an_event(spark):
    good = LINES[0][2]
    lines = [("c.log", 1, good + " trailing"), ("c.log", 2, good + '{"x":1}'), ("c.log", 3, good + "  "),
             ("c.log", 4, good + ', {"x":1}')]
    events, quarantine = parse_log_lines(spark.createDataFrame(lines, "file string, line_no long, line string"))
    assert [r["line_no"] for r in events.collect()] == [3]
    assert {r["reason"] for r in quarantine.collect()} == {"invalid_json"}


def test_times_are_utc_in_every_session(spark):
    from textops.functions.times import utc_day

    def seen():
        events, _ = parse_log_lines(_lines(spark))
        rows = events.selectExpr("line_no", "unix_micros(ts) AS t").collect()
        days = events.select(utc_day("ts").cast("string").alias("d")).collect()
        return sorted(map(tuple, rows)), sorted(r["d"] for r in days), sorted(r["line"] for r in format_log_events(events).collect())

    here = seen()
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert seen() == here
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_repeated_keys_are_accepted(spark):
    good = '"ts": "2026-10-01T01:56:08", "level": "INFO", "logger": "api"'
    lines = ['{%s, "message": "m", "k": 1, "k": 2}' % good, '{%s, "message": "old", "message": "m"}' % good,
             '{%s, "message": "m", "o": {"k": 1, "k": [2]}}' % good, "{'ts': 'single quotes'}", '[{"k": 1, "k": 2}]']
    events, quarantine = parse_log_lines(spark.createDataFrame([("a.log", i, x) for i, x in enumerate(lines)],
                                                               "file string, line_no long, line string"))
    assert sorted((r["line_no"], r["message"]) for r in events.collect()) == [(0, "m"), (1, "m"), (2, "m")]
    assert {r["line_no"]: r["reason"] for r in quarantine.collect()} == {3: "invalid_json", 4: "not_an_object"}

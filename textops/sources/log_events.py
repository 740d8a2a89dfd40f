"""Service log lines <-> typed log events.

Parsing reads the known fields as Spark's VARIANT type: ``schema_of_variant``
tells a JSON string from a number or an object, and ``variant_get`` decodes
escapes.  Other fields are skipped, whatever they hold and however often.  Lines that are not events go to a
quarantine with a reason instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textops.functions.text import WHITESPACE_CLASS
from textops.functions.times import utc_text

EVENT_COLUMNS = ["file", "line_no", "ts", "level", "logger", "message", "exc"]
REQUIRED_FIELDS = ("ts", "level", "logger", "message")
# 'YYYY-MM-DDTHH:MM:SS', an optional fraction of 1 to 6 digits, an optional 'Z'.
TS_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z?$"


#: Strict JSON; of a repeated key the last value counts.
JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "columnNameOfCorruptRecord": "_bad"}


def _field_type(name: str) -> Column:
    """JSON type name of a parsed field ('STRING', 'BIGINT', ...), null when absent."""
    return F.schema_of_variant(F.col(f"_v.{name}"))


def _text(name: str) -> Column:
    return F.variant_get(F.col(f"_v.{name}"), "$", "string")


def parse_log_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse ``(file, line_no, line)`` rows into ``(events, quarantine)``.

    Rows sharing (file, line_no) are one line.  An event is a JSON object
    whose ts, level, logger and message are strings and whose ts reads
    'YYYY-MM-DDTHH:MM:SS[.ffffff][Z]' as UTC.  ``exc`` is kept when present.
    """
    distinct = lines.dropDuplicates(["file", "line_no"])
    # A parser stops at the end of the first value; text behind it shows once the line stands inside another value.
    alone = [F.from_json(F.concat(F.lit(a), F.col("line"), F.lit(b)), f"v {kind}, _bad string", JSON_OPTIONS)["_bad"].isNull()
             for a, b, kind in (('{"v":', "}", "string"), ('{"v":[', "]}", "array<string>"))]
    is_object = F.col("line").rlike(r"^\s*\{")
    fields = ", ".join(f"{name} variant" for name in (*REQUIRED_FIELDS, "exc"))
    # The object is read only as one column, so that the checks below share one parse.
    staged = (distinct.withColumn("_json", alone[0] & alone[1])
              .withColumn("_v", F.when(F.col("_json") & is_object, F.from_json("line", fields, JSON_OPTIONS))))
    fields_ok = None
    for name in REQUIRED_FIELDS:
        ok = F.coalesce(_field_type(name) == F.lit("STRING"), F.lit(False))
        fields_ok = ok if fields_ok is None else fields_ok & ok
    ts_raw = _text("ts")
    ts = F.try_to_timestamp(F.concat(F.regexp_replace(ts_raw, "Z$", ""), F.lit("Z")),
                            F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSS][.SSSSS][.SSSS][.SSS][.SS][.S]XXX"))
    reason = (F.when(F.col("line").isNull() | (F.trim(F.col("line")) == ""), F.lit("empty"))
              .when(~F.col("_json"), F.lit("invalid_json"))
              .when(~is_object, F.lit("not_an_object"))
              .when(~fields_ok, F.lit("missing_or_non_string_field"))
              .when(~ts_raw.rlike(TS_PATTERN) | ts.isNull(), F.lit("bad_timestamp")))
    checked = staged.withColumn("reason", reason)
    exc = F.when(_field_type("exc") == F.lit("STRING"), _text("exc"))
    events = (checked.where(F.col("reason").isNull())
              .select("file", "line_no", ts.alias("ts"),
                      F.upper(_text("level")).alias("level"),
                      _text("logger").alias("logger"),
                      _text("message").alias("message"),
                      exc.alias("exc")))
    quarantine = checked.where(F.col("reason").isNotNull()).select("file", "line_no", "line", "reason")
    return events, quarantine


def _json_string(col) -> Column:
    """A string column as a JSON string literal (quotes and escapes, non-ASCII kept)."""
    value = F.col(col) if isinstance(col, str) else col
    wrapped = F.to_json(F.struct(value.alias("v")))  # {"v":<literal>}
    return F.substring(wrapped, F.lit(6), F.length(wrapped) - 6)


def format_log_events(events: DataFrame) -> DataFrame:
    """``(file, line_no, line)``: each event as one JSON object with keys ts,
    level, logger, message and exc (only when not null); ts at second
    resolution in UTC; ', ' between members and ': ' after keys."""
    ts_text = utc_text("ts")

    def member(key: str, value: Column) -> Column:
        return F.concat(F.lit(f'"{key}": '), value)

    body = F.concat_ws(", ",
                       member("ts", _json_string(ts_text)),
                       member("level", _json_string("level")),
                       member("logger", _json_string("logger")),
                       member("message", _json_string("message")),
                       F.when(F.col("exc").isNotNull(), member("exc", _json_string("exc"))))
    return events.select("file", "line_no", F.concat(F.lit("{"), body, F.lit("}")).alias("line"))


def error_digest(events: DataFrame) -> DataFrame:
    """Kinds of logged errors with their number and first and last time.

    Errors are of one kind when logger, message and the last line of the
    traceback agree once every run of digits reads '#'.
    """
    def pattern(col) -> Column:
        return F.regexp_replace(col, "[0-9]+", "#")

    filled = F.filter(F.split("exc", "\n"), lambda x: F.regexp_replace(x, WHITESPACE_CLASS, "") != "")
    last_line = F.coalesce(F.try_element_at(filled, F.lit(-1)), F.lit(""))
    return (events.where(F.col("level").isin("ERROR", "CRITICAL"))
            .groupBy("logger", pattern("message").alias("pattern"), pattern(last_line).alias("exception"))
            .agg(F.count(F.lit(1)).alias("events"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")))

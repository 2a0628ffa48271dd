"""Collector messages: parse, classify, stamp and route.

A message is one distinct ``log_offset`` of the collector stream; rows that
repeat an offset are stored copies, equal in every column, and count once.
Copies are removed with ``distinct()`` on the derived rows: a hash aggregate
on the whole row, cheaper than keeping the first row per offset, which needs
a sort-based aggregate when the row holds strings.  Days and hours are of the
server receive time ``recv_ts`` in UTC; a ``ts`` sent by the app (client
clock) is never trusted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.functions.messages import (
    EVENT_FIELDS,
    LAUNCH_FIELDS,
    is_json_object,
    object_members,
    one_line,
    parse_body,
    trimmed,
)
from shopflow.functions.timecols import epoch_ms, utc_date, utc_hour

LAUNCH_TYPE = "startup"
EVENT_TYPE = "event"
LAUNCH_TOPIC = "startup_topic"
EVENT_TOPIC = "event_topic"

_MSG = "_msg"


def with_message(app_log: DataFrame) -> DataFrame:
    """Add the parsed body struct as ``_msg``.

    A column of its own would be parsed again in every filter and field that looks at it.  As the only
    element of an exploded array it is parsed once for each row.
    """
    return app_log.select("*", F.explode_outer(F.array(parse_body("body"))).alias(_MSG))


def _has_mid(msg: Column) -> Column:
    return msg["mid"].isNotNull() & (msg["mid"] != F.lit(""))


def _typed(app_log: DataFrame, log_type: str, fields: list[tuple[str, str]], dedupe: bool) -> DataFrame:
    msg = F.col(_MSG)
    keep = is_json_object(msg) & (msg["logType"] == F.lit(log_type)) & _has_mid(msg)
    out = (with_message(app_log)
           .where(keep)
           .select("log_offset",
                   *[msg[src].alias(dst) for src, dst in fields],
                   epoch_ms("recv_ts").alias("ts"),
                   utc_date("recv_ts").alias("log_date"),
                   utc_hour("recv_ts").alias("log_hour")))
    return out.distinct() if dedupe else out


def parse_launches(app_log: DataFrame, dedupe: bool = True) -> DataFrame:
    """App launches as a typed table, one row per message.

    ``dedupe=False`` skips the shuffle that removes stored copies; callers
    whose result does not change under exact copies (minimums, distinct
    counts) use it.
    """
    return _typed(app_log, LAUNCH_TYPE, LAUNCH_FIELDS, dedupe)


def parse_events(app_log: DataFrame, dedupe: bool = True) -> DataFrame:
    """User actions as a typed table, one row per message."""
    return _typed(app_log, EVENT_TYPE, EVENT_FIELDS, dedupe)


def log_rejects(app_log: DataFrame) -> DataFrame:
    """Messages that are neither a valid launch nor a valid event, with the reason."""
    msg = F.col(_MSG)
    reason = (F.when(~is_json_object(msg), F.lit("bad_json"))
              .when(~_has_mid(msg), F.lit("no_mid"))
              .when(~msg["logType"].isin(LAUNCH_TYPE, EVENT_TYPE)
                    | msg["logType"].isNull(), F.lit("bad_type")))
    return (with_message(app_log)
            .select("log_offset", "recv_ts", "body", reason.alias("reason"))
            .where(F.col("reason").isNotNull())
            .distinct())


# The name ts, whose letters may be written as escapes.
TS_MEMBER = r'^"(?:t|\\u0074)(?:s|\\u0073)"\s*:'


def stamped_body(body: Column | str, ts_ms: Column, valid: Column | None = None) -> Column:
    """The body object with ``ts`` set to ``ts_ms``; all other fields stay exactly as they were written.

    Null when the body is not a JSON object.  A body whose text has no
    ``"ts"`` or escaped letter cannot hold a top-level ts, so the stamp is appended to
    its text; from other bodies the outermost ts is taken out first.  ``valid`` is the
    caller's object check, when it already parsed the body.
    """
    if valid is None:
        valid = is_json_object(parse_body(body))
    stamp = F.concat(F.lit('"ts":'), ts_ms.cast("string"), F.lit("}"))

    def with_stamp(text: Column) -> Column:
        plain = ~text.contains('"ts"') & ~text.contains("\\u")
        empty = text.rlike(r"^\{\s*\}$")
        others = F.filter(object_members(text), lambda member: ~member.rlike(TS_MEMBER))
        return (F.when(empty, F.concat(F.lit("{"), stamp))
                .when(plain, F.concat(text.substr(F.lit(1), F.length(text) - 1), F.lit(","), stamp))
                .otherwise(F.concat(F.lit("{"), F.concat_ws(",", F.concat(others, F.array(stamp))))))

    # The lambda keeps the line from being put together again for each look at it.
    return F.when(valid, F.transform(F.array(trimmed(one_line(body))), with_stamp)[0])


def stamp_logs(app_log: DataFrame, dedupe: bool = True) -> DataFrame:
    """Each JSON-object message stamped with the server receive time in ``ts``."""
    ts = epoch_ms("recv_ts")
    valid = is_json_object(F.col(_MSG))
    out = (with_message(app_log).where(valid)
           .select("log_offset", ts.alias("ts"), stamped_body("body", ts, F.lit(True)).alias("stamped"),
                   utc_date("recv_ts").alias("log_date")))
    return out.distinct() if dedupe else out


def topic_by_log_type(app_log: DataFrame) -> Column:
    msg = F.col(_MSG)
    is_launch = is_json_object(msg) & (msg["logType"] == F.lit(LAUNCH_TYPE))
    return F.when(is_launch, F.lit(LAUNCH_TOPIC)).otherwise(F.lit(EVENT_TOPIC))


def route_logs(app_log: DataFrame) -> DataFrame:
    """Topic of every message by its parsed log type."""
    return (with_message(app_log)
            .select("log_offset", topic_by_log_type(app_log).alias("topic"))
            .distinct())


def route_logs_substring(app_log: DataFrame) -> DataFrame:
    """Topic by the plain text test: a body containing ``"startup"`` (quotes included)."""
    is_launch = F.col("body").contains('"startup"')
    return (app_log
            .select("log_offset", F.when(is_launch, F.lit(LAUNCH_TOPIC))
                    .otherwise(F.lit(EVENT_TOPIC)).alias("topic"))
            .distinct())

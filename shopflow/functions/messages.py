"""Declared schema of collector message bodies and the single-pass body parser.

App messages are JSON objects.  Every field is read as text: a JSON number
keeps its decimal text (``17`` becomes ``"17"``), a nested object becomes its
JSON text and a JSON null becomes SQL NULL.  Field names match exactly.

The parser reads each body as a field of a wrapping object with a closing mark
after it, a hash of the body.  Spark stops at the end of the first JSON value, so
only the mark shows that the body left the wrapping object open.  A body that may
hold more fields after its object is also read as the only element of an array,
where fields are not allowed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT_FIELD = "_corrupt"

# JSON field name -> output column name, in output order.
LAUNCH_FIELDS = [
    ("mid", "mid"),
    ("uid", "uid"),
    ("appId", "app_id"),
    ("area", "area"),
    ("os", "os"),
    ("channel", "channel"),
    ("version", "version"),
]
EVENT_FIELDS = [
    ("mid", "mid"),
    ("uid", "uid"),
    ("appId", "app_id"),
    ("area", "area"),
    ("os", "os"),
    ("eventId", "event_id"),
    ("pageId", "page_id"),
    ("nextPageId", "next_page_id"),
    ("itemId", "item_id"),
]

END_MARK = "end_of_body"

_BODY_FIELDS = ["logType", "mid", "uid", "appId", "area", "os", "channel", "version",
                "eventId", "pageId", "nextPageId", "itemId"]

MESSAGE_SCHEMA = T.StructType([T.StructField(name, T.StringType()) for name in _BODY_FIELDS])
WRAPPED_SCHEMA = T.StructType([
    T.StructField("body", MESSAGE_SCHEMA), T.StructField(END_MARK, T.LongType()),
    T.StructField(CORRUPT_FIELD, T.StringType())])

JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT_FIELD,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}

# Characters treated as surrounding white space of a body.
WHITE_SPACE = " \t\n\r\f\u000b"


def trimmed(body: Column | str) -> Column:
    col = F.col(body) if isinstance(body, str) else body
    return F.trim(col, F.lit(WHITE_SPACE))


def one_line(body: Column | str) -> Column:
    """The body without line breaks, which can only stand between the tokens of JSON text."""
    text = F.col(body) if isinstance(body, str) else body
    has_breaks = text.contains("\n") | text.contains("\r")
    return F.when(has_breaks, F.translate(text, "\r\n", "  ")).otherwise(text)


# The end of an object and another field after it, as between the fields of a body with nested objects.
FIELD_AFTER_OBJECT = r'\}\s*,\s*"'


def parse_body(body: Column | str) -> Column:
    """Struct of the declared message fields; null when the body is not one JSON object."""
    # The lambdas keep the trimming and the parse from being repeated wherever their results are looked at.
    return F.transform(F.array(trimmed(body)), _parse_text)[0]


def _parse_text(text: Column) -> Column:
    mark = F.xxhash64(text)
    wrapped = F.concat(F.lit('{"body":'), text, F.lit(f',"{END_MARK}":'), mark.cast("string"), F.lit("}"))
    parsed = F.from_json(wrapped, WRAPPED_SCHEMA, JSON_OPTIONS)
    alone = F.size(F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>", JSON_OPTIONS)) == 1
    return F.transform(F.array(parsed), lambda p: F.when(
        text.startswith("{") & p[CORRUPT_FIELD].isNull() & (p[END_MARK] == mark)
        & F.when(text.rlike(FIELD_AFTER_OBJECT), alone).otherwise(True), p["body"]))[0]


def is_json_object(parsed: Column) -> Column:
    """True when the parsed body came from a JSON object."""
    return parsed.isNotNull()


# JSON text: a string, and a value with brackets up to MAX_NESTING deep.  Everything is matched without backtracking.
MAX_NESTING = 100
_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'


def _bracketed(depth: int) -> str:
    inner = ""
    for _ in range(depth):
        inner = r'[{\[](?:[^{}\[\]"]++|' + _STRING + (f"|{inner}" if inner else "") + r")*+[}\]]"
    return inner


MEMBER = rf'{_STRING}\s*+:\s*+(?:{_STRING}|{_bracketed(MAX_NESTING)}|[^,{{}}\[\]"\s]++)'


def object_members(text: Column) -> Column:
    """The outermost ``"name": value`` texts of a valid JSON object, each exactly as written."""
    return F.regexp_extract_all(F.substr(text, F.lit(2)), F.lit(MEMBER), 0)

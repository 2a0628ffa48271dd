"""Column expressions shared by the operators.

Everything here returns a ``pyspark.sql.Column`` built from Spark SQL
built-ins, so it stays inside whole-stage code generation or at worst in
JVM-side expression evaluation.  Nothing here runs Python per row.
"""

from shopflow.functions.timecols import (
    epoch_ms,
    utc_date,
    utc_day_start,
    utc_hour,
)
from shopflow.functions.messages import (
    EVENT_FIELDS,
    LAUNCH_FIELDS,
    MESSAGE_SCHEMA,
    is_json_object,
    parse_body,
    trimmed,
)
from shopflow.functions.masking import mask_name, mask_phone
from shopflow.functions.text import tokens
from shopflow.functions.images import image_entries, image_payload, image_value
from shopflow.functions.dates import age_in_365_day_years, has_datetime_prefix, parse_exact_date

__all__ = [
    "EVENT_FIELDS",
    "LAUNCH_FIELDS",
    "MESSAGE_SCHEMA",
    "age_in_365_day_years",
    "epoch_ms",
    "has_datetime_prefix",
    "image_entries",
    "image_payload",
    "image_value",
    "mask_name",
    "mask_phone",
    "is_json_object",
    "parse_body",
    "trimmed",
    "parse_exact_date",
    "tokens",
    "utc_date",
    "utc_day_start",
    "utc_hour",
]

"""Sources and sinks: table loaders, stream replay staging and idempotent writers."""

from shopflow.sources.tables import (
    app_log_between,
    read_app_log,
    read_binlog,
    read_report_requests,
    read_user_info,
)

__all__ = [
    "app_log_between",
    "read_app_log",
    "read_binlog",
    "read_report_requests",
    "read_user_info",
]

"""Mirror log line expressions.

A record line reads ``YYYY-MM-DD HH:MM:SS,mmm - LEVEL - message``.  Messages
the mirror writes, and the event each one is:

* ``Skipping existing: <local path>``      -> skipped
* ``Downloaded: <local path>``             -> downloaded
* ``Retry <n> failed for <url>: <error>``  -> attempt_failed
* ``Failed permanently: <url>``            -> failed
* ``Task failed: <error>``                 -> error
* anything else (other libraries' warnings) -> other
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LEVELS = ("DEBUG", "INFO", "WARNING", "ERROR", "CRITICAL")
RECORD_LINE = r"^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2},\d{3}) - (DEBUG|INFO|WARNING|ERROR|CRITICAL) - "

SKIPPED = "Skipping existing: "
DOWNLOADED = "Downloaded: "
ATTEMPT_FAILED = r"(?s)^Retry (\d+) failed for (.*?): (.*)$"
FAILED = "Failed permanently: "
TASK_ERROR = "Task failed: "


def record_time(line: Column) -> Column:
    """The record's time as a UTC timestamp (null when the text is not a
    valid date and time)."""
    text = F.when(line.rlike(RECORD_LINE), F.concat(F.substring(line, 1, 19), F.lit("."), F.substring(line, 21, 3), F.lit("Z")))
    return text.try_cast("timestamp")


def is_record_line(line: Column) -> Column:
    return record_time(line).isNotNull()


def record_level(line: Column) -> Column:
    return F.regexp_extract(line, RECORD_LINE, 2)


def record_message(line: Column) -> Column:
    """The text after ``' - LEVEL - '`` (the first line of the message)."""
    return F.regexp_replace(line, RECORD_LINE, "")


def _after(prefix: str, message: Column) -> Column:
    return message.substr(F.lit(len(prefix) + 1), F.length(message))


def event_of(message: Column) -> Column:
    return (F.when(message.startswith(SKIPPED), "skipped")
            .when(message.startswith(DOWNLOADED), "downloaded")
            .when(message.startswith("Retry ") & message.rlike(ATTEMPT_FAILED), "attempt_failed")
            .when(message.startswith(FAILED), "failed")
            .when(message.startswith(TASK_ERROR), "error")
            .otherwise("other"))


def event_fields(event: Column, message: Column) -> dict[str, Column]:
    """local_path, file_url, attempt and error of a parsed message."""
    def part(group: int) -> Column:
        return F.regexp_extract(message, ATTEMPT_FAILED, group)
    return {
        "local_path": F.when(event == "skipped", _after(SKIPPED, message))
                       .when(event == "downloaded", _after(DOWNLOADED, message)),
        "file_url": F.when(event == "attempt_failed", part(2))
                     .when(event == "failed", _after(FAILED, message)),
        "attempt": F.when(event == "attempt_failed", part(1).try_cast("int")),
        "error": F.when(event == "attempt_failed", part(3))
                  .when(event == "error", _after(TASK_ERROR, message)),
    }

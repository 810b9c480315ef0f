"""Log parsing checked against a plain sequential parser on generated logs
whose line numbers jump across the parser's line blocks."""

from __future__ import annotations

import re
from datetime import datetime, timezone

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from arcmirror.operators.logs import LINE_BLOCK, parse_mirror_log, quarantine_of, records_of

RECORD = re.compile(r"^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2},\d{3}) - (DEBUG|INFO|WARNING|ERROR|CRITICAL) - (.*)$",
                    re.S)

# Made-up log lines for the tests: mirror messages, a traceback, a cut line.
MESSAGES = [
    "Skipping existing: hdfs:///m/2024-01/a.parquet",
    "Downloaded: hdfs:///m/2024-01/b.parquet",
    "Retry 2 failed for https://h.example/x/c.parquet: 503 Server Error - retry later",
    "Failed permanently: https://h.example/x/c.parquet",
    "Task failed: [Errno 13] Permission denied",
    "Connection pool is full, discarding connection: h.example",
]
CONTINUATIONS = ["Traceback (most recent call last):", '  File "x.py", line 1, in f', "OSError: boom"]


@st.composite
def log_file(draw):
    lines, number = [], 0
    for _ in range(draw(st.integers(1, 14))):
        number += draw(st.sampled_from([1, 1, 2, LINE_BLOCK - 1, LINE_BLOCK, 3 * LINE_BLOCK + 5]))
        kind = draw(st.sampled_from(["record", "record", "record", "continuation", "cut"]))
        if kind == "record":
            level = draw(st.sampled_from(["INFO", "WARNING", "ERROR"]))
            text = f"2025-03-0{draw(st.integers(1, 9))} 10:00:0{draw(st.integers(0, 9))},123 - {level} - " \
                   f"{draw(st.sampled_from(MESSAGES))}"
        elif kind == "continuation":
            text = draw(st.sampled_from(CONTINUATIONS))
        else:
            text = "2025-03-01 10:0"
        lines.append((number, text))
    return lines


def sequential_parse(files: dict[str, list[tuple[int, str]]]):
    records, quarantine = {}, set()
    for path, lines in files.items():
        current = None
        for number, text in sorted(set(lines)):
            m = RECORD.match(text)
            if m:
                current = (path, number)
                ts = datetime.strptime(m.group(1), "%Y-%m-%d %H:%M:%S,%f").replace(tzinfo=timezone.utc)
                records[current] = [ts, m.group(2), m.group(3)]
            elif text[:1].isdigit() or current is None:
                quarantine.add((path, number, text))
            else:
                records[current][2] += "\n" + text
    return records, quarantine


@settings(max_examples=12, deadline=None, derandomize=True, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(log_file(), min_size=1, max_size=3), st.randoms(use_true_random=False))
def test_parse_matches_sequential_parser(spark, logs, rng):
    files = {f"node-{i}/mirror.log": lines for i, lines in enumerate(logs)}
    rows = [(p, n, t) for p, lines in files.items() for n, t in lines]
    rows += rng.sample(rows, len(rows) // 3)
    rng.shuffle(rows)
    parsed = parse_mirror_log(spark.createDataFrame(rows, "log_path string, line_no long, line string"))
    want_records, want_quarantine = sequential_parse(files)
    got = {(r.log_path, r.line_no): [r.ts.replace(tzinfo=timezone.utc) if r.ts.tzinfo is None else r.ts,
                                     r.level, r.message] for r in records_of(parsed).collect()}
    assert got == want_records
    assert {(r.log_path, r.line_no, r.text) for r in quarantine_of(parsed).collect()} == want_quarantine


def test_continuation_blocks_after_its_record(spark):
    far = 2 * LINE_BLOCK + 1
    lines = [("n/mirror.log", 5, "Traceback (most recent call last):"),
             ("n/mirror.log", 7, "2025-03-01 10:00:00,000 - ERROR - Task failed: boom"),
             ("n/mirror.log", far, "OSError: boom"),
             ("n/mirror.log", far + 1, "2025-03-01 10:0"),
             ("n/mirror.log", far + 2, "  at the end")]
    parsed = parse_mirror_log(spark.createDataFrame(lines, "log_path string, line_no long, line string"))
    records = {r.line_no: (r.event, r.error, r.message) for r in records_of(parsed).collect()}
    assert records == {7: ("error", "boom\nOSError: boom\n  at the end", "Task failed: boom\nOSError: boom\n  at the end")}
    assert {(r.line_no, r.reason) for r in quarantine_of(parsed).collect()} == {(5, "no_record"),
                                                                               (far + 1, "cut_short")}

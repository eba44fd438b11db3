"""Small tables for tests, from the values that a test gives."""

import os
from datetime import datetime, timezone

STAMP = datetime(2026, 3, 1, 12, 0, tzinfo=timezone.utc)


def make_files(spark, bodies, dirs=None, names=None, stamps=None):
    """A text_files-shaped DataFrame from a list of bodies (file_id = 1, 2, ...)."""
    rows = []
    for i, body in enumerate(bodies, start=1):
        rows.append(
            (
                i,
                (dirs or {}).get(i, "input/a"),
                (names or {}).get(i, f"f{i}.txt"),
                body,
                (stamps or {}).get(i, STAMP),
            )
        )
    return spark.createDataFrame(rows, "file_id BIGINT, dir STRING, name STRING, body STRING, modified_at TIMESTAMP")


def make_lines(spark, lines, file_name="f.csv"):
    """A table of CSV lines (line_id and line_no = 1, 2, ...)."""
    rows = [(i, file_name, i, line) for i, line in enumerate(lines, start=1)]
    return spark.createDataFrame(rows, "line_id BIGINT, file_name STRING, line_no INT, line STRING")


def write_tables(path, **frames):
    """Write each DataFrame as <path>/<name>.parquet, the layout the table queries read."""
    for name, df in frames.items():
        df.write.parquet(os.path.join(str(path), f"{name}.parquet"))
    return str(path)

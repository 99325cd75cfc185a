"""The log loader over real folders: a stream sink's output with its commit
log, next to legacy files of other layouts."""

import os
import tempfile
from roadpulse.sources import logs


def _write(path, text):
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_missing_folder_gives_no_rows(spark):
    files, lines = logs.scan_log_folder(spark, os.path.join(tempfile.mkdtemp(), "absent"))
    assert logs.load_log_readings(files, lines).count() == 0

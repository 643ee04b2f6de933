"""Fault injection helpers that simulate a job crash at a chosen step."""

from contextlib import contextmanager
from unittest.mock import patch

from reelmatch.files import HadoopPath


class Stopped(Exception):
    """Raised by a test to simulate a job crash."""


@contextmanager
def stop_before_write(table_name):
    """Raise `Stopped` after the table's data is written but before it is committed."""
    original_touch = HadoopPath.touch

    def touch_or_raise(marker):
        if f"/{table_name}/_commits/" in marker.uri():
            raise Stopped(f"Stopped at {table_name}")
        original_touch(marker)

    with patch.object(HadoopPath, "touch", touch_or_raise):
        yield

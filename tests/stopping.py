"""Simulate a process crash after a version's data is written but before it is committed."""

from contextlib import contextmanager
from unittest import mock

from fogtrail.sources import folders


class Stopped(Exception):
    pass


@contextmanager
def stop_before_commit(table: str = ""):
    """Raise ``Stopped`` at any commit whose path contains ``table``."""
    original_publish = folders.publish_text

    def publish_or_raise(spark, path, text):
        if table in path:
            raise Stopped(path)
        original_publish(spark, path, text)

    with mock.patch.object(folders, "publish_text", publish_or_raise):
        yield

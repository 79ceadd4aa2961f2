"""Fault injection: fail a job after its rows are staged but before they are published."""

from contextlib import contextmanager
from unittest.mock import patch

import pytest

from wardlake.storage.lake import Table


@contextmanager
def stopped_before_publishing(name: str):
    """Inject a failure just before staged rows are published to the named table, and assert that the block hits it."""
    original_publish = Table.publish
    injected_failures = []

    def publish_or_fail(table, staged, **options):
        if table.name == name and staged.parts:
            injected_failures.append(name)
            raise RuntimeError("stopped for the test")
        return original_publish(table, staged, **options)

    with patch.object(Table, "publish", publish_or_fail), pytest.raises(
        Exception
    ) as exc_info:
        yield
    assert injected_failures, f"the block failed for another reason: {exc_info.value!r}"

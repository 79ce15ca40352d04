"""Fault injection for interrupting a job just before or just after it publishes a step."""

from __future__ import annotations

from contextlib import contextmanager
from itertools import count

import pytest

from lendcurve.sources.files import HadoopFileSystem


@contextmanager
def stopped_at_step(number: int, published: bool):
    """Inject a failure after step ``number`` writes its data, and assert that the block raises."""
    original_publish = HadoopFileSystem.publish_text
    step_counter = count(1)

    def publish_with_fault(fs, *args):
        should_fail = next(step_counter) == number
        if published or not should_fail:
            original_publish(fs, *args)
        if should_fail:
            raise InterruptedError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the"
    ):
        patch.setattr(HadoopFileSystem, "publish_text", publish_with_fault)
        yield

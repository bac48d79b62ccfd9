"""Fault injection for failing a job at a chosen point."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest


@contextmanager
def stopped_at(owner: object, function: str, when: str = "") -> Iterator[None]:
    """Inject a failure into ``function`` and assert that the block raises it.

    The first call with a positional string argument containing ``when`` triggers the failure.
    """
    original = getattr(owner, function)

    def fail_on_match(*args, **kwargs):
        if any(isinstance(arg, str) and when in arg for arg in args):
            raise OSError("stopped by the test")
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(owner, function, fail_on_match)
        with pytest.raises(Exception, match="stopped by the test"):
            yield

"""Fault injection to simulate a node failure at a chosen point in a job."""

from itertools import count
from unittest.mock import patch


class Stopped(Exception):
    pass


def inject_failure(target, name, call=1, after=False):
    """Return a context manager that makes a function raise ``Stopped`` on call number ``call``.

    On that call, the original function runs before the failure only if ``after`` is true.
    """
    original = getattr(target, name)
    call_counter = count(1)

    def failing_wrapper(*args, **kwargs):
        if next(call_counter) != call:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise Stopped(name)

    return patch.object(target, name, failing_wrapper)

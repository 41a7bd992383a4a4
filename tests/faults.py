"""Fault injection helpers that simulate a crash partway through a job."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from unittest.mock import patch


class SimulatedCrash(Exception):
    """Raised by ``stop_at`` to simulate a crash."""


@contextmanager
def stop_at(owner: object, method: str, call: int = 1) -> Iterator[None]:
    """Patch a method so that call number ``call`` (1-based) raises instead of running."""
    original = getattr(owner, method)
    call_counter = count(1)

    def failing_wrapper(*args: object) -> object:
        if next(call_counter) == call:
            raise SimulatedCrash
        return original(*args)

    with patch.object(owner, method, failing_wrapper):
        yield

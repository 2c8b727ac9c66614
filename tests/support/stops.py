"""Fault injection for simulating a job crash at a chosen point."""

from unittest import mock


class Stop(Exception):
    """Raised to simulate a crash."""


def inject_failure(target: object, name: str, after: bool = False):
    """Return a context manager that patches ``target.name`` to raise ``Stop``, calling the original first if ``after``."""
    original = getattr(target, name)

    def fail(*args, **kwargs):
        if after:
            original(*args, **kwargs)
        raise Stop(name)

    return mock.patch.object(target, name, fail)

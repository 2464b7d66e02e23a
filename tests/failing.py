"""Failure injection for interrupting a job at a chosen step."""

from unittest import mock


class Stopped(Exception):
    """Raised to simulate a killed job."""


def inject_failure(target: object, attribute: str):
    """Return a context manager that patches ``target.attribute`` to raise ``Stopped`` when called."""
    return mock.patch.object(target, attribute, side_effect=Stopped)

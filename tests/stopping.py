"""Fault injection helpers for interrupting a job between table writes."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count
from pathlib import Path

from ingotrisk.sources.tables import VersionedTable

_write = VersionedTable._write
_write_hooks: dict[Path, Callable] = {}


class Stopped(Exception):
    """Raised when a test deliberately interrupts a job."""


@contextmanager
def stop_at_write(folder: Path, number: int, *, after: bool = False) -> Iterator[None]:
    """Raise :class:`Stopped` on the nth write to the tables in ``folder``.

    That write is skipped unless ``after`` is true, in which case it completes first.
    """
    call_counter = count(1)

    def write_or_stop(*arguments):
        should_stop = next(call_counter) == number
        if after or not should_stop:
            _write(*arguments)
        if should_stop:
            raise Stopped

    VersionedTable._write = _write_with_hook
    _write_hooks[folder] = write_or_stop
    try:
        yield
    finally:
        del _write_hooks[folder]


def _write_with_hook(table: VersionedTable, *arguments) -> None:
    """Dispatch a write to the hook registered for the table's folder.

    Tests run concurrently, so tables in folders without a hook are written as usual.
    """
    _write_hooks.get(Path(table.path).parent, _write)(table, *arguments)

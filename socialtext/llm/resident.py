"""Large models that Python workers keep from task to task."""

from __future__ import annotations

from collections.abc import Callable, Hashable
from typing import TypeVar

T = TypeVar("T")
_held: dict[tuple, object] = {}


def resident(make: Callable[..., T], *args: Hashable) -> T:
    """What ``make(*args)`` returns, kept until another is asked for.

    Workers live on after a job, so a chain of jobs would otherwise gather the
    models of all of them in each worker.
    """
    if (make, args) not in _held:
        _held.clear()
        _held[make, args] = make(*args)
    return _held[make, args]

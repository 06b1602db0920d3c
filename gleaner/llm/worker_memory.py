"""What a Python worker remembers between batches, for one operator at a time.

Spark uses its Python workers again for later jobs. What one operator has
remembered there would stay beside what the next one remembers.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable
from typing import TypeVar

T = TypeVar("T")
_HELD: dict[Hashable, object] = {}


def remembered(key: Hashable, make: Callable[[], T]) -> T:
    """This worker's object for ``key``, made on first use; an object of another key is dropped before."""
    if key not in _HELD:
        _HELD.clear()
        _HELD[key] = make()
    return _HELD[key]

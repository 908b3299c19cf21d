"""What a Python worker keeps from task to task."""

from __future__ import annotations

import gc
from collections.abc import Callable, Hashable, Iterator
from typing import Any

import pyarrow as pa

_kept: dict[Hashable, Any] = {}


def give_back() -> None:
    """Return freed memory to the system: Python's, Arrow's and that of the C library."""
    gc.collect()  # also drops Python's spare objects, which lie scattered over freed memory and hold it
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def kept(key: Hashable, build: Callable[[], Any]) -> Any:
    """The object built for ``key``, kept until another one is asked for.

    Workers serve one operator after the other. Holding one object only bounds their memory
    by the largest operator, not by the sum of all.
    """
    if key not in _kept:
        _kept.clear()
        give_back()
        _kept[key] = build()
    return _kept[key]


def slices(batches: Iterator[pa.Array | tuple[pa.Array, ...]], rows: int = 500) -> Iterator[pa.Array | tuple[pa.Array, ...]]:
    """The same rows in smaller batches, so that results of a few hundred texts stand in memory at once.

    Memory freed since the last batch goes back to the system, as workers wait side by side for their next task.
    """
    for batch in batches:
        pa.default_memory_pool().release_unused()
        columns = batch if isinstance(batch, tuple) else (batch,)
        for at in range(0, len(columns[0]), rows):
            part = tuple(column.slice(at, rows) for column in columns)
            yield part if isinstance(batch, tuple) else part[0]
        batch = columns = part = None

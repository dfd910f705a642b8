"""Release unused Python worker memory between tasks.

Spark reuses its workers, and both the Arrow and libc allocators retain memory that a task has freed. Neither can reuse
the other's memory, so over the stages of a job a worker would grow to the sum of their peak usage.
"""

import ctypes
import sys
from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa


def release_memory() -> None:
    """Release this process's freed memory to the OS. Among C libraries, only glibc provides `malloc_trim`."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(ctypes.c_size_t(0))


def releasing_memory(
    task: Callable[[Iterator], Iterator],
) -> Callable[[Iterator], Iterator]:
    """Decorate a batch iterator function to release unused memory before it starts and after it finishes."""

    @wraps(task)
    def wrapper(batches: Iterator) -> Iterator:
        release_memory()
        yield from task(batches)
        release_memory()

    return wrapper

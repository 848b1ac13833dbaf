"""Models that Python workers build from broadcast data."""

from __future__ import annotations

import gc
from collections.abc import Callable
from typing import Any

import pyarrow as pa
from pyspark import Broadcast

_kept: dict[str, Any] = {}


def kept_model(shared: Broadcast, build: Callable[[Any], Any]) -> Any:
    """What ``build`` makes of the shared data, kept from one task to the next.

    A worker serves many stages, one after the other, so it holds a single model:
    the last one is dropped before another is built.
    """
    if _kept.get("shared") is not shared:
        _kept.clear()
        gc.collect()
        pa.default_memory_pool().release_unused()
        _kept.update(shared=shared, model=build(shared.value))
    return _kept["model"]

"""What a Python worker keeps from task to task.

Spark reuses its Python workers, also for later stages of other operators. Each
worker keeps the object of one operator only, so that memory doesn't add up over
the stages of a pipeline.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from typing import Any

_kept: dict[tuple[str, str], Any] = {}


def kept(build: Callable[[bytes], Any], definition: bytes) -> Any:
    """``build(definition)``, made once for as long as the worker's tasks ask for the same."""
    key = build.__qualname__, hashlib.sha256(definition).hexdigest()
    if key not in _kept:
        _kept.clear()
        _kept[key] = build(definition)
    return _kept[key]


def release() -> None:
    """Free what earlier tasks kept; for tasks that need much memory and keep nothing."""
    _kept.clear()

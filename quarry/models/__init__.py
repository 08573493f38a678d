"""Model loading for batch inference: a loader runs once per Python worker and is cached.

A job receives a *loader*: a picklable zero-argument callable that builds the
model.  ``cached_model`` keeps one instance per worker process and loader key,
so a model is loaded once per worker, not once per batch or row.  The hashing
encoder has no learned weights; trained models plug in through the same
loader interface.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

_CACHE: dict[str, Any] = {}


def cached_model(key: str, loader: Callable[[], Any]) -> Any:
    """The model for ``key`` in this worker, loading it on first use."""
    model = _CACHE.get(key)
    if model is None:
        model = loader()
        _CACHE[key] = model
    return model

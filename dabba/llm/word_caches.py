"""One word cache at a time in each Python worker.

Steps over texts remember what they computed for a word.  Spark reuses its
workers for all steps of a session, so the caches of a whole pipeline would
otherwise stay in memory together, though each is of use to its own step only.
"""

from __future__ import annotations

_latest: list[dict] = []


def only[Cache: dict](cache: Cache) -> Cache:
    """``cache``, after emptying the one that this process used before, if that was another."""
    if not _latest or _latest[0] is not cache:
        for other in _latest:
            other.clear()
        _latest[:] = [cache]
    return cache

"""Look up a job function by name across the plan modules."""

from __future__ import annotations

from quarry.plans import bank, calls, clustering, corpus, mining, relations, streams, students

MODULES = [bank, calls, clustering, corpus, mining, relations, streams, students]


def job(name: str):
    for mod in MODULES:
        fn = getattr(mod, name, None)
        if callable(fn):
            return fn
    raise KeyError(name)

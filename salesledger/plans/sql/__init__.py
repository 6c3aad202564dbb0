"""Reference SQL for DuckDB, one file per query, named for the query it restates.

Each statement reads views named after the input tables and returns the
query's columns.  Shared common table expressions live in ``common/`` and are
spliced in where a statement says ``{{name}}``.  The tests run the statements
against the same Parquet tables and compare with the Spark result.
"""

from __future__ import annotations

import re
from importlib import resources

_PLACEHOLDER = re.compile(r"\{\{(\w+)\}\}")


def _expand(text: str, common: dict[str, str]) -> str:
    while _PLACEHOLDER.search(text):
        text = _PLACEHOLDER.sub(lambda m: common[m.group(1)].strip(), text)
    return text


def reference_sql() -> dict[str, str]:
    """Query name to its DuckDB statement."""
    folder = resources.files(__name__)
    common = {
        e.name.removesuffix(".sql"): e.read_text(encoding="utf-8")
        for e in folder.joinpath("common").iterdir()
        if e.name.endswith(".sql")
    }
    return {
        e.name.removesuffix(".sql"): _expand(e.read_text(encoding="utf-8"), common)
        for e in sorted(folder.iterdir(), key=lambda e: e.name)
        if e.name.endswith(".sql")
    }

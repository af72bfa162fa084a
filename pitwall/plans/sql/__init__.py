"""DuckDB statements that state what pitwall's queries return.

Each ``<query>.sql`` file holds one SELECT over the raw tables, registered as
views under their own names. A ``{name}`` token inside a statement stands for
the shared sub-statement ``_name.sql`` (for example ``{entries}`` for the
entries table) and is expanded as a parenthesised subquery.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_HERE = Path(__file__).parent
_TOKEN = re.compile(r"\{(\w+)\}")


@cache
def _raw(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text().strip().rstrip(";")


def available() -> list[str]:
    """Names of all queries that have a statement."""
    return sorted(p.stem for p in _HERE.glob("*.sql") if not p.stem.startswith("_"))


def statement(name: str) -> str:
    """The full statement of ``name`` with shared sub-statements expanded."""
    return _TOKEN.sub(lambda m: "(" + statement("_" + m.group(1)) + ")", _raw(name))


def expand(text: str) -> str:
    """Expand shared sub-statement tokens inside any statement text."""
    return _TOKEN.sub(lambda m: "(" + statement("_" + m.group(1)) + ")", text)

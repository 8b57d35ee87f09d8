"""DuckDB statements that state what each report returns.

Each ``<report>.sql`` file is a plain SQL statement over views named after
the input tables (``sessions``, ``leads``, ``vk_ads``, ``ya_ads``).  ``{name}``
in a statement stands for the statement of that name, so a rule such as "the
newest paid visit" is written once.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).parent


#: Statements that only serve others.
_PARTS = ("newest_paid_visits",)


def names() -> list[str]:
    """Reports that have a statement."""
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.stem not in _PARTS)


def statement(name: str) -> str:
    """The SQL text of report ``name``, with the statements it refers to."""
    text = (_HERE / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"\{(\w+)\}", lambda part: f"\n{statement(part[1])}", text)

"""DuckDB statements that state independently what some stages return.

Each ``<name>.sql`` file beside this module computes the stage of that name
over the source tables registered as views under their own names. A file may
embed another stage as ``{{other}}``; a stage without a statement is then read
as a table of its name. The tests compare each stage with its statement.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).parent
_PLACEHOLDER = re.compile(r"\{\{(\w+)\}\}")


def available() -> list[str]:
    """Names of the stages that have a statement."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def tables_needed(name: str) -> set[str]:
    """Stages without a statement that the statement of a stage reads as tables."""
    if not (_HERE / f"{name}.sql").exists():
        return {name}
    return set().union(*map(tables_needed, _PLACEHOLDER.findall((_HERE / f"{name}.sql").read_text())))


def reference_sql(name: str) -> str:
    """The statement of a stage with every embedded stage written out."""
    if not (_HERE / f"{name}.sql").exists():
        return f"SELECT * FROM {name}"
    text = (_HERE / f"{name}.sql").read_text()
    body = "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--")).strip()
    return _PLACEHOLDER.sub(lambda m: reference_sql(m.group(1)).rstrip(";"), body)

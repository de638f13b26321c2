"""SQL (DuckDB dialect) stating what some jobs return, used to test them.

Each ``.sql`` file here is named for what it computes and reads the input
tables as views under their own names. A file may include another one as a
subquery with ``{{name}}``. Tests run the SQL next to the Spark job and
compare the results row for row.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).resolve().parent
_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


def _strip_comments(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))


def load(name: str) -> str:
    """Text of ``<name>.sql`` in this folder, with its includes expanded."""
    text = (_HERE / f"{name}.sql").read_text()
    return _INCLUDE.sub(lambda m: "(" + _strip_comments(load(m.group(1))) + ")", text)


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))

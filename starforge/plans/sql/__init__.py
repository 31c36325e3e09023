"""Reference SQL (DuckDB dialect) stating what each query returns, used to test the Spark jobs.

Each ``<name>.sql`` file is one statement over the raw tables registered as views. A file may
include another as a common table expression by writing ``{{other_name}}``.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).parent


def names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql") if not p.stem.startswith("_"))


def load(name: str) -> str:
    text = (_HERE / f"{name}.sql").read_text()
    return re.sub(r"\{\{(\w+)\}\}", lambda m: load(m.group(1)), text)

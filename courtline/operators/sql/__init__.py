"""Reference SQL (DuckDB dialect) stating what several queries return.

Each ``<name>.sql`` reads the stored tables as views named after them. A file
may use another by writing ``@other@``, which expands to that query in
parentheses. The test suite runs these against the same Parquet tables and
compares them with the DataFrame jobs.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_DIR = Path(__file__).parent
_REF = re.compile(r"@([a-z_]+)@")


@cache
def reference_sql(name: str) -> str:
    text = (_DIR / f"{name}.sql").read_text()
    return _REF.sub(lambda m: "(" + reference_sql(m.group(1)) + ")", text)


def available() -> list[str]:
    return sorted(p.stem for p in _DIR.glob("*.sql"))

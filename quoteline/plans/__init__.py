"""Report and analysis plans built from the operators.

Some plans have a reference SQL statement beside them (``<name>.sql``),
written independently in a portable dialect over the source tables; the
test suite runs it in DuckDB and compares the results.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(__file__)


def reference_sql_names() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(_HERE) if f.endswith(".sql"))


def reference_sql(name: str) -> str:
    with open(os.path.join(_HERE, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()

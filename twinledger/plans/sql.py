"""Reference SQL statements of the queries, kept as ``.sql`` files beside this module.

Each statement is written for DuckDB over views named after the tables
(``in_topups``, ``zebra_topups``, ``topup_types``).  It states what a
query returns in plain SQL, independently of the Spark plan, and the
test suite compares the two.  ``{run_date}``-style placeholders are filled
from keyword arguments.

Statements share their common steps through named fragments: the text
``/*name*/`` is replaced by the fragment file ``_name.sql`` (for instance
``/*conformed*/`` by the two conformed feeds as CTEs).
"""

from __future__ import annotations

import re
from importlib import resources


def reference_sql(name: str, **params: str) -> str:
    """The reference statement ``<name>.sql``, with ``params`` substituted."""
    text = _read(name)
    for _ in range(4):
        for frag in re.findall(r"/\*(\w+)\*/", text):
            text = text.replace(f"/*{frag}*/", _read("_" + frag).strip())
    for key, value in params.items():
        text = text.replace("{" + key + "}", value)
    return text


def _read(name: str) -> str:
    return resources.files("twinledger.plans").joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    """Names of all reference statements."""
    return sorted(
        p.name[: -len(".sql")]
        for p in resources.files("twinledger.plans").iterdir()
        if p.name.endswith(".sql") and not p.name.startswith("_")
    )

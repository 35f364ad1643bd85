"""DuckDB statements of what several jobs return, used to test them.

Each ``<query>.sql`` file in a ``sql`` folder beside the jobs (batch jobs
here, streaming jobs in ``fleetpulse.streaming``) states one job's result
over the exported tables registered as views under their own names.  Shared
steps live in ``<name>.cte.sql`` files of this package's folder and are
spliced in where a statement says ``{{name}}``.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")
_STATEMENT_DIRS = (_SQL_DIR, Path(__file__).parent.parent / "streaming" / "sql")
_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


def expand(text: str) -> str:
    """Splice the shared steps a statement names into it."""

    def sub(m: re.Match) -> str:
        return (_SQL_DIR / f"{m.group(1)}.cte.sql").read_text().strip()

    return _INCLUDE.sub(sub, text)


def statements() -> dict[str, str]:
    """Query name to DuckDB SQL, for every job that has a statement."""
    out = {}
    for folder in _STATEMENT_DIRS:
        for path in sorted(folder.glob("*.sql")):
            if path.name.endswith(".cte.sql"):
                continue
            out[path.stem] = expand(path.read_text())
    return out

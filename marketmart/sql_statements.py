"""Reference implementations of the jobs, written as DuckDB SQL over the staging tables.

Each statement is named after its job and stored in a ``sql`` directory next to it. The statements
favor clarity over performance, and the tests compare each job's output against them.
"""

from __future__ import annotations

from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def with_shared_definitions(query: str) -> str:
    """Prepend the shared SQL definitions to ``query`` to form a complete statement."""
    shared_sql = (_PACKAGE_DIR / "shared_definitions.sql").read_text(encoding="utf-8")
    return f"{shared_sql}SELECT * FROM (\n{query})"


def load(root: Path = _PACKAGE_DIR) -> dict[str, str]:
    """Load the complete SQL statements under ``root``, keyed by job name."""
    return {
        path.stem: with_shared_definitions(path.read_text(encoding="utf-8"))
        for path in sorted(root.glob("*/sql/*.sql"))
    }

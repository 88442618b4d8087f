"""Reference SQL definitions of the metrics.

Each package's `sql/` directory holds DuckDB reference implementations of its queries. They favour
readability over scalability, and the tests validate the Spark jobs against them. A `${name}`
placeholder includes another definition as a subquery.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_INCLUDE_PATTERN = re.compile(r"\$\{(\w+)\}")


def find_definition_files() -> dict[str, Path]:
    """Return a mapping from definition name to SQL file path."""
    return {path.stem: path for path in sorted(_PACKAGE_DIR.glob("*/sql/*.sql"))}


def expand_includes(sql: str) -> str:
    """Replace each `${name}` placeholder with the named definition as a subquery."""
    return _INCLUDE_PATTERN.sub(lambda match: f"(\n{load_definition(match[1])})", sql)


def load_definition(name: str) -> str:
    """Load the fully expanded SQL for `name`, which expects views named after the raw tables."""
    return expand_includes(find_definition_files()[name].read_text(encoding="utf-8"))

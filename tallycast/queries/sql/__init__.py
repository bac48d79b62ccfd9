"""DuckDB SQL reference implementations for testing queries with exactly defined results.

Each file is named after its result and reads the input tables through views of the same name.
Within a file, ``$other`` includes the contents of ``other.sql``.
"""

import re
from importlib import resources


def load_sql(name: str) -> str:
    """Load the statement in ``<name>.sql`` with all includes expanded."""
    return expand_includes(
        resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    )


def expand_includes(text: str) -> str:
    """Recursively replace each ``$name`` with the contents of ``<name>.sql``."""
    return re.sub(r"\$([a-z_]+)", lambda match: load_sql(match[1]), text.strip())

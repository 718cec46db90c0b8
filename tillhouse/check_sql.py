"""Reference DuckDB SQL for independently validating query results.

Each package keeps the statements for its queries in its `sql` folder. They read the source tables
by name, and the placeholder `{{name}}` expands to the full statement in `name.sql`.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def expand_sql_template(template: str) -> str:
    """Replace each `{{name}}` placeholder in `template` with the named statement as a subquery."""
    return re.sub(
        r"\{\{(\w+)}}", lambda match: f"(\n{get_reference_sql(match[1])})", template
    )


def get_reference_sql(name: str) -> str:
    """Return the fully expanded reference SQL for `name`."""
    return expand_sql_template(_SQL_FILES[name].read_text(encoding="utf-8"))


def has_reference_sql(name: str) -> bool:
    """Return whether the query `name` has reference SQL; estimates and models cannot be reproduced in SQL."""
    return name in _SQL_FILES

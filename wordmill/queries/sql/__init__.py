"""DuckDB SQL reference implementations of the queries, used by the tests to verify results.

In a SQL file, ``{{name}}`` includes the contents of ``name.sql``. ``{{name column}}`` does the same and
substitutes the column for the ``{{}}`` placeholder.
"""

import re
from importlib import resources

_INCLUDE_PATTERN = re.compile(r"\{\{(\w+) ?([\w.]*)}}")


def has_sql(name: str) -> bool:
    return resources.files(__name__).joinpath(f"{name}.sql").is_file()


def read_sql(name: str, column: str = "") -> str:
    template = (
        resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    )
    return _INCLUDE_PATTERN.sub(
        lambda match: f"(\n{read_sql(*match.groups())})",
        template.replace("{{}}", column),
    )

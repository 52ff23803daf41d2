"""Reference implementations of the Spark jobs in plain DuckDB SQL over the raw tables.

Each package's `sql/<name>.sql` defines a result as directly as possible, without optimizing for
scale. The tests validate the Spark jobs against these definitions. A definition may select from
others by name.
"""

import re
from collections.abc import Mapping
from functools import cache
from pathlib import Path

TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN|UNPIVOT)\s+(\w+)")


@cache
def definitions() -> Mapping[str, str]:
    """Load all SQL definitions, keyed by name."""
    files = sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    return {file.stem: file.read_text(encoding="utf-8").strip() for file in files}


def build_standalone_sql(name: str) -> str:
    """Build a single query for the named definition, with its transitive dependencies as CTEs."""
    resolved: dict[str, str] = {}

    def resolve(definition_name: str) -> None:
        sql = definitions()[definition_name]
        for table in TABLE_REFERENCE_PATTERN.findall(sql):
            if table in definitions() and table not in resolved:
                resolve(table)
        resolved[definition_name] = sql

    resolve(name)
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql}\n)" for cte_name, sql in resolved.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"

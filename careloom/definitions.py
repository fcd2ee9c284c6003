"""Reference SQL definitions of job results.

Each job whose result can be specified exactly has a DuckDB `.sql` file alongside it. The query
defines the expected output as simply as possible, ignoring scalability, and the tests compare the
job against it. A `${name}` placeholder expands to the contents of `name.sql`.
"""

from functools import cache
from pathlib import Path
from string import Template


def load_sql_definition(name: str) -> str:
    """Load a query with its placeholders expanded. It expects views named after source tables."""
    template = Template(_files()[name].read_text(encoding="utf-8"))
    return template.substitute(
        {ref: load_sql_definition(ref) for ref in template.get_identifiers()}
    )


def has_sql_definition(name: str) -> bool:
    return name in _files()


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}

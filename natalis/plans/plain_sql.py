"""Reference implementations of the jobs in plain DuckDB SQL.

``sql/<job>.sql`` in a job's package defines its result for the default arguments, without regard
to scalability. ``{{name}}`` expands to the shared fragment ``sql/name.sql`` in this package.
"""

import re
from collections.abc import Callable
from importlib.resources import files


def plain_sql(job: Callable) -> str | None:
    """Return the job's reference query over views named after the tables, or ``None`` if the
    result can't be expressed in SQL."""
    sql_file = files(job.__module__.rpartition(".")[0]) / "sql" / f"{job.__name__}.sql"
    return (
        _expand_fragments(sql_file.read_text("utf-8")) if sql_file.is_file() else None
    )


def _expand_fragments(template: str) -> str:
    def load_fragment(match: re.Match) -> str:
        return _expand_fragments(
            (files(__package__) / "sql" / f"{match[1]}.sql").read_text("utf-8")
        )

    return re.sub(r"\{\{(\w+)\}\}", load_fragment, template)

"""Load the DuckDB query that specifies a job's expected output.

A job's query is the ``.sql`` file of the same name in its package. It reads the capture's tables
through views of the same names. An optional first line ``-- uses: a, b`` makes ``shared/a.sql``
and ``shared/b.sql`` available as CTEs.
"""

import re
from collections.abc import Callable
from importlib.resources import files

_USES_PATTERN = re.compile(r"\A-- uses: (.*)\n")


def get_job_sql(job: Callable) -> str | None:
    """Return the self-contained query for ``job``, or None if it has no SQL equivalent."""
    sql_file = files(job.__module__) / f"{job.__name__}.sql"
    if not sql_file.is_file():
        return None
    sql = sql_file.read_text(encoding="utf-8")
    ctes = ",\n".join(
        f"{name} AS (\n{cte_sql})"
        for name, cte_sql in _resolve_dependencies(sql).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})" if ctes else sql


def _resolve_dependencies(sql: str) -> dict[str, str]:
    """Return the shared queries that ``sql`` transitively depends on, in topological order."""
    ctes = {}
    uses_match = _USES_PATTERN.match(sql)
    for name in uses_match[1].split(", ") if uses_match else ():
        cte_sql = (files(__package__) / "shared" / f"{name}.sql").read_text(
            encoding="utf-8"
        )
        ctes |= {**_resolve_dependencies(cte_sql), name: cte_sql}
    return ctes

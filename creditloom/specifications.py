"""Reference DuckDB SQL that specifies each job's output, over views named after the extracts.

Each statement is stored next to its job, in ``plans/sql`` or ``streaming/sql``. The statements favor
clarity over scalability, and the tests check the Spark jobs against them. A first line of the form
``-- uses: a, b`` declares dependencies on other statements, which are read as tables.
"""

from importlib import resources

_SQL_PACKAGES = ("creditloom.plans", "creditloom.streaming")
_USES_DIRECTIVE = "-- uses:"


def _load_statements() -> dict[str, str]:
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8").strip()
        for package in _SQL_PACKAGES
        for file in resources.files(package).joinpath("sql").iterdir()
        if file.name.endswith(".sql")
    }


def list_specification_names() -> list[str]:
    """Return the sorted names of all statements, for both jobs and their shared tables."""
    return sorted(_load_statements())


def inline_dependencies(statement: str) -> str:
    """Make a statement self-contained by prepending its dependencies as common table expressions."""
    statements, dependencies = _load_statements(), {}

    def collect_dependencies(sql: str) -> None:
        first_line = sql.partition("\n")[0]
        for name in (
            first_line.removeprefix(_USES_DIRECTIVE).replace(",", " ").split()
            if first_line.startswith(_USES_DIRECTIVE)
            else ()
        ):
            collect_dependencies(statements[name])
            dependencies.setdefault(name, statements[name])

    collect_dependencies(statement)
    if not dependencies:
        return statement
    ctes = ",\n".join(
        f"{name} AS MATERIALIZED (\n{sql}\n)" for name, sql in dependencies.items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement}\n)"


def get_specification(name: str) -> str:
    """Return the self-contained SQL for a job with its default parameters."""
    return inline_dependencies(_load_statements()[name])

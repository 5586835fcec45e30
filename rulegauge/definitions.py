"""Reference SQL definitions of the queries, in the DuckDB dialect.

Each package's `sql` folder defines the expected query results as simply as possible, without
regard for scalability. Tests compare the Spark jobs against them; nothing else depends on them.
"""

from importlib.resources import files


def list_defined_queries(package: str) -> list[str]:
    """Return the names of a package's queries that have a SQL definition."""
    sql_files = files(package).joinpath("sql").iterdir()
    return sorted(sql_file.name.removesuffix(".sql") for sql_file in sql_files)


def prepend_shared_ctes(select_sql: str) -> str:
    """Prepend the CTEs in `terms.sql` to a query. They require views named after the logs."""
    ctes = files("rulegauge").joinpath("terms.sql").read_text(encoding="utf-8")
    return f"{ctes}SELECT * FROM (\n{select_sql})"


def load_definition(package: str, query: str) -> str:
    """Return the complete SQL statement that defines a query."""
    return prepend_shared_ctes(
        files(package).joinpath("sql", f"{query}.sql").read_text(encoding="utf-8")
    )

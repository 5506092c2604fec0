"""Reference implementations of the queries in plain DuckDB SQL, not optimized for scale.

The statements are stored in each package's ``sql`` directory and expect a table named after each input.
They document the queries, and the tests compare the Spark results against them.
"""

from importlib.resources import files


def plain_sql(package: str, name: str) -> str:
    """Load ``<package>/sql/<name>.sql`` as a complete statement, including the shared CTEs."""
    return with_shared_ctes(_read_sql_file(package, name))


def with_shared_ctes(query: str) -> str:
    """Prepend the common table expressions shared by all statements to ``query``."""
    return (
        f"WITH\n{_read_sql_file('plans', 'shared_models')}\nSELECT * FROM (\n{query}\n)"
    )


def _read_sql_file(package: str, name: str) -> str:
    return (
        files(f"carestrata.{package}")
        .joinpath("sql", f"{name}.sql")
        .read_text(encoding="utf-8")
    )

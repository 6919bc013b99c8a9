"""Reference implementations of the analyses in plain DuckDB SQL, not intended to scale.

The queries materialize every zero and every pair, so they share none of the Spark jobs' optimizations
and serve as an independent check on small tables.
"""

from importlib.resources import files


def load_sql(name: str) -> str:
    """Load `<name>.sql` as a query that is ready to run against views named after the input tables."""
    return prepend_definitions(_read_sql_file(name))


def prepend_definitions(statement: str) -> str:
    """Prepend the shared definitions in `definitions.sql` to a statement."""
    return f"{_read_sql_file('definitions')}SELECT * FROM (\n{statement}\n)"


def _read_sql_file(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text("utf-8")

import duckdb
import pytest

from cytoweave.sources.tables import table_path


@pytest.fixture(scope="session")
def corpus(tables):
    """Return a DuckDB connection with the sample text tables registered as views."""
    conn = duckdb.connect(config={"temp_directory": ""})
    for table in ("documents", "benchmark", "labels"):
        conn.execute(
            f"CREATE VIEW {table} AS FROM '{table_path(tables.folder, table)}'"
        )
    return conn

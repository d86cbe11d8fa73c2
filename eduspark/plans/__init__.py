"""Jobs: each public function takes ``(spark, base_dir, **params)`` and
returns the lazy result DataFrame of one report, table or check."""

from importlib import resources


def reference_sql(package: str, name: str) -> str:
    """Text of the reference SQL ``<name>.sql`` shipped beside a job's code.

    Each file states what its job returns as plain SQL over the raw tables
    (registered as views under their names); the tests run it on DuckDB and
    compare it with the Spark result."""
    return resources.files(package).joinpath(f"{name}.sql").read_text()

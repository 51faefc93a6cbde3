"""Whole jobs. Each public function takes ``(spark, root)``, where ``root`` is the folder
holding the input tables as ``<name>.parquet``, and returns a DataFrame."""

from pathlib import Path

_HERE = Path(__file__).resolve().parent


def expected_sql(name: str) -> str:
    """DuckDB SQL stating what job ``name`` returns, over the input tables as views.

    Used as an independent check of the Spark plan; not every job has one.
    """
    return (_HERE / f"{name}.sql").read_text()


def jobs_with_expected_sql() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))

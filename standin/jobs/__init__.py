"""Predefined jobs that run on a directory of bank extracts.

Each job takes ``(spark, data_dir)`` and returns a DataFrame. Any output is written to a new
directory under ``spark.checkpoint.dir``. If a job's result can be expressed in plain SQL, a ``.sql``
file named after the job holds the equivalent DuckDB query, and the tests compare the two. For jobs
that also use randomness, a file in ``parts`` specifies the deterministic part of the result.
"""

from importlib import resources


def get_equivalent_sql(name: str) -> str:
    """Return the reference SQL for a job or a file in ``parts``. It queries views named after the tables."""
    return (
        resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    )

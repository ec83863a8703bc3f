"""Persisting job results: write a DataFrame as a parquet table and read it back.

Reading back the written table cuts the lineage, so later use of the result never
recomputes the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from rivulet.session import new_work_dir


def write_table(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def persist_result(df: DataFrame, job_name: str) -> DataFrame:
    """Write ``df`` to a fresh folder for ``job_name`` under the shared root; read it back."""
    return write_table(df, f"{new_work_dir(df.sparkSession, job_name)}/result")

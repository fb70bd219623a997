"""Jobs: functions of ``(spark, root)`` that read the tables of a data folder
and compose operators into one result DataFrame."""

from importlib import resources


def reference_sql(name: str) -> str:
    """The DuckDB SQL that states what the job ``name`` returns, over views
    named like the stored tables.  Used to test the jobs."""
    return resources.files("riskweave.plans").joinpath("sql", f"{name}.sql").read_text()

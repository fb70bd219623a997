"""DuckDB SQL stating the results of the jobs, one file per job."""

from importlib import resources


def available() -> list[str]:
    folder = resources.files("riskweave.plans.sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))

"""Reference SQL for queries whose result SQL can state exactly.

Each file is named for the query it checks and runs on DuckDB over the raw
tables registered as views under their own names (purchase_log,
holdout_log, text_exports).
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()

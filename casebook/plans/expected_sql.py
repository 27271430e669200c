"""SQL that states what a job returns: one ``.sql`` file per job, in a ``sql`` folder beside the job's module.

Each statement runs in DuckDB over the register tables registered as views
under their own names, and is used to check the Spark jobs' results. A
statement may build on another job's: ``{{job}}`` stands for its statement.
"""

from __future__ import annotations

import re
from importlib import resources

# Packages whose ``sql`` folder holds statements for the jobs they define.
JOB_PACKAGES = ("casebook.plans", "casebook.sources", "casebook.streaming")


def expected_sql() -> dict[str, str]:
    """Job name to SQL text, for every job that has a statement."""
    out = {}
    for package in JOB_PACKAGES:
        folder = resources.files(package) / "sql"
        if not folder.is_dir():
            continue
        for f in sorted(folder.iterdir(), key=lambda f: f.name):
            if f.name.endswith(".sql"):
                out[f.name[:-4]] = f.read_text()
    return {name: _with_parts(sql, out) for name, sql in out.items()}


def _with_parts(sql: str, statements: dict[str, str]) -> str:
    return re.sub(r"\{\{(\w+)\}\}", lambda job: f"({_with_parts(statements[job[1]], statements)}\n)", sql)

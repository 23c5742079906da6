"""Conversion jobs and audits, one function per output table.

Each job module exposes pure functions from legacy DataFrames to the output
DataFrame, plus a ``run_<name>(spark, root)`` entry that reads the legacy
tables under ``root`` and runs the job. Where a job's result can be stated in
plain SQL, a ``<name>.sql`` file beside the module holds that statement over
the legacy tables; tests run it in DuckDB and compare.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent
_FOLDERS = (_HERE, _HERE.parent / "streaming")


_BUILDS_ON = "-- builds on:"


def reference_sql(name: str) -> str:
    """The plain-SQL statement of what job ``name`` returns.

    A statement whose first line reads ``-- builds on: <job>, <job>`` reads
    those jobs' results as tables named after the jobs; each named job's
    statement is bound to its name as a common table expression.
    """
    for folder in _FOLDERS:
        path = folder / f"{name}.sql"
        if path.exists():
            text = path.read_text()
            first = text.splitlines()[0] if text else ""
            if first.startswith(_BUILDS_ON):
                deps = [d.strip() for d in first[len(_BUILDS_ON):].split(",") if d.strip()]
                bound = ",\n".join(f"{d} AS (\n{reference_sql(d)}\n)" for d in deps)
                return f"WITH {bound}\nSELECT * FROM (\n{text}\n)"
            return text
    raise LookupError(name)


def reference_sql_names() -> list[str]:
    return sorted(p.stem for folder in _FOLDERS for p in folder.glob("*.sql"))

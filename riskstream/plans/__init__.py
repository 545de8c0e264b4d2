"""Named report and batch jobs over a folder of payment tables.

Each job is a function `(spark, data_dir) -> DataFrame` that reads the
tables it needs from `data_dir` and returns its result lazily. Where a
job's answer can be stated in SQL, `reference_sql(name)` returns that SQL
(written for DuckDB over the same tables registered as views) so tests can
compare the two.
"""

from __future__ import annotations

import os

_SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def _constants() -> dict[str, str]:
    from riskstream.plans.messages_sql import REFERENCE_SQL as messages
    from riskstream.plans.training_sql import REFERENCE_SQL as training

    return {**messages, **training}


def reference_sql(name: str) -> str:
    """SQL text stating what the job `name` returns."""
    constants = _constants()
    if name in constants:
        return constants[name]
    with open(os.path.join(_SQL_DIR, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()


def reference_sql_names() -> list[str]:
    """Jobs that have reference SQL."""
    files = [f[:-4] for f in os.listdir(_SQL_DIR) if f.endswith(".sql")]
    return sorted(set(files) | set(_constants()))

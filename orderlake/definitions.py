"""Reference implementations of each result in plain DuckDB SQL.

The ``sql`` directories contain one file per result. The queries favour clarity over scalability, and the tests
validate the Spark plans against them. Each file reads the raw tables and the dependencies in its ``-- uses:`` lines.
"""

from __future__ import annotations

import re
from importlib.resources import files

PACKAGES = ("orderlake.plans", "orderlake.ml", "orderlake.jobs")


class SqlDefinitions:
    """Reference queries loaded from the ``sql`` directories of this library and any ``extra_packages``."""

    def __init__(self, *extra_packages: str):
        paths = (
            path
            for package in (*PACKAGES, *extra_packages)
            for path in files(package).joinpath("sql").iterdir()
        )
        self._texts = {
            path.name.removesuffix(".sql"): path.read_text(encoding="utf-8")
            for path in paths
        }

    def __contains__(self, name: str) -> bool:
        return name in self._texts

    def statement(self, name: str) -> str:
        """Build a self-contained query for ``name`` over the ``raw_<source>`` tables, with dependencies as CTEs."""
        ctes = ",\n".join(
            f"{step} AS MATERIALIZED (\n{self._texts[step]})"
            for step in self._steps(name)
        )
        return f"WITH {ctes}\nSELECT * FROM {name}"

    def _steps(self, name: str) -> list[str]:
        lines = re.findall(r"^-- uses: (.+)$", self._texts[name], re.MULTILINE)
        upstream_steps = [
            step
            for line in lines
            for dependency in line.split(", ")
            for step in self._steps(dependency)
        ]
        return list(dict.fromkeys([*upstream_steps, name]))

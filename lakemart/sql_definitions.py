"""Reference SQL definitions of each output, run by DuckDB against the exported tables.

Each package's ``sql/`` folder defines what its jobs compute in the simplest form, without the
partitioning or pre-aggregation they need at scale. Tests compare the jobs against these definitions.
"""

from __future__ import annotations

import re
from graphlib import TopologicalSorter
from pathlib import Path

_TABLE_NAME = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


class SqlDefinitions:
    """SQL definitions from the library and any extra folders. They can reference each other by file name."""

    def __init__(self, *extra_folders: Path):
        files = (
            file
            for folder in (Path(__file__).parent, *extra_folders)
            for file in folder.glob("*/sql/*.sql")
        )
        self._texts = {
            file.stem: file.read_text(encoding="utf-8").strip() for file in files
        }

    def __contains__(self, name: str) -> bool:
        return name in self._texts

    def statement(self, name: str) -> str:
        """Return a self-contained SQL statement for the named definition."""
        return self.expand(f"SELECT * FROM {name}")

    def expand(self, query: str) -> str:
        """Return ``query`` with its direct and transitive dependencies prepended as CTEs."""
        dependencies, pending = {}, self._read_by(query)
        while pending:
            name = pending.pop()
            dependencies[name] = self._read_by(self._texts[name])
            pending += [
                dependency
                for dependency in dependencies[name]
                if dependency not in dependencies
            ]
        ctes = ",\n".join(
            f"{name} AS (\n{self._texts[name]}\n)"
            for name in TopologicalSorter(dependencies).static_order()
        )
        return f"WITH {ctes}\nSELECT * FROM ({query})" if ctes else query

    def _read_by(self, query: str) -> list[str]:
        return sorted(self._texts.keys() & set(_TABLE_NAME.findall(query)))

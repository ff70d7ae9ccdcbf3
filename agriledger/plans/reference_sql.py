"""Reference SQL for the queries, used to test the Spark jobs against an independent engine.

Each ``<query>.sql`` file in this folder states what one query returns over the raw
tables (registered as views under their table names). A file may read the result
of another query by its name; :func:`reference_sql` inlines those as CTEs.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).parent


def _files(extra_dirs: tuple[Path, ...] = ()) -> dict[str, Path]:
    files: dict[str, Path] = {}
    for folder in (SQL_DIR, *extra_dirs):
        for p in Path(folder).glob("*.sql"):
            files.setdefault(p.stem, p)
    return files


def sql_names(extra_dirs: tuple[Path, ...] = ()) -> list[str]:
    """Names of the queries that have reference SQL (here and in ``extra_dirs``)."""
    return sorted(_files(extra_dirs))


def reference_sql(name: str, extra_dirs: tuple[Path, ...] = ()) -> str:
    """The standalone SQL of ``name``, with every query it reads inlined as a CTE."""
    files = _files(extra_dirs)
    names = set(files)

    def _text(n: str) -> str:
        return files[n].read_text()

    def _uses(n: str) -> list[str]:
        body = re.sub(r"--[^\n]*", "", _text(n))
        return [m for m in sorted(names) if m != n and re.search(rf"\b{m}\b", body)]

    order: list[str] = []

    def visit(n: str, path: tuple[str, ...]) -> None:
        if n in order:
            return
        if n in path:
            raise ValueError(f"reference SQL cycle: {path + (n,)}")
        for dep in _uses(n):
            visit(dep, path + (n,))
        order.append(n)

    visit(name, ())
    deps = order[:-1]
    if not deps:
        return _text(name)
    ctes = ",\n".join(f"{d} AS (\n{_text(d).strip()}\n)" for d in deps)
    return f"WITH {ctes},\n__result AS (\n{_text(name).strip()}\n)\nSELECT * FROM __result"

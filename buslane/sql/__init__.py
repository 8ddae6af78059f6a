"""SQL statements: what each query returns, stated in DuckDB SQL over the delivered tables.

These statements are independent restatements used to test the Spark jobs;
the jobs never run them. `operators/clean_and_publish.sql` restates cleaning and publishing as
common table expressions; each `<query>.sql` file, kept beside the code of
its query, is completed with those stages by `statement(name)`.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).resolve().parent.parent
_STAGES = _ROOT / "operators" / "clean_and_publish.sql"


def _query_files() -> dict[str, Path]:
    return {p.stem: p for p in sorted(_ROOT.rglob("*.sql")) if p != _STAGES}


def statement(name: str) -> str:
    """Full DuckDB statement for one query: the shared stages followed by the query."""
    return statement_from_file(str(_query_files()[name]))


def statement_from_file(path: str) -> str:
    """Full DuckDB statement for a query file that reads the shared stages."""
    text = Path(path).read_text()
    body = "\n".join(l for l in text.splitlines() if not l.lstrip().startswith("--"))
    body = body.strip().rstrip(";")
    stages = "\n".join(
        line for line in _STAGES.read_text().splitlines() if not line.startswith("--")
    ).strip()
    if body.upper().startswith("WITH RECURSIVE "):
        return f"WITH RECURSIVE {stages},\n{body[len('WITH RECURSIVE '):]}"
    if body.upper().startswith("WITH "):
        return f"WITH {stages},\n{body[5:]}"
    return f"WITH {stages}\n{body}"


def sql_statements() -> dict[str, str]:
    return {name: statement(name) for name in _query_files()}

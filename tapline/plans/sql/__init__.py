"""Reference SQL (DuckDB dialect) stating what the pipeline's queries return.

Each ``NAME.sql`` file holds one query over the source tables registered
as views under their own names (``taps``, ``stops``, ``corridors`` ...).  A
first line ``-- uses: a, b`` names shared building blocks (``_a.sql``,
``_b.sql``) that :func:`reference_sql` puts in front as common table
expressions, so the staged taps, trips and marts are written once.  The
test suite runs these through DuckDB and compares them with the Spark jobs.
"""

from __future__ import annotations

from importlib import resources

_PKG = __name__


def _read(name: str) -> str:
    return resources.files(_PKG).joinpath(f"{name}.sql").read_text()


def _uses(text: str) -> list[str]:
    first = text.lstrip().splitlines()[0] if text.strip() else ""
    if first.startswith("-- uses:"):
        return [u.strip() for u in first[len("-- uses:"):].split(",") if u.strip()]
    return []


def _body(text: str) -> str:
    lines = text.strip().splitlines()
    if lines and lines[0].startswith("-- uses:"):
        lines = lines[1:]
    return "\n".join(lines).strip().rstrip(";")


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(
        p.name[:-4]
        for p in resources.files(_PKG).iterdir()
        if p.name.endswith(".sql") and not p.name.startswith("_")
    )


def reference_sql(name: str) -> str:
    """The complete SQL statement for one query, with its building blocks."""
    order: list[str] = []

    def visit(block: str) -> None:
        for dep in _uses(_read(f"_{block}")):
            visit(dep)
        if block not in order:
            order.append(block)

    text = _read(name)
    for dep in _uses(text):
        visit(dep)
    ctes = [f"{b} AS (\n{_body(_read('_' + b))}\n)" for b in order]
    body = _body(text)
    if not ctes:
        return body
    if body[:5].upper() == "WITH ":
        # The query has its own common table expressions: extend the list.
        return "WITH " + ",\n".join(ctes) + ",\n" + body[5:]
    return "WITH " + ",\n".join(ctes) + "\n" + body

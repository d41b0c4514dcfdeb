"""Reference SQL of the reports, for checking them against another engine.

Each ``<name>.sql`` file states in plain SQL what the report of the same name
returns, over the landed tables registered as views under their own names.
A file may start with ``-- uses: a, b``; those reports are then prepended as
common table expressions, in dependency order.
"""

from __future__ import annotations

from pathlib import Path

_DIR = Path(__file__).parent


def _read(name: str) -> str:
    return (_DIR / f"{name}.sql").read_text()


def _uses(text: str) -> list[str]:
    for line in text.splitlines():
        if line.startswith("-- uses:"):
            return [n.strip() for n in line[len("-- uses:"):].split(",") if n.strip()]
    return []


def available() -> list[str]:
    """Names of all reference queries."""
    return sorted(p.stem for p in _DIR.glob("*.sql"))


def reference_sql(name: str) -> str:
    """The standalone reference SQL of ``name``, dependencies inlined."""
    order: list[str] = []

    def visit(n: str) -> None:
        for dep in _uses(_read(n)):
            visit(dep)
        if n not in order:
            order.append(n)

    visit(name)
    ctes = [f"{n} AS (\n{_read(n).strip()}\n)" for n in order[:-1]]
    body = _read(name).strip()
    if ctes and "\nWITH " in "\n" + "\n".join(
            line for line in body.splitlines() if not line.startswith("--")):
        body = f"SELECT * FROM (\n{body}\n) AS {name}_result"
    return ("WITH " + ",\n".join(ctes) + "\n" + body) if ctes else body

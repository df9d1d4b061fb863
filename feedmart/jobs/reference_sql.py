"""DuckDB statements that state what a job returns, for testing the jobs.

Each statement is a ``.sql`` file beside the job code, named for the job. A
file may build on other statements by listing them on a first line
``-- uses: a, b``; each is then available to it as a named subquery.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).resolve().parent


def sql_files(folder: Path = HERE) -> dict[str, Path]:
    return {p.stem: p for p in sorted(folder.glob("*.sql"))}


def _uses(text: str) -> list[str]:
    for line in text.splitlines():
        line = line.strip()
        if line.startswith("-- uses:"):
            return [x.strip() for x in line[len("-- uses:"):].split(",") if x.strip()]
    return []


def resolve(name: str, files: dict[str, Path] | None = None) -> str:
    """The statement for ``name`` with every statement it uses inlined as a named subquery."""
    files = files or sql_files()
    order: list[str] = []

    def visit(n: str) -> None:
        for dep in _uses(files[n].read_text()):
            if dep not in order:
                visit(dep)
                order.append(dep)

    visit(name)
    body = files[name].read_text()
    if not order:
        return body
    ctes = ",\n".join(f"{dep} AS (\n{_strip(files[dep].read_text())}\n)" for dep in order)
    lines = [ln for ln in body.splitlines() if not ln.strip().startswith("--")]
    text = "\n".join(lines).lstrip()
    if text[:4].upper() == "WITH":
        return f"WITH {ctes},\n{text[4:].lstrip()}"
    return f"WITH {ctes}\n{text}"


def _strip(text: str) -> str:
    return "\n".join(ln for ln in text.splitlines() if not ln.strip().startswith("--")).strip().rstrip(";")

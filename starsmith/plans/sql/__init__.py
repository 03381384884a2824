"""Plain-SQL statements of what the jobs compute, for checking them.

Each ``<name>.sql`` file here is the final ``SELECT`` of one job, written in
portable SQL (run with DuckDB in the tests) over the source tables registered
as views under their own names. ``statement(name)`` prefixes the shared
definitions: the staged extract and the star tables as common table
expressions, so every file can refer to ``staged``, ``d_producto`` ...
``h_ventas``, ``star``, ``delta_checks`` (failed field checks of the later
delivery) and ``delta_valid`` (its valid lines, staged).
"""

from __future__ import annotations

from importlib import resources

SHARED = ("star_tables", "delivery_tables")


def _text(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    """Names of the jobs that have a SQL statement."""
    skip = {"staged_order_lines", *SHARED}
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql") and p.name[:-4] not in skip)


def statement(name: str) -> str:
    """The complete statement for job ``name``."""
    ctes = [f"staged AS (\n{_text('staged_order_lines')})"]
    ctes += [_text(s).split("\n", 1)[1].rstrip() for s in SHARED]
    body = "\n".join(line for line in _text(name).splitlines() if not line.startswith("--"))
    head = body.lstrip()
    if head[:4].upper() == "WITH" and head[4:5].isspace():
        # The statement has its own definitions: continue the same WITH list.
        ctes.append(head[5:])
        return "WITH " + ",\n".join(ctes)
    return "WITH " + ",\n".join(ctes) + "\n" + body

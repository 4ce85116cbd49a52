"""SQL statements that state what each query returns, for checking the DataFrame plans.

Each ``<query>.sql`` file beside this module is written for DuckDB over the raw
extracts registered as views under their own names (``movements_2021``,
``movements_2022``, ``airport_details``, ``car_listings``, ``state_georef``).
Statements refer to the clean tables by name; their definitions live in the
``_<table>.sql`` files and are prepended as common table expressions.
"""

from __future__ import annotations

import re
from functools import cache
from importlib import resources

# Clean tables a statement may name, in dependency order.
SHARED_TABLES = {
    "raw_movements": (),
    "flight_movements": ("raw_movements",),
    "airport_details_clean": (),
    "vehicle_listings": (),
    "state_georef_clean": (),
    "car_rental_analytics": ("vehicle_listings", "state_georef_clean"),
}


@cache
def _text(file_name: str) -> str:
    return resources.files(__package__).joinpath(file_name).read_text(encoding="utf-8").strip().rstrip(";")


def _needed(body: str) -> list[str]:
    wanted: set[str] = set()
    pending = [t for t in SHARED_TABLES if re.search(rf"\b{t}\b", body)]
    while pending:
        table = pending.pop()
        if table not in wanted:
            wanted.add(table)
            pending.extend(SHARED_TABLES[table])
    return [t for t in SHARED_TABLES if t in wanted]


def statement(name: str) -> str:
    """The complete SQL of query ``name`` with the clean-table definitions it uses."""
    body = _text(f"{name}.sql")
    tables = _needed(body)
    if not tables:
        return body
    ctes = ",\n".join(f"{t} AS (\n{_text(f'_{t}.sql')}\n)" for t in tables)
    lines = [line for line in body.splitlines() if not line.lstrip().startswith("--")]
    body = "\n".join(lines).lstrip()
    if body[:4].upper() == "WITH":
        return f"WITH {ctes},\n{body[4:].lstrip()}"
    return f"WITH {ctes}\n{body}"


def names() -> list[str]:
    return sorted(
        p.name[: -len(".sql")]
        for p in resources.files(__package__).iterdir()
        if p.name.endswith(".sql") and not p.name.startswith("_")
    )


def all_statements() -> dict[str, str]:
    return {name: statement(name) for name in names()}

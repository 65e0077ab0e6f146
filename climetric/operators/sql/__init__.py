"""DuckDB reference queries stating what each result holds, used to test the Spark jobs.

Each ``<name>.sql`` reads the tables ``raw_observations``, ``city_catalog`` and
``api_payloads``; bodies may refer to ``clean``, the rows validation keeps.
"""

from __future__ import annotations

from importlib import resources


def _text(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    """Names of the results that have a reference query (besides the clean rows)."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql") and p.name != "clean_observations.sql")


def reference_sql(name: str) -> str:
    """A complete DuckDB query for ``name``, with the clean rows as a CTE."""
    if name == "clean_observations":
        return _text(name)
    lines = _text(name).splitlines()
    comments = [ln for ln in lines if ln.startswith("--")]
    body = "\n".join(ln for ln in lines if not ln.startswith("--")).strip()
    head = "\n".join(comments + ["WITH clean AS (", _text("clean_observations").strip(), ")"])
    if body[:5].upper() == "WITH ":
        return f"{head},\n{body[5:]}"
    return f"{head}\n{body}"

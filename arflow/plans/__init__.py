"""The jobs: receivables, customers, statements, cross-domain rules, exports and analytics.

Some jobs ship a plain-SQL statement of what they return (``<name>.sql`` beside this file),
written for DuckDB over the source tables; tests compare each job with it.
"""

from __future__ import annotations

from importlib import resources

#: The extracts that ``items.sql`` states, with what tells them apart.
ITEM_EXTRACTS = {
    "open_items": {"start": "1900-01-01", "dual": "h.curdoc = c.homecur", "cleared": "false",
                   "keep": "n_open > 0 AND inpdate < DATE '2026-10-01'"},
    "changed_items": {"start": "2026-09-01", "dual": "h.curdoc = c.homecur", "cleared": "open_doc IS NULL",
                      "keep": "changed"},
    "closed_items": {"start": "2026-09-24", "dual": "true", "cleared": "true", "keep": "changed AND n_open = 0"},
}


def statement_sql(name: str) -> str:
    """The SQL statement of job ``name``'s result."""
    if name in ITEM_EXTRACTS:
        return _text("items").format(**ITEM_EXTRACTS[name])
    return _text(name).replace("{changed_items}", _text("items").format(**ITEM_EXTRACTS["changed_items"]))


def _text(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def statement_names() -> list[str]:
    """Jobs that ship a SQL statement of their result."""
    files = {p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql")}
    return sorted(files - {"items"} | set(ITEM_EXTRACTS))

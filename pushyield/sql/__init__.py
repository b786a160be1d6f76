"""DuckDB statements of what some jobs return, used to test the Spark jobs.

Each ``<job>.sql`` reads the input tables as views named after them
(``revenue_daily``, ``delivery_rollup``, ``widget_buckets``, ``age_ranges``)
for the default run date, and returns the rows the job of the same name
returns.  A file whose first line is ``-- follows steps/<name>`` continues the
steps (``WITH`` ...) of that file; settings of the window may come after it, as
in ``with days=7``.
"""

from __future__ import annotations

from importlib import resources
from string import Template

FOLLOWS = "-- follows "
#: Run date, window length and last load time that a statement reads facts for.
WINDOW = {"as_of": "2024-03-25", "days": "14", "loaded": "infinity"}


def _statement(name: str, **settings: str) -> str:
    text = resources.files(__name__).joinpath(f"{name}.sql").read_text()
    if not text.startswith(FOLLOWS):
        return Template(text).substitute(WINDOW | settings)
    first, own = text.split("\n", 1)
    steps, _, changes = first.removeprefix(FOLLOWS).partition(" with ")
    return _statement(steps, **settings, **dict(change.split("=") for change in changes.split())) + own


def job_statements() -> dict[str, str]:
    """Job name -> SQL text for every statement shipped with the library."""
    names = sorted(entry.name[:-4] for entry in resources.files(__name__).iterdir() if entry.name.endswith(".sql"))
    return {name: _statement(name) for name in names}

"""Plain SQL, in DuckDB's dialect, that states what a job returns.

The statements lie in ``sql/`` beside the jobs and read the tables of a data folder by name. They say in the most
direct way what the jobs compute in a scalable way, and the tests compare the two. ``{{name}}`` stands for another
statement as a subquery.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/**/*.sql")}


def render_statement(name: str) -> str:
    """The named statement with everything that it refers to filled in."""
    text = _SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{render_statement(match[1])})", text
    )


def has_statement(name: str) -> bool:
    """Whether SQL states the named job. It cannot for trained models, recursive forecasts and estimates."""
    return name in _SQL_FILES

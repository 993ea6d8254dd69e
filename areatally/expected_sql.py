"""Expected-result SQL (DuckDB dialect) stating what some jobs return.

Each ``.sql`` file sits beside the module whose job it describes and is named
after that job; files starting with ``_`` are shared fragments, spliced in
where a statement says ``{{fragment}}`` (or ``{{fragment:column}}``). The statements run over the raw
tables registered as views under their own names. Tests compare the Spark
jobs with them on small inputs.
"""

from __future__ import annotations

import re
from pathlib import Path

PACKAGE_DIR = Path(__file__).parent


def _files() -> dict[str, Path]:
    return {p.stem: p for p in sorted(PACKAGE_DIR.rglob("*.sql"))}


def _expand(text: str, files: dict[str, Path]) -> str:
    """Splice fragments: ``{{name}}`` inserts a fragment, ``{{name:arg}}``
    inserts it with ``$1`` replaced by ``arg``."""
    def splice(m):
        body = _expand(files[m.group(1)].read_text().strip(), files)
        return body.replace("$1", m.group(2)) if m.group(2) else body
    return re.sub(r"\{\{(\w+)(?::(\w+))?\}\}", splice, text)


def expected_sql(name: str) -> str:
    """The expected-result statement of one job, fragments spliced in."""
    files = _files()
    return _expand(files[name].read_text(), files)


def all_expected_sql() -> dict[str, str]:
    files = _files()
    return {name: _expand(p.read_text(), files)
            for name, p in files.items() if not name.startswith("_")}

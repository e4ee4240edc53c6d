"""Independent DuckDB statements of what jobs return, used to test the Spark plans.

Each ``sql/<job>.sql`` file runs over the raw tables registered as views under their
own names (``marina_bookings``, ``vendor_work_orders``, ``subscription_events``,
``service_category_map``) and returns the job's columns. Shared building blocks (the
cleaned staging tables) live in ``sql/_<name>.sql`` and are spliced in as CTEs.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
_INCLUDE = re.compile(r"--\s*include\s+(\w+)")


def _text(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def statement(job: str) -> str:
    """The SQL of ``job`` with its ``-- include <block>`` lines expanded (once each)."""
    return expand(_text(job))


def expand(body: str) -> str:
    """Expand ``-- include <block>`` lines of ``body`` into leading CTEs (once each)."""
    blocks: list[str] = []
    seen: set[str] = set()

    def collect(text: str) -> None:
        for name in _INCLUDE.findall(text):
            if name not in seen:
                seen.add(name)
                inner = _text(name)
                collect(inner)
                blocks.append(inner.strip())

    collect(body)
    body = _INCLUDE.sub("", body).strip()
    if not blocks:
        return body
    ctes = ",\n".join(blocks)
    head = body.upper()
    if head.startswith("WITH RECURSIVE "):
        return f"WITH RECURSIVE {ctes},\n{body[15:]}"
    if head.startswith("WITH "):
        return f"WITH {ctes},\n{body[5:]}"
    return f"WITH {ctes}\n{body}"


def by_job() -> dict[str, str]:
    """Every job that has an oracle, mapped to its expanded SQL."""
    return {p.stem: statement(p.stem) for p in sorted(SQL_DIR.glob("*.sql")) if not p.stem.startswith("_")}

"""Reference SQL for the jobs whose result SQL can state exactly.

Each ``sql/<job>.sql`` file computes the same table as the job of that name,
written independently in plain SQL over the raw feeds registered as views under
their feed names. The tests run both and compare; the statements are not used
by the jobs themselves.
"""

from __future__ import annotations

from importlib import resources


def oracle_statements() -> dict[str, str]:
    """Job name -> SQL text, for every statement shipped beside the jobs."""
    folder = resources.files("hoopline.plans") / "sql"
    out = {}
    for item in sorted(folder.iterdir(), key=lambda p: p.name):
        if item.name.endswith(".sql"):
            out[item.name[:-4]] = item.read_text(encoding="utf-8")
    return out

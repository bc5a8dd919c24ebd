"""Composition of reference SQL texts from named intermediate views."""

from __future__ import annotations


def with_views(body: str, *views: tuple[str, str]) -> str:
    """``WITH name AS (sql), ... body``; later views may read earlier ones."""
    if not views:
        return body
    ctes = ",\n".join(f"{name} AS ({sql})" for name, sql in views)
    return f"WITH {ctes}\n{body}"

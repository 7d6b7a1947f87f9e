"""DuckDB SQL fragments shared by the reference queries of several jobs."""

from __future__ import annotations


def jvm_split_sql(expr: str, sep: str) -> str:
    """DuckDB list expression splitting ``expr`` on the literal ``sep`` the
    way a JVM ``String.split`` does (trailing empty strings dropped; an empty
    input gives one empty string)."""
    parts = f"string_split({expr}, '{sep}')"
    return (f"(CASE WHEN {expr} = '' THEN [''] ELSE list_slice({parts}, 1, "
            f"list_max(list_transform({parts}, lambda x, i: CASE WHEN x <> '' THEN i ELSE 0 END))) END)")


SIGNED_INT_RE = "[+-]?[0-9]+"

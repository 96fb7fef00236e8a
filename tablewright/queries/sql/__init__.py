"""DuckDB reference implementations of the built-in queries, used by tests to verify results.

Each ``.sql`` file holds one ``SELECT`` and is named after its result. The ``{name}`` placeholder
references another file's result, and ``{name@input}`` references that result with ``input``
substituted for ``{raw_orders}``.
"""

from __future__ import annotations

import re
from importlib import resources

_EXPORT_TABLE = "raw_orders"
_PLACEHOLDER = re.compile(r"\{([a-z_]+)(?:@([a-z_]+))?\}")


def exists(name: str) -> bool:
    """Return whether a SQL file exists for the given name."""
    return resources.files(__name__).joinpath(f"{name}.sql").is_file()


def render_statement(name: str) -> str:
    """Render the named SQL statement with all of its dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def resolve_ref(ref: str, source: str) -> str:
        if ref == _EXPORT_TABLE and source != _EXPORT_TABLE:
            return resolve_ref(source, _EXPORT_TABLE)
        if not exists(ref):
            return ref
        alias = ref if source == _EXPORT_TABLE else f"{ref}_of_{source}"
        if alias not in ctes:
            sql = (
                resources.files(__name__)
                .joinpath(f"{ref}.sql")
                .read_text(encoding="utf-8")
            )
            ctes[alias] = _PLACEHOLDER.sub(
                lambda m: resolve_ref(m[1], m[2] or source), sql
            )
        return alias

    result_alias = resolve_ref(name, _EXPORT_TABLE)
    definitions = ",\n".join(f"{alias} AS (\n{sql})" for alias, sql in ctes.items())
    return f"WITH {definitions}\nSELECT * FROM {result_alias}"

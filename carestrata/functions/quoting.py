"""Helpers for quoting SQL identifiers and string literals."""


def sql_name(name: str) -> str:
    """Escape and quote ``name`` as a single SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def quote_sql_string(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"

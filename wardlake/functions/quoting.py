"""Quoting and escaping of SQL identifiers and string literals."""


def quote_identifier(name: str) -> str:
    """Quote an identifier with backticks, escaping any embedded backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Return ``text`` as an escaped SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"

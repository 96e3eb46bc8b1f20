"""SQL fragment builders for the parts of a statement that do not accept bind parameters."""

from collections.abc import Iterable, Mapping, Sequence


def sql_text(value: str | None) -> str:
    """Return an escaped SQL string literal, or ``null`` for None."""
    if value is None:
        return "null"
    return (
        "'"
        + value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def quote_identifiers(names: Iterable[str]) -> str:
    return ", ".join("`" + name.replace("`", "``") + "`" for name in names)


def format_sql_options(options: Mapping[str, object]) -> str:
    return ", ".join(
        f"{sql_text(key)} {sql_text(str(value))}" for key, value in options.items()
    )


def join_with_or(predicates: Sequence[str]) -> str:
    """Combine predicates with OR as a balanced tree, because Spark traverses expressions recursively."""
    if len(predicates) < 2:
        return f"({predicates[0]})" if predicates else "false"
    return f"({join_with_or(predicates[: len(predicates) // 2])} OR {join_with_or(predicates[len(predicates) // 2 :])})"

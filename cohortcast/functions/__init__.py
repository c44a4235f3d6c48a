"""Column expressions shared by the operators."""


def q(name: str) -> str:
    """Backtick-quote a column name for a SQL expression string."""
    return "`" + name.replace("`", "``") + "`"


def sql_array(names, cast: str | None = None) -> str:
    """SQL for an array of the named columns, optionally cast."""
    items = [f"CAST({q(n)} AS {cast})" if cast else q(n) for n in names]
    return f"array({', '.join(items)})"

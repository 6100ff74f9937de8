"""Plain SQL statements of what some jobs return, one file per result.

They state results over the raw tables (registered as views under their
names) and serve as independent checks of the Spark plans.
"""

from importlib.resources import files


def statement(name: str) -> str:
    """The SQL text of ``<name>.sql`` in this folder.

    A line ``{{other}}`` is replaced by the statement ``other``, so a result
    built on another one names it instead of repeating it.
    """
    text = files(__package__).joinpath(f"{name}.sql").read_text()
    lines = []
    for line in text.splitlines():
        stripped = line.strip()
        if stripped.startswith("{{") and stripped.endswith("}}"):
            lines.append(statement(stripped[2:-2].strip()).rstrip().rstrip(";"))
        else:
            lines.append(line)
    return "\n".join(lines) + "\n"

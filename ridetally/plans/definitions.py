"""Reference implementations of the queries in plain DuckDB SQL. The tests compare each query with its reference.

``sql/<query>.sql`` reads the input tables by name. A ``$name`` placeholder expands to ``sql/parts/<name>.sql``
or to one of the JSON patterns below. The SQL favours readability over performance.
"""

from importlib.resources import files
from string import Template

_FOLDER = files(__package__) / "sql"

# Strict JSON grammar as regular expressions, because DuckDB's parser is more lenient than the decoder.
_SPACE = r"[ \t\n\r]*"
_STRING = r'"(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*"'
_SCALAR = (
    rf"{_STRING}|-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|true|false|null"
)


def _listed(item_pattern: str) -> str:
    return rf"{_SPACE}(?:{item_pattern}{_SPACE}(?:,{_SPACE}{item_pattern}{_SPACE})*)?"


def _object_pattern(depth: int) -> str:
    return r"\{" + _listed(f"{_STRING}{_SPACE}:{_SPACE}{_value_pattern(depth)}") + r"\}"


def _value_pattern(depth: int) -> str:
    """Build a regex for a JSON value with up to ``depth`` levels of nested objects and arrays."""
    nested = (
        rf"|{_object_pattern(depth - 1)}|\[{_listed(_value_pattern(depth - 1))}\]"
        if depth
        else ""
    )
    return f"(?:{_SCALAR}{nested})"


_PATTERNS = {
    "json_object": f"^{_SPACE}{_object_pattern(2)}",
    "json_member": f"({_STRING}){_SPACE}:{_SPACE}({_value_pattern(2)})",
    "json_strings": rf"\[{_listed(_STRING)}\]",
}


def expand_sql_template(statement: str) -> str:
    """Recursively replace the placeholders in a statement with their SQL fragments and regex patterns."""
    template = Template(statement)
    return template.substitute(
        {
            name: _PATTERNS.get(name)
            or expand_sql_template(
                (_FOLDER / "parts" / f"{name}.sql").read_text("utf-8")
            )
            for name in template.get_identifiers()
        }
    )


def load_sql_definitions() -> dict[str, str]:
    """Load and expand all available reference SQL statements, keyed by query name."""
    sql_files = sorted(
        (entry for entry in _FOLDER.iterdir() if entry.is_file()),
        key=lambda entry: entry.name,
    )
    return {
        entry.name.removesuffix(".sql"): expand_sql_template(entry.read_text("utf-8"))
        for entry in sql_files
    }

"""CSV parsing and formatting expressions for staged files.

Spark's CSV reader maps the cells of all files to one schema by position. Each staged file has
its own header, so lines are split into arrays here and mapped by column name later.
"""

from __future__ import annotations

from tickerloom.functions.sql import let

# A quoted or unquoted cell and its comma. Possessive quantifiers avoid backtracking on long cells.
_CELL = r'("[^"]*+(?:""[^"]*+)*+"|[^,]*+),'


def split_lines(body: str) -> str:
    """Split file contents on LF or CRLF and drop empty lines."""
    return rf"array_remove(split(replace({body}, '\r\n', '\n'), '\n'), '')"


def first_line(body: str) -> str:
    """Return the first non-empty line, or an empty string, without splitting the whole file."""
    return rf"regexp_extract({body}, r'^(?:\r?\n)*+([^\n]*?)(?:\r?\n|\z)', 1)"


def split_cells(line: str) -> str:
    """Split a line into cells and unquote them without trimming whitespace."""
    unquoted = """replace(substr(raw, 2, length(raw) - 2), '""', '"')"""
    raw_cells = f"regexp_extract_all(concat({line}, ','), r'{_CELL}', 1)"
    parsed_cells = (
        f"""transform({raw_cells}, raw -> IF(raw LIKE '"%"', {unquoted}, raw))"""
    )
    return f"""IF(contains({line}, '"'), {parsed_cells}, split({line}, ','))"""


def position_of(header: str, column_name: str) -> str:
    """Return the zero-based index of a column's first occurrence in a header, or -1 if absent."""
    return f"int(array_position({header}, {column_name})) - 1"


def cell_at(cells: str, position: str) -> str:
    """Return the cell at a position, or null if it is empty or out of bounds."""
    return f"nullif(get({cells}, {position}), '')"


def escape_cell(text: str) -> str:
    """Encode text as a single-line CSV cell, escaping line breaks and quoting as needed.

    Backslashes that could be mistaken for part of an escape sequence are doubled.
    """
    doubled = rf"regexp_replace({text}, r'\\++(?=[nr\n\r])', '$0$0')"
    escaped = rf"IF(contains({text}, '\\'), {doubled}, {text})"
    one_line = rf"replace(replace({escaped}, '\n', r'\n'), '\r', r'\r')"
    quoted = f"""concat('"', replace({one_line}, '"', '""'), '"')"""
    return (
        f"""IF(contains({text}, ',') OR contains({text}, '"'), {quoted}, {one_line})"""
    )


def unescape_cell(cell: str) -> str:
    """Reverse :func:`escape_cell` for an already unquoted cell. Null becomes an empty string."""
    text = "escaped"
    for letter in "nr":
        text = (
            rf"regexp_replace({text}, r'(?<!\\)((?:\\\\)*+)\\{letter}', '$1\{letter}')"
        )
    unescaped = rf"regexp_replace({text}, r'(\\+)\1(?=[nr\n\r])', '$1')"
    # A lambda keeps this expression out of the single method Spark generates to cast a row.
    # Otherwise that method would exceed the JVM's size limit and fail to compile.
    return rf"IF(contains({cell}, '\\'), {let(unescaped, escaped=cell)}, coalesce({cell}, ''))"


def format_line(cells: str) -> str:
    """Join an array of cells into a newline-terminated CSV line. Null cells are left empty."""
    return rf"concat(array_join({cells}, ',', ''), '\n')"

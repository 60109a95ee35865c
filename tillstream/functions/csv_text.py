"""Parse CSV file contents stored in a string column.

Spark's CSV reader uses a single header per scan and cannot distinguish an empty cell from a missing one.
Incoming files need both per-file headers and that distinction, so they are parsed with column expressions.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_INSIDE_QUOTES = r'(?:[^"]++|"")*+'
# An unclosed quote extends to the end of the file. A quote inside an unquoted cell, or a lone CR, is literal text.
_CELL = rf'(?:"{_INSIDE_QUOTES}"?+)?+(?:[^,\r\n]++|\r(?!\n))*+'
_NEXT_RECORD = rf"\G(?:\r?\n)*+(?!\z)({_CELL}(?:,{_CELL})*+)"
_QUOTED_CELL = rf'(?s)\A"({_INSIDE_QUOTES})"?(.*)'


def split_records(content: Column) -> Column:
    """Split CSV content into records, including the header. Skips empty lines; null content gives an empty array."""
    return F.regexp_extract_all(F.coalesce(content, F.lit("")), F.lit(_NEXT_RECORD), 1)


def split_cells(record: Column) -> Column:
    """Split a CSV record into unquoted cell values."""
    cells = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(f",({_CELL})"), 1)
    return F.when(record.contains('"'), F.transform(cells, _unquote)).otherwise(
        F.split(record, ",")
    )


def _unquote(cell: Column) -> Column:
    unescaped = F.replace(
        F.regexp_extract(cell, _QUOTED_CELL, 1), F.lit('""'), F.lit('"')
    )
    return F.when(
        cell.startswith('"'),
        F.concat(unescaped, F.regexp_extract(cell, _QUOTED_CELL, 2)),
    ).otherwise(cell)


def last_header_indices(header: Column, names: Column) -> Column:
    """Return the zero-based index of each name's last occurrence in the header, or null if it is missing."""

    def find_last_index(name: Column) -> Column:
        position_from_end = F.array_position(F.reverse(header), name)
        return F.when(position_from_end > 0, F.size(header) - position_from_end).cast(
            "int"
        )

    return F.transform(names, find_last_index)

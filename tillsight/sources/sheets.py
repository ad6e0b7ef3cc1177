"""Decode the data sheet of .xlsx files in parallel.

A workbook is a zip archive and is not splittable, so each task decodes one file at a time. The format
limits a sheet to 1,048,576 rows. Only cell values are read.
"""

import io
import math
import posixpath
import sys
import zipfile
import zlib
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from decimal import Decimal
from itertools import chain, islice
from xml.etree import ElementTree

import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

UNREADABLE = "unreadable"
NO_SHEET = "no_sheet"
MISSING_COLUMNS = "missing_columns"
OK = "ok"
BATCH_ROWS = 10_000

# Exceptions that a corrupt archive or malformed XML can raise.
CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    ArithmeticError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)

# A non-empty cell: (type attribute, raw text).
Cell = tuple[str, str]

# A sheet row: (row number, non-empty cells keyed by column number).
SheetRow = tuple[int, dict[int, Cell]]


@dataclass(frozen=True)
class SheetDecoder:
    """Decode batches of files into batches matching ``schema``: each file's data rows plus one status row.

    If ``sheet`` is None, the first sheet is read, provided that it has at least one known header.
    """

    sheet: str | None
    header_columns: Mapping[str, str]
    schema: pa.Schema

    def __call__(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, year, content in zip(
                batch["file_name"], batch["source_year"], batch["content"], strict=True
            ):
                file_metadata = {"file_name": name.as_py(), "source_year": year.as_py()}
                try:
                    # Buffer the whole file before yielding, since it may be corrupt only at the end.
                    decoded = list(self._decode(content.as_py(), file_metadata))
                except CORRUPT_FILE_ERRORS as error:
                    decoded = [
                        self._verdict(
                            file_metadata,
                            UNREADABLE,
                            f"{type(error).__name__}: {error}",
                        )
                    ]
                yield from decoded

    def _decode(self, content: bytes, file_metadata: dict) -> Iterator[pa.RecordBatch]:
        archive = zipfile.ZipFile(io.BytesIO(content))
        sheet_part, strings_part = _find_sheet_parts(archive, self.sheet)
        if sheet_part is None:
            reason = (
                "no sheets" if self.sheet is None else f"no sheet named {self.sheet!r}"
            )
            yield self._verdict(file_metadata, NO_SHEET, reason)
            return
        shared_strings = (
            [
                _parse_rich_text(item)
                for item in _iter_elements(archive, strings_part, "si")
            ]
            if strings_part
            else []
        )
        rows = _iter_non_empty_rows(archive, sheet_part, shared_strings)
        first_row = dict(islice(rows, 1))
        headers = {
            position: _cell_to_text(cell) or cell[1]
            for position, cell in sorted(first_row.pop(1, {}).items())
        }

        # Iterate in reverse so that the leftmost of any duplicate headers takes precedence.
        header_map = self.header_columns
        positions = {
            header_map[header]: position
            for position, header in reversed(headers.items())
            if header in header_map
        }
        if self.sheet is None and not positions:
            yield self._verdict(
                file_metadata, NO_SHEET, "the first sheet has none of the known headers"
            )
            return
        missing = ", ".join(
            name for name in dict.fromkeys(header_map.values()) if name not in positions
        )
        records = self._records(
            chain(first_row.items(), rows),
            positions,
            {**file_metadata, "complete": not missing},
        )
        while chunk := list(islice(records, BATCH_ROWS)):
            yield pa.RecordBatch.from_pylist(chunk, self.schema)
        status, reason = (
            (MISSING_COLUMNS, f"no header for {missing}") if missing else (OK, None)
        )
        yield self._verdict(file_metadata, status, reason, list(headers.values()))

    def _records(
        self,
        rows: Iterable[SheetRow],
        positions: Mapping[str, int],
        common_fields: dict,
    ) -> Iterator[dict]:
        parsers = [
            (
                name,
                position,
                (
                    _cell_to_number
                    if pa.types.is_floating(self.schema.field(name).type)
                    else _cell_to_text
                ),
            )
            for name, position in positions.items()
        ]
        for row_number, cells in rows:
            values = {
                name: parse(cells[position])
                for name, position, parse in parsers
                if position in cells
            }
            yield {**common_fields, "sheet_row": row_number, **values}

    def _verdict(
        self,
        file_metadata: dict,
        status: str,
        reason: str | None,
        headers: list | None = None,
    ) -> pa.RecordBatch:
        status_row = {
            **file_metadata,
            "status": status,
            "reason": reason,
            "headers": headers,
        }
        return pa.RecordBatch.from_pylist([status_row], self.schema)


def _iter_elements(
    archive: zipfile.ZipFile, part: str, local_name: str
) -> Iterator[ElementTree.Element]:
    """Yield the elements with the given local name, in any namespace, clearing each after use to free memory."""
    suffix = "}" + local_name
    with archive.open(part) as source:
        for _, element in ElementTree.iterparse(source):
            if element.tag.endswith(suffix):
                yield element
                element.clear()


def _find_sheet_parts(
    archive: zipfile.ZipFile, sheet: str | None
) -> tuple[str | None, str | None]:
    """Return the archive paths of the named (or first) sheet and the shared strings. Each is None if absent."""
    parts, strings_part = {}, None
    for rel in _iter_elements(archive, "xl/_rels/workbook.xml.rels", "Relationship"):
        part = parts[rel.attrib["Id"]] = posixpath.normpath(
            posixpath.join("/xl", rel.attrib["Target"])
        ).lstrip("/")
        if rel.attrib["Type"].endswith("/sharedStrings"):
            strings_part = part
    for entry in _iter_elements(archive, "xl/workbook.xml", "sheet"):
        attributes = {
            key.rpartition("}")[2]: value for key, value in entry.attrib.items()
        }
        if sheet is None or attributes["name"] == sheet:
            return parts[attributes["id"]], strings_part
    return None, strings_part


def _iter_non_empty_rows(
    archive: zipfile.ZipFile, part: str, shared_strings: list[str]
) -> Iterator[SheetRow]:
    """Yield the rows that have non-empty cells. A row or cell without an address follows the previous one."""
    row_number = 0
    for row in _iter_elements(archive, part, "row"):
        row_number = int(row.get("r", row_number + 1))
        position = 0
        cells = {}
        namespace = row.tag.removesuffix("row")
        for cell in row.findall(namespace + "c"):
            address = cell.get("r")
            cell_type = cell.get("t", "n")
            position = _parse_column_number(address) if address else position + 1
            if cell_type == "inlineStr":
                text = "".join(map(_parse_rich_text, cell.findall(namespace + "is")))
            else:
                text = cell.findtext(namespace + "v")
                text = shared_strings[int(text)] if text and cell_type == "s" else text
            if text:
                cells[position] = (cell_type, text)
        if cells:
            yield row_number, cells


def _parse_column_number(address: str) -> int:
    number = 0
    for letter in address.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _parse_rich_text(item: ElementTree.Element) -> str:
    """Return the text of a plain or rich text string, excluding phonetic hints."""
    return "".join(
        node.text or ""
        for path in ("{*}t", "{*}r/{*}t")
        for node in item.iterfind(path)
    )


def _cell_to_text(cell: Cell) -> str | None:
    cell_type, text = cell
    if cell_type == "e":
        return None
    if cell_type == "b":
        return "TRUE" if text == "1" else "FALSE"
    if (
        cell_type == "n"
        and (number := _cell_to_number(cell)) is not None
        and number.is_integer()
    ):
        return str(int(Decimal(text)))
    return text


def _cell_to_number(cell: Cell) -> float | None:
    cell_type, text = cell
    try:
        number = float(text) if cell_type == "n" else math.nan
    except ValueError:
        return None
    return number if math.isfinite(number) else None

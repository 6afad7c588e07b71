"""Parse XLSX files into untyped cells on the executors.

This module only handles the file format. Headers, types, dates and validation are handled by Spark in `workbooks`.
It imports nothing from the package, so it can be serialized and shipped to the executors with each task.
"""

import io
import posixpath
import re
from collections.abc import Collection, Iterable, Iterator, Sequence
from itertools import chain, islice
from xml.etree.ElementTree import Element, fromstring, iterparse
from xml.parsers.expat import ParserCreate
from zipfile import ZipFile

import pyarrow as pa

# Cell type codes. Booleans keep the type code they have in the file.
NUMBER = "n"
DATE_SERIAL = "t"
ISO_DATE = "d"
TEXT = "s"
ERROR = "e"

# Number format IDs that XLSX reserves for dates and times.
BUILT_IN_DATE_FORMATS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}

# Spark holds thousands of stored parts in memory at once, so each must be small.
ROWS_PER_PART = 64
PARTS_PER_BATCH = 128
# XML files above this size are streamed, which is slower than parsing them in memory.
WHOLE_FILE_BYTES = 2**20
# The XLSX column limit. Cells beyond it mark their row as non-empty, but have no header.
MAX_SHEET_COLUMNS = 16_384

_CELL_TYPE = pa.struct({"kind": pa.string(), "value": pa.string()})
_ROWS_TYPE = pa.list_(pa.struct({"row_no": pa.int64(), "cells": pa.list_(_CELL_TYPE)}))
_SHEETS_TYPE = pa.map_(
    pa.string(), pa.struct({"header": pa.list_(pa.string()), "row_count": pa.int64()})
)
_METADATA_FIELDS = {
    "part": pa.int32(),
    "error": pa.string(),
    "date1904": pa.bool_(),
    "sheets": _SHEETS_TYPE,
    "sheet": pa.string(),
}
PARTS_SCHEMA = pa.schema(
    {
        "workbook_id": pa.int64(),
        "file_name": pa.string(),
        **_METADATA_FIELDS,
        "rows": _ROWS_TYPE,
    }
)

_ESCAPED_CHARACTER = re.compile("_x(?![Dd][89A-Fa-f])([0-9A-Fa-f]{4})_")

Cell = tuple[str, str] | None


def _is_date_format(format_code: str) -> bool:
    without_literals = re.sub(r'"[^"]*"|\[[^\]]*\]|[\\_*].', "", format_code)
    return bool(re.search("[dmyhs]", without_literals, re.IGNORECASE))


def _find_date_styles(style_sheet: Element) -> set[str]:
    """Return the indices of the cell styles that format a number as a date or time."""
    is_date = dict.fromkeys(map(str, BUILT_IN_DATE_FORMATS), True)
    for custom_format in style_sheet.iterfind("{*}numFmts/*"):
        is_date[custom_format.get("numFmtId")] = _is_date_format(
            custom_format.get("formatCode", "")
        )
    styles = enumerate(style_sheet.iterfind("{*}cellXfs/*"))
    return {str(index) for index, style in styles if is_date.get(style.get("numFmtId"))}


def _unescape(text: str) -> str:
    return (
        _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)
        if "_x" in text
        else text
    )


def _column_index(cell_ref: str) -> int:
    index = 0
    for letter in cell_ref.rstrip("0123456789"):
        index = index * 26 + ord(letter) - ord("A") + 1
    return index - 1


class _Workbook:
    """An open XLSX archive with its sheet paths, shared strings and date styles."""

    def __init__(self, content: bytes):
        self.archive = ZipFile(io.BytesIO(content))
        workbook_path = self._links("")["officeDocument"]
        relationships = self._links(workbook_path)
        root = fromstring(self.archive.read(workbook_path))
        if not root.tag.endswith("workbook"):
            raise ValueError("the file is another kind of document")
        self.ns = root.tag.removesuffix("workbook")
        self.date1904 = any(
            props.get("date1904") in ("1", "true")
            for props in root.iter(self.ns + "workbookPr")
        )
        self.sheet_files = {
            sheet.get("name"): relationships.get(rel_id)
            for sheet in root.iter(self.ns + "sheet")
            for attribute, rel_id in sheet.items()
            if attribute.endswith("}id")
        }
        self.strings = [
            self._text(item)
            for item in self._elements(relationships.get("sharedStrings"), "si")
        ]
        self.date_styles = set().union(
            *map(
                _find_date_styles,
                self._elements(relationships.get("styles"), "styleSheet"),
            )
        )

    def _elements(
        self, file: str | None, tag: str, parent: str | None = None
    ) -> Iterator[Element]:
        """Yield the elements matching `tag` in an archive file. Each `parent` is yielded before its children."""
        if file is None:
            return
        tag = self.ns + tag
        parent = parent and self.ns + parent
        if self.archive.getinfo(file).file_size > WHOLE_FILE_BYTES:
            yield from self._streamed(file, tag, parent)
            return
        for element in fromstring(self.archive.read(file)).iter(parent or tag):
            yield element
            if parent:
                yield from element.findall(tag)

    def _streamed(self, file: str, tag: str, parent: str | None) -> Iterator[Element]:
        """Stream matching elements one at a time. A first pass detects truncated files without building a tree."""
        with self.archive.open(file) as xml:
            ParserCreate().ParseFile(xml)
        open_elements, current_match = [Element("")], None
        with self.archive.open(file) as xml:
            for event, element in iterparse(xml, ("start", "end")):
                if element is current_match:
                    yield element
                    current_match = None
                elif current_match is not None:
                    continue
                elif event == "end":
                    open_elements.pop()
                elif element.tag == tag and parent in (None, open_elements[-1].tag):
                    current_match = element
                else:
                    open_elements.append(element)
                    if element.tag == parent:
                        yield element
                del open_elements[-1][:]

    def _links(self, file: str) -> dict[str, str]:
        """Return the target paths of a file's relationships, keyed by both relationship ID and type."""
        folder, name = posixpath.split(file)
        relationships = {}
        for rel in fromstring(
            self.archive.read(posixpath.join(folder, "_rels", f"{name}.rels"))
        ):
            target = posixpath.normpath(
                posixpath.join(folder, rel.get("Target"))
            ).lstrip("/")
            relationships[rel.get("Id")] = relationships[
                posixpath.basename(rel.get("Type"))
            ] = target
        return relationships

    def _text(self, item: Element) -> str:
        runs = [item, *item.findall(self.ns + "r")]
        return _unescape("".join(run.findtext(self.ns + "t", "") for run in runs))

    def _cell(self, cell: Element) -> Cell:
        kind = cell.get("t", NUMBER)
        value = cell.findtext(self.ns + "v")
        if kind == "inlineStr":
            item = cell.find(self.ns + "is")
            return None if item is None else (TEXT, self._text(item))
        if not value:
            return None
        if kind in (TEXT, "str"):
            return TEXT, self.strings[int(value)] if kind == TEXT else _unescape(value)
        return (
            DATE_SERIAL
            if kind == NUMBER and cell.get("s", "0") in self.date_styles
            else kind
        ), value

    def rows(self, sheet: str) -> Iterator[tuple[int, dict[int, Cell]]]:
        """Yield the row number and populated cells of each non-empty row."""
        row_no = 0
        column = -1
        cells = {}
        row_tag = self.ns + "row"
        for element in self._elements(self.sheet_files[sheet] or "", "c", parent="row"):
            if element.tag == row_tag:
                if cells:
                    yield row_no, cells
                row_no = int(element.get("r", row_no + 1))
                column = -1
                cells = {}
                continue
            cell_ref = element.get("r")
            column = _column_index(cell_ref) if cell_ref else column + 1
            if cell := self._cell(element):
                cells[
                    column if 0 <= column < MAX_SHEET_COLUMNS else MAX_SHEET_COLUMNS
                ] = cell
        if cells:
            yield row_no, cells


def _parse_workbook(
    content: bytes, sheet_names: Sequence[str], emit: Collection[str]
) -> tuple[dict, list[tuple[str, pa.Array]]]:
    """Return the workbook metadata and a list of (sheet name, rows) chunks for the sheets in `emit`."""
    workbook = _Workbook(content)
    sheets, chunks = {}, []
    for sheet in (name for name in sheet_names if name in workbook.sheet_files):
        rows = workbook.rows(sheet)
        first_row = dict(islice(rows, 1))
        headers = {
            column: value
            for column, (kind, value) in sorted(first_row.pop(1, {}).items())
            if kind == TEXT
        }
        headers.pop(MAX_SHEET_COLUMNS, None)
        columns = headers if sheet in emit else ()
        data_rows = (
            (row_no, [cells.get(column) for column in columns])
            for row_no, cells in chain(first_row.items(), rows)
        )
        row_count = 0
        while chunk := list(islice(data_rows, ROWS_PER_PART)):
            row_count += len(chunk)
            if sheet in emit:
                chunks.append((sheet, pa.array([chunk], _ROWS_TYPE)))
        sheets[sheet] = (list(headers.values()), row_count)
    return {"date1904": workbook.date1904, "sheets": sheets}, chunks


def _to_record_batches(
    metadata: dict, chunks: Sequence[tuple[str | None, pa.Array]]
) -> Iterator[pa.RecordBatch]:
    for start in range(0, len(chunks), PARTS_PER_BATCH):
        sheet_names, rows = zip(*chunks[start : start + PARTS_PER_BATCH])
        parts = [
            metadata | {"part": part, "sheet": name}
            for part, name in enumerate(sheet_names, start)
        ]
        metadata_batch = pa.RecordBatch.from_pylist(parts, PARTS_SCHEMA)
        yield pa.RecordBatch.from_arrays(
            [*metadata_batch.columns[:-1], pa.concat_arrays(rows)], schema=PARTS_SCHEMA
        )


def unpack_workbooks(
    batches: Iterable[pa.RecordBatch], sheets: Sequence[str], emit: Collection[str]
) -> Iterator[pa.RecordBatch]:
    """Parse uploads into `PARTS_SCHEMA` records: at least one per workbook, each with the full workbook metadata.

    Parts are buffered until the workbook is fully parsed, so a corrupt workbook yields only an error record.
    All `sheets` are checked and counted, but only those in `emit` produce rows.
    """
    for batch in batches:
        for workbook_id, file_name, content in zip(
            batch["workbook_id"], batch["file_name"], batch["content"]
        ):
            try:
                metadata, chunks = _parse_workbook(content.as_py(), sheets, emit)
            except MemoryError:
                raise
            except Exception as error:
                # A corrupt file can raise anything from a ZIP or XML error to an IndexError.
                metadata, chunks = {"error": f"{type(error).__name__}: {error}"}, []
            metadata |= {
                "workbook_id": workbook_id.as_py(),
                "file_name": file_name.as_py(),
            }
            yield from _to_record_batches(
                metadata, chunks or [(None, pa.nulls(1, _ROWS_TYPE))]
            )

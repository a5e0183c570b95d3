"""Build and parse the XML parts of an ``.xlsx`` file (ECMA-376) with plain, unstyled cells."""

import re
from collections.abc import Iterable, Sequence
from functools import cache
from typing import BinaryIO
from xml.etree import ElementTree
from xml.parsers import expat
from xml.sax.saxutils import escape, quoteattr

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructField

#: Maximum data rows per sheet (excluding the header) and UTF-16 code units per cell.
SHEET_ROWS = 1_048_575
MAX_CELL_LENGTH = 32_767

_MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_PACKAGE_NS = "http://schemas.openxmlformats.org/package/2006"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_CONTENT_TYPE_PREFIX = "application/vnd.openxmlformats-"
_PROLOG = '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
_TEXT_START = '<c t="inlineStr"><is><t xml:space="preserve">'
_TEXT_END = "</t></is></c>"

INDEX_ENTRY = "xl/workbook.xml"
SHEET_END = "</sheetData></worksheet>"

# Characters that are illegal in XML. Spreadsheets escape them as _xHHHH_.
_ILLEGAL_XML_CHARS = r"\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFE}\x{FFFF}"
_ESCAPE_PREFIX_PATTERN = "_(?=x[0-9A-Fa-f]{4})"
_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", "\r": "&#13;"}


def _escape_xml(text: Column) -> Column:
    def escape_illegal_char(character: Column) -> Column:
        escaped = F.format_string("_x%04X_", F.ascii(character))
        return F.when(character.rlike(f"[{_ILLEGAL_XML_CHARS}]"), escaped).otherwise(
            character
        )

    text = F.regexp_replace(text, _ESCAPE_PREFIX_PATTERN, "_x005F_")
    for character, entity in _ENTITIES.items():
        text = F.replace(text, F.lit(character), F.lit(entity))
    tokens = F.regexp_extract_all(
        text, F.lit(f"[{_ILLEGAL_XML_CHARS}]|[^{_ILLEGAL_XML_CHARS}]+"), 0
    )
    return F.array_join(F.transform(tokens, escape_illegal_char), "")


def _split_oversized_values(values: Column) -> Column:
    """Split values that exceed the cell length limit and append the overflow as extra values."""

    def split_value(value: Column) -> Column:
        # Half the limit in characters fits even if every character is a surrogate pair.
        chunk_size = F.lit(MAX_CELL_LENGTH // 2)
        starts = F.sequence(F.lit(1), F.length(value), chunk_size)
        chunks = F.transform(starts, lambda start: F.substr(value, start, chunk_size))
        utf16_length = F.octet_length(F.encode(value, "UTF-16LE")) / 2
        return F.when(utf16_length > MAX_CELL_LENGTH, chunks).otherwise(F.array(value))

    chunked_values = F.transform(values, split_value)
    overflow = F.transform(
        chunked_values, lambda chunks: F.slice(chunks, 2, F.size(chunks))
    )
    return F.concat(
        F.transform(chunked_values, lambda chunks: chunks[0]), F.flatten(overflow)
    )


def build_cell_columns(fields: Sequence[StructField]) -> list[Column]:
    """Normalize any schema to two arrays: ``texts`` (string values) and ``numbers`` (numeric flags)."""
    texts_sql = ", ".join(f"coalesce(string(`{field.name}`), '')" for field in fields)
    numeric_flags_sql = ", ".join(
        (
            f"`{field.name}` IS NOT NULL"
            if isinstance(field.dataType, IntegralType)
            else "false"
        )
        for field in fields
    )
    return [
        F.expr(f"array({texts_sql}) AS texts"),
        F.expr(f"array({numeric_flags_sql}) AS numbers"),
    ]


@cache
def row_xml(width: int) -> Column:
    """Render up to ``width`` values from ``build_cell_columns`` as the XML of a sheet row.

    Strings are always written as text cells. Text over the cell limit overflows into extra cells at
    the end of the row. Most rows need neither splitting nor escaping, so a single check of the whole
    row selects a fast path. The expression is large, so it is cached per width.
    """
    tags = _TEXT_START, _TEXT_END, "<c><v>", "</v></c>"
    text_start, text_end, number_start, number_end = map(F.lit, tags)

    def render_cell(text: Column, is_number: Column) -> Column:
        number_cell = F.concat(number_start, text, number_end)
        return F.when(is_number, number_cell).otherwise(
            F.concat(text_start, text, text_end)
        )

    texts = F.col("texts")
    numeric_flags = F.col("numbers")
    row_text = F.concat_ws(" ", texts)
    needs_escaping = row_text.rlike(
        f"[&<>\\r{_ILLEGAL_XML_CHARS}]"
    ) | row_text.contains("_x")
    escaped_xml = F.concat_ws(
        "",
        F.zip_with(
            F.transform(_split_oversized_values(texts), _escape_xml),
            numeric_flags,
            render_cell,
        ),
    )
    plain_xml = F.concat_ws(
        "",
        *(render_cell(F.get(texts, i), F.get(numeric_flags, i)) for i in range(width)),
    )
    content = F.when(
        needs_escaping | (F.octet_length(row_text) > MAX_CELL_LENGTH), escaped_xml
    ).otherwise(plain_xml)
    return F.concat(F.lit("<row>"), content, F.lit("</row>"))


def sheet_start(headers: Iterable[str]) -> str:
    """Return a sheet's XML up to and including its header row."""
    cells = "".join(_TEXT_START + escape(header) + _TEXT_END for header in headers)
    return f'{_PROLOG}<worksheet xmlns="{_MAIN_NS}"><sheetData><row>{cells}</row>'


def sheet_entry(sheet_number: int) -> str:
    """Return the archive entry name for the given sheet number."""
    return f"xl/worksheets/sheet{sheet_number}.xml"


def index_entries(names: Sequence[str]) -> dict[str, str]:
    """Build the workbook metadata XML for the given sheet names, keyed by archive entry name."""
    sheet_numbers = range(1, len(names) + 1)

    def render_relationships(relationship_type: str, targets: Sequence[str]) -> str:
        relationships = "".join(
            f'<Relationship Id="rId{n}" Type="{_RELATIONSHIPS_NS}/{relationship_type}" Target="/{target}"/>'
            for n, target in enumerate(targets, 1)
        )
        return f'<Relationships xmlns="{_PACKAGE_NS}/relationships">{relationships}</Relationships>'

    content_types = {INDEX_ENTRY: "sheet.main"} | {
        sheet_entry(n): "worksheet" for n in sheet_numbers
    }
    overrides = "".join(
        f'<Override PartName="/{entry}" '
        f'ContentType="{_CONTENT_TYPE_PREFIX}officedocument.spreadsheetml.{content_type}+xml"/>'
        for entry, content_type in content_types.items()
    )
    sheets = "".join(
        f'<sheet name={quoteattr(name)} sheetId="{n}" r:id="rId{n}"/>'
        for n, name in zip(sheet_numbers, names, strict=True)
    )
    entries = {
        "[Content_Types].xml": (
            f'<Types xmlns="{_PACKAGE_NS}/content-types">'
            f'<Default Extension="rels" ContentType="{_CONTENT_TYPE_PREFIX}package.relationships+xml"/>'
            f'<Default Extension="xml" ContentType="application/xml"/>{overrides}</Types>'
        ),
        "_rels/.rels": render_relationships("officeDocument", [INDEX_ENTRY]),
        "xl/_rels/workbook.xml.rels": render_relationships(
            "worksheet", [sheet_entry(n) for n in sheet_numbers]
        ),
        INDEX_ENTRY: (
            f'<workbook xmlns="{_MAIN_NS}" xmlns:r="{_RELATIONSHIPS_NS}"><sheets>{sheets}</sheets></workbook>'
        ),
    }
    return {name: _PROLOG + xml for name, xml in entries.items()}


def sheet_names(workbook_xml: bytes) -> list[str]:
    """Parse the sheet names, in order, from a workbook's ``INDEX_ENTRY``."""
    return [
        sheet.get("name")
        for sheet in ElementTree.fromstring(workbook_xml).iter(f"{{{_MAIN_NS}}}sheet")
    ]


def measure_sheet(stream: BinaryIO) -> tuple[int, int]:
    """Return a generated sheet's data row count and numeric cell sum. Raise on malformed XML."""
    parser = expat.ParserCreate()
    row_count = 0
    total = 0
    remainder = b""
    while chunk := stream.read(1 << 20):
        parser.Parse(chunk)
        complete_rows, row_end, remainder = (remainder + chunk).rpartition(b"</row>")
        row_count += (complete_rows + row_end).count(b"</row>")
        total += sum(map(int, re.findall(rb"<v>(-?\d+)</v>", complete_rows)))
    parser.Parse(b"", True)
    return row_count - 1, total

"""Helpers for building minimal synthetic Excel workbooks in tests."""

import io
import zipfile
from xml.sax.saxutils import escape, quoteattr

_MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def _cell_xml(address: str, value) -> str:
    if isinstance(value, str):
        return f'<c r="{address}" t="inlineStr"><is><t xml:space="preserve">{escape(value)}</t></is></c>'
    return (
        f'<c r="{address}"/>'
        if value is None
        else f'<c r="{address}"><v>{value}</v></c>'
    )


def sheet_data_xml(rows: list[list]) -> str:
    """Serialize rows of strings, numbers and ``None`` (blank cells) to worksheet row XML."""
    return "".join(
        f'<row r="{row_num}">{"".join(_cell_xml(f"{chr(65 + col)}{row_num}", value) for col, value in enumerate(row))}</row>'
        for row_num, row in enumerate(rows, start=1)
    )


def workbook(sheets: dict[str, str], shared_strings: str = "") -> bytes:
    """Build an in-memory ``.xlsx`` file from a mapping of sheet name to row XML."""
    relationships = [
        f'<Relationship Id="s" Type="{_RELATIONSHIPS_NS}/sharedStrings" Target="/xl/sharedStrings.xml"/>'
    ]
    sheet_entries, buffer = [], io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for index, (name, rows_xml) in enumerate(sheets.items()):
            target = f"worksheets/sheet{len(sheets) - index}.xml"
            relationships.append(
                f'<Relationship Id="r{index}" Type="{_RELATIONSHIPS_NS}/worksheet" Target="{target}"/>'
            )
            sheet_entries.append(
                f'<sheet name={quoteattr(name)} sheetId="{index + 1}" r:id="r{index}"/>'
            )
            archive.writestr(
                f"xl/{target}",
                f'<worksheet xmlns="{_MAIN_NS}"><sheetData>{rows_xml}</sheetData></worksheet>',
            )
        archive.writestr(
            "xl/sharedStrings.xml", f'<sst xmlns="{_MAIN_NS}">{shared_strings}</sst>'
        )
        archive.writestr(
            "xl/_rels/workbook.xml.rels",
            f"<Relationships>{''.join(relationships)}</Relationships>",
        )
        archive.writestr(
            "xl/workbook.xml",
            f'<workbook xmlns="{_MAIN_NS}" xmlns:r="{_RELATIONSHIPS_NS}"><sheets>{"".join(sheet_entries)}</sheets></workbook>',
        )
    return buffer.getvalue()

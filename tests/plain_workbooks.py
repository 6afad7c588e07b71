"""Naive reference reader for the sample workbooks. It shares no code with the library reader it is compared against."""

import html
import io
import re
from datetime import datetime, timedelta
from zipfile import BadZipFile, ZipFile

from tillbook import schemas

NULL_MARKERS = {"", "NA", "N/A", "n/a", "#N/A", "NULL", "null", "NaN", "nan", "None"}
SHEET_COLUMNS = {
    "product_details": ["product_id", "price"],
    **dict.fromkeys(schemas.FEED_NAMES, schemas.FEED.names),
}
DATE_FORMAT_IDS = {"14", "22", "164"}


def _extract_text(xml: str) -> str:
    return html.unescape("".join(re.findall(r"<t(?: [^>]*)?>([^<]*)</t>", xml)))


def _parse_sheets(content: bytes) -> dict[str, dict[int, dict]]:
    """Return cell values keyed by sheet name, row number and column letter. Error cells are parsed as None."""
    archive = ZipFile(io.BytesIO(content))
    files = {
        name.rsplit("/")[-1]: archive.read(name).decode() for name in archive.namelist()
    }
    shared_strings = [
        _extract_text(item)
        for item in re.findall(
            "<si>(.*?)</si>", files.get("sharedStrings.xml", ""), re.S
        )
    ]
    format_ids = re.findall(
        r'numFmtId="(\d+)"', files["styles.xml"].split("<cellXfs")[1]
    )
    epoch = (
        datetime(1904, 1, 1)
        if 'date1904="1"' in files["workbook.xml"]
        else datetime(1899, 12, 30)
    )

    def parse_cell(attributes: str, body: str):
        if "inlineStr" in attributes:
            return _extract_text(body)
        if 't="e"' in attributes:
            return None
        number = float(re.search("<v>(.*)</v>", body)[1])
        style = re.search(r's="(\d+)"', attributes)
        if 't="s"' in attributes:
            return shared_strings[int(number)]
        is_date = style and format_ids[int(style[1])] in DATE_FORMAT_IDS
        return (
            epoch + timedelta(milliseconds=round(number * 86_400_000))
            if is_date
            else number
        )

    sheets = {}
    for name, rel_id in re.findall(
        r'<sheet name="([^"]*)"[^>]*r:id="([^"]*)"', files["workbook.xml"]
    ):
        xml = files[
            re.search(
                rf'Id="{rel_id}"[^>]*/(sheet\d+.xml)', files["workbook.xml.rels"]
            )[1]
        ]
        if name in SHEET_COLUMNS and not xml.endswith("</worksheet>"):
            raise BadZipFile(name)
        sheets[name] = {}
        for column_letter, row_number, attributes, body in re.findall(
            r'<c r="([A-Z]+)(\d+)"([^>/]*)>(.+?)</c>', xml, re.S
        ):
            sheets[name].setdefault(int(row_number), {})[column_letter] = parse_cell(
                attributes, body
            )
    return sheets


def _cast_cell(column: str, value) -> dict:
    if value is None or value in NULL_MARKERS or column not in schemas.FEED.names:
        return {}
    data_type = schemas.FEED[column].dataType
    if data_type == schemas.DATE_CELL:
        return {
            {float: "date_num", str: "date_text", datetime: "date_ts"}[
                type(value)
            ]: value
        }
    if data_type == schemas.TEXT:
        return {column: value if isinstance(value, str) else f"{value:.0f}"}
    if isinstance(value, str) and not re.fullmatch(r"-?[\d.]+", value):
        return {}
    return {column: int(float(value)) if data_type == schemas.LONG else float(value)}


def read(content: bytes) -> tuple[str, list[dict]]:
    """Return the workbook's status and the rows of its three sheets. Rows are empty unless the status is "ok"."""
    try:
        sheets = _parse_sheets(content)
    except BadZipFile:
        return "unreadable", []
    if not set(SHEET_COLUMNS) <= set(sheets):
        return "missing_sheet", []
    rows = []
    for name, required_columns in SHEET_COLUMNS.items():
        header = sheets[name].pop(1, {})
        if not set(required_columns) <= set(header.values()):
            return "missing_column", []
        for row_number, cells in sheets[name].items():
            rows.append({"source": name, "row_no": row_number})
            for column_letter, value in cells.items():
                rows[-1] |= _cast_cell(header.get(column_letter), value)
    return "ok", rows

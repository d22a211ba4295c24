"""Row-by-row reference implementations of the raw file and page jobs, written with the standard library."""

import csv
import html
import io
import itertools
import re
import zipfile
from decimal import ROUND_HALF_UP, Context, Decimal
from urllib.parse import urljoin

from tests.helpers import read_table_rows

_ASCII_SPACE = " \t\n\r\v\f"
_REGISTRY_HEADERS = ("REGISTRO_OPERADORA", "CNPJ", "Razao_Social", "Modalidade", "UF")


def amount(text: str | None) -> Decimal | None:
    trimmed = (text or "").strip(_ASCII_SPACE)
    if (
        not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", trimmed)
        or abs(float(trimmed)) > 1e17
    ):
        return None
    if abs(float(trimmed)) < 1e-9:
        return Decimal("0.00")
    rounded = Decimal(trimmed).quantize(
        Decimal("0.01"), context=Context(prec=30, rounding=ROUND_HALF_UP)
    )
    return rounded + 0 if abs(rounded) < 10**16 else None


def stripped(text: str | None) -> str | None:
    return text and text.strip()


def is_expense(description: str | None) -> bool:
    return any(
        keyword in (description or "").lower()
        for keyword in ("despesa", "sinistro", "evento")
    )


def parse_period(path: str) -> tuple[int | None, str | None]:
    segments = path.split("/")[::-1]
    years = (int(segment) for segment in segments if re.fullmatch("[0-9]{4}", segment))
    labels = (
        segment.replace(".csv", "")
        for segment in segments
        if re.fullmatch(r"(?s).*T.*\.csv", segment)
    )
    return next(years, None), next(labels, None)


def records(text: str) -> list[list[str]]:
    return [
        record
        for record in csv.reader(io.StringIO(text, newline=""), delimiter=";")
        if record
    ]


def field(record: list[str], position: int) -> str | None:
    return record[position - 1] or None if position <= len(record) else None


def detect_filing_layout(path: str, data: bytes) -> tuple:
    """Return the file's status and the 1-based positions of its description, key and amount columns."""
    if not path.lower().endswith((".csv", ".txt")):
        return "unsupported", None, None, None
    try:
        header = next(iter(records(data.decode("utf-8-sig"))), [])
    except UnicodeDecodeError:
        return "not_utf8", None, None, None
    positions = [
        max(
            (
                position
                for position, name in enumerate(header, 1)
                if re.search(pattern, name.upper())
            ),
            default=None,
        )
        for pattern in ("DESCRICAO", "REG[_ ]ANS", "VL_SALDO_FINAL|SALDO FINAL")
    ]
    return "usable" if all(positions) else "missing_columns", *positions


def parse_filing_records(files: dict[str, bytes]) -> list[tuple]:
    """Return (path, record number, key, description, raw amount) for each record in the usable extracted files."""
    rows = []
    for path, data in files.items():
        status, description_pos, key_pos, amount_pos = detect_filing_layout(path, data)
        if status == "usable" and "extraido" in path.rpartition("/")[0]:
            for record_no, record in enumerate(
                records(data.decode("utf-8-sig"))[1:], 1
            ):
                rows.append(
                    (
                        path,
                        record_no,
                        *(
                            field(record, pos)
                            for pos in (key_pos, description_pos, amount_pos)
                        ),
                    )
                )
    return rows


def ledger(files: dict[str, bytes]) -> list[tuple]:
    """Return (path, key, amount, year, period) for each expense line."""
    return [
        (path, key, amount(raw_amount), *parse_period(path))
        for path, _, key, description, raw_amount in parse_filing_records(files)
        if is_expense(description)
    ]


def read_landed_files(data_dir: str) -> dict[str, bytes]:
    return {
        row["file_path"]: row["file_bytes"]
        for row in read_table_rows(data_dir, "filing_files")
    }


def registry_files(data_dir: str, newest_only: bool) -> list[dict]:
    files = read_table_rows(data_dir, "registry_files")
    latest_date = max((file["downloaded_on"] for file in files), default=None)
    return [
        file
        for file in files
        if file["downloaded_on"] == latest_date or not newest_only
    ]


def registrations(data_dir: str, newest_only: bool = False) -> list[tuple]:
    """Return (file ID, record number, date, trimmed key, tax ID, name, modality, state) for each raw registration."""
    rows = []
    for file in registry_files(data_dir, newest_only):
        header, *body = records(file["file_bytes"].decode("latin-1")) or [[]]
        if set(_REGISTRY_HEADERS) <= set(header):
            for record_no, record in enumerate(body, 1):
                key, *attributes = (
                    field(record, header.index(name) + 1) for name in _REGISTRY_HEADERS
                )
                rows.append(
                    (
                        file["file_id"],
                        record_no,
                        file["downloaded_on"],
                        stripped(key),
                        *attributes,
                    )
                )
    return rows


def read_archive_members(data_dir: str) -> dict[str, list[tuple] | None]:
    """Map each archive path to the (member number, name, bytes) of its files, or to ``None`` if it is corrupt."""
    archives = {}
    for row in read_table_rows(data_dir, "filing_archives"):
        try:
            archive = zipfile.ZipFile(io.BytesIO(row["zip_bytes"]))
            members = [
                (member_no, info.filename, archive.read(info))
                for member_no, info in enumerate(archive.filelist, 1)
            ]
            archives[row["archive_path"]] = [
                member for member in members if not member[1].endswith("/")
            ]
        except zipfile.BadZipFile:
            archives[row["archive_path"]] = None
    return archives


def unpack(archives: dict[str, list[tuple] | None]) -> dict[str, tuple[str, bytes]]:
    """Map each extracted path to (archive path, bytes). On a collision, keep the archive whose path sorts first."""
    files = {}
    for archive_path in sorted(archives, reverse=True):
        for _, name, data in archives[archive_path] or []:
            segments = [
                segment for segment in name.split("/") if segment not in ("", ".", "..")
            ]
            files["/".join([*archive_path.split("/")[:-1], "extraido", *segments])] = (
                archive_path,
                data,
            )
    return files


def links(page: dict | None) -> list[tuple]:
    """Return (text, href, target URL) for each anchor on the page. Assumes all anchor tags are closed."""
    markup = re.sub(
        r"(?is)<!--.*?-->|<script.*?</script>", "", page and page["html"] or ""
    )
    anchors = []
    for raw_attributes, inner_html in re.findall(
        r"""(?is)<a\b((?:"[^"]*"|'[^']*'|[^>])*)>(.*?)</a>""", markup
    ):
        attributes = re.findall(
            r"""([\w-]+)\s*=\s*("[^"]*"|'[^']*'|\S*)""", raw_attributes
        )
        href = next(
            (
                html.unescape(value.strip("\"'"))
                for name, value in attributes
                if name.lower() == "href"
            ),
            "",
        )
        text = "".join(
            html.unescape(fragment).strip()
            for fragment in re.split("<[^>]*>", inner_html)
        )
        try:
            anchors.append((text, href, urljoin(page["url"], href)))
        except ValueError:
            anchors.append((text, href, None))
    return anchors


class Crawler:
    """Reference crawler that follows links one at a time, using the latest fetch of each page."""

    def __init__(self, data_dir: str):
        fetches = sorted(
            read_table_rows(data_dir, "listing_pages"),
            key=lambda row: (row["fetched_at"], row["page_id"]),
        )
        self.pages = {fetch["url"]: fetch for fetch in fetches}
        self.starts = [page for page in self.pages.values() if page["is_start"]]

    def folder(self, start_page: dict) -> tuple:
        """Return the 1-based position and target URL of the first link to the financial statements."""
        numbered_links = enumerate(links(start_page), 1)
        matches = (
            (link_no, url)
            for link_no, (text, href, url) in numbered_links
            if "demonstrac" in f"{text} {href}".lower()
        )
        return next(matches, (None, None))

    def years(self, url: str | None) -> list[tuple]:
        named_links = [
            (text.replace("/", ""), target)
            for text, _, target in links(self.pages.get(url))
        ]
        year_links = [
            (int(name), target)
            for name, target in named_links
            if re.fullmatch("[0-9]{4}", name)
        ]
        return sorted(year_links, key=lambda link: -link[0])

    def archives(self, url: str | None) -> list[tuple]:
        page_links = links(self.pages.get(url))
        archives = [
            (text.replace("/", ""), target)
            for text, href, target in page_links
            if href[-4:] == ".zip"
        ]
        return sorted(archives, key=lambda archive: archive[0], reverse=True)

    def latest(self) -> list[tuple]:
        return [
            (start_page["site"], start_page["url"], rank, year, *archive)
            for start_page in self.starts
            for year, year_url in self.years(self.folder(start_page)[1])[:1]
            for rank, archive in enumerate(self.archives(year_url)[:3], 1)
        ]

    def manifest(self) -> set[tuple]:
        return {
            (start_page["site"], year, *archive)
            for start_page in self.starts
            for year, year_url in self.years(self.folder(start_page)[1])
            for archive in self.archives(year_url)
        }

    def depths(self) -> dict[str, int | None]:
        depths = {start_page["url"]: 0 for start_page in self.starts}
        queue = list(depths)
        for url in queue:
            for target in {
                (target or "").partition("#")[0]
                for _, _, target in links(self.pages[url])
            }:
                if target in self.pages and target not in depths:
                    depths[target] = depths[url] + 1
                    queue.append(target)
        return {url: depths.get(url) for url in self.pages}


def edit_distance(left: str, right: str) -> int:
    previous_row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        row = [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    row[j] + 1,
                    previous_row[j + 1] + 1,
                    previous_row[j] + (left_char != right_char),
                )
            )
        previous_row = row
    return previous_row[-1]


def similar_names(names_and_states) -> list[tuple]:
    """Return all pairs of normalized names in the same state with an edit distance of at most 2."""
    names = {
        (state, name.strip().lower())
        for name, state in names_and_states
        if stripped(name) and stripped(state)
    }
    return [
        (state, name, other_name, distance)
        for (state, name), (other_state, other_name) in itertools.combinations(
            sorted(names), 2
        )
        if state == other_state
        and abs(len(name) - len(other_name)) <= 2
        and (distance := edit_distance(name, other_name)) <= 2
    ]

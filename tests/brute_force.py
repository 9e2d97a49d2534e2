"""Naive Python reference implementations of jobs that SQL cannot express, independent of the library's parsers."""

import calendar
import csv
import io
import re
import zipfile
from collections import defaultdict
from datetime import date, datetime, timedelta
from html.parser import HTMLParser

from ledgerloom.schemas import AMOUNTS

TODAY = date(2025, 3, 17)
DATE_FORMATS = {
    r"\d{4}-\d\d-\d\d": ["%Y-%m-%d"],
    r"\d\d? [A-Za-z]+ \d{4}": ["%d %B %Y", "%d %b %Y"],
    r"\d\d?/\d\d?/\d{4}": ["%d/%m/%Y"],
    r"\d\d?\.\d\d?\.\d{4}": ["%d.%m.%Y"],
}


def read_date(text):
    text = re.sub(r"^(\d\d?\.\d\d?\.)(\d\d)$", r"\g<1>20\2", (text or "").strip())
    for pattern, formats in DATE_FORMATS.items():
        for date_format in formats if re.fullmatch(pattern, text, re.ASCII) else ():
            try:
                return datetime.strptime(text, date_format).date()
            except ValueError:
                continue
    return None


def read_amount(text):
    text = (text or "").strip()
    try:
        amount = float("".join(char for char in text if char in "0123456789.-"))
    except ValueError:
        return None
    return -amount if text[0] + text[-1] == "()" else amount


def kind_of(text):
    try:
        float(text.replace(",", "").replace(" ", ""))
    except ValueError:
        return "text"
    return "numeric" if text.isascii() else "text"


def digit_key(*numbers):
    keys = (
        "".join(re.findall("[0-9]", number or "")).lstrip("0") for number in numbers
    )
    return next(filter(None, keys), None)


def canonicalize_number(number):
    words = re.findall(r"\w+", (number or "").upper())
    return next(
        (
            word.zfill(8)
            for word in words
            if re.fullmatch("[A-Z]{2}[0-9]{6}|[0-9]{6,8}", word)
        ),
        None,
    )


def half_year(day):
    return day.year, "H1" if day.month < 7 else "H2"


def open_zip(content):
    try:
        return zipfile.ZipFile(io.BytesIO(content))
    except zipfile.BadZipFile:
        return None


def walk(content, prefix=""):
    """Yield the path and bytes of every ZIP member, traversing nested archives depth-first."""
    archive = open_zip(content)
    for member in archive.infolist() if archive else ():
        yield prefix + member.filename, archive.read(member)
        if member.filename.lower().endswith(".zip"):
            yield from walk(archive.read(member), f"{prefix}{member.filename}::")


def documents(content):
    return [
        (path, data)
        for path, data in walk(content)
        if re.search(r"\.(x?html|htm)$", path.lower())
    ]


class FactParser(HTMLParser):
    TAGS = {"nonfraction": "nonFraction", "nonnumeric": "nonNumeric"}

    def __init__(self):
        super().__init__()
        self.elements, self.unclosed = [], []

    def handle_starttag(self, tag, attrs):
        if fact_tag := self.TAGS.get(tag.split(":")[-1]):
            self.elements.append((fact_tag, dict(attrs), []))
            self.unclosed.append(self.elements[-1])

    def handle_endtag(self, tag):
        if tag.split(":")[-1] in self.TAGS and self.unclosed:
            self.unclosed.pop()

    def handle_data(self, data):
        for _, _, text_chunks in self.unclosed:
            text_chunks.append(data)


def facts(content, attr_names=("name", "concept")):
    """Return the tag, concept and text of each fact in a document."""
    content = content or b""
    xml_decl = re.match(rb'<\?xml[^>]*encoding="([^"]+)"', content)
    is_utf16 = content[:2] in (b"\xff\xfe", b"\xfe\xff")
    parser = FactParser()
    parser.feed(
        content.decode(
            "utf-16" if is_utf16 else xml_decl[1].decode() if xml_decl else "utf-8",
            "replace",
        )
    )
    parser.close()
    candidates = [
        (tag, [attrs[name] for name in attr_names if attrs.get(name)], text)
        for tag, attrs, text in parser.elements
    ]
    return [
        (tag, concepts[0], "".join(text).strip())
        for tag, concepts, text in candidates
        if concepts
    ]


def filing(content, concept_map):
    """Extract a document's filing fields using the concept map."""
    overridden = {
        row["field_name"] for row in concept_map if row["map_layer"] == "override"
    }
    candidates = defaultdict(list)
    for ordinal, (tag, concept, text) in enumerate(facts(content)):
        for row in concept_map:
            if row["concept"] == concept and (row["map_layer"] == "override") == (
                row["field_name"] in overridden
            ):
                candidates[row["field_name"]].append(
                    (row["concept_rank"], tag, ordinal, text)
                )
    raw_values = {field: min(matches)[-1] for field, matches in candidates.items()}
    return {
        "registered_number": raw_values.get("company_id"),
        **{
            name: raw_values.get(name)
            for name in ("company_id", "entity_current_legal_name")
        },
        **{
            name: read_date(raw_values.get(name))
            for name in ("balance_sheet_date", "period_start", "period_end")
        },
        **{name: read_amount(raw_values.get(name)) for name in AMOUNTS},
    }


def select_volumes(volumes):
    """Yield the job, period, location and row of each volume selected for a job as of `TODAY`."""

    def find_volumes(name, in_archive=(True, False)):
        return [
            volume
            for volume in volumes
            if volume["zip_url"].endswith(f"/{name}")
            and ("/archive/" in volume["zip_url"]) in in_archive
            and open_zip(volume["zip_bytes"])
        ]

    days = [str(TODAY - timedelta(days=days_ago)) for days_ago in range(5)]
    job_candidates = [
        (
            "daily",
            [(day, find_volumes(f"Accounts_Bulk_Data-{day}.zip")) for day in days],
        ),
        (
            "snapshot",
            [
                (m, find_volumes(f"BasicCompanyDataAsOneFile-{m}-01.zip"))
                for m in ("2025-03", "2025-02")
            ],
        ),
    ]
    for year, month in (
        (year, month) for year in range(2008, 2026) for month in range(1, 13)
    ):
        name = f"Accounts_Monthly_Data-{calendar.month_name[month]}{year}.zip"
        bundle = (
            find_volumes(f"Accounts_Monthly_Data-JanuaryToDecember{year}.zip", [True])
            if year < 2010
            else []
        )
        if (year, month) < (2025, 3):
            candidates = find_volumes(name, [False]), find_volumes(name, [True]), bundle
            job_candidates.append(
                (
                    "monthly",
                    [(f"{year}-{month:02d}", matches) for matches in candidates],
                )
            )
    for job, candidates in job_candidates:
        period, matches = next(
            (candidate for candidate in candidates if candidate[1]), (None, [])
        )
        for volume in matches:
            url = volume["zip_url"]
            location = (
                "bundle"
                if "JanuaryTo" in url
                else "archive" if "/archive/" in url else "primary"
            )
            yield job, period, location, volume


def select_archives(volumes, job, periods=None):
    """Yield the run code, URL and bytes of each archive to ingest."""
    for volume_job, period, location, volume in select_volumes(volumes):
        if volume_job != job or (periods and period not in periods):
            continue
        if location != "bundle":
            yield period, volume["zip_url"], volume["zip_bytes"]
            continue
        for path, content in walk(volume["zip_bytes"]):
            date_match = re.search(
                rf"accounts_bulk_data-({period}-\d\d)\.zip$", path.lower()
            )
            if date_match and "::" not in path:
                yield date_match[1], f"{volume['zip_url']}::{path}", content


def ingest(stored, archives, concept_map, fallback_date=None):
    """Upsert filings from `archives` and return the affected half-year partitions' rows; `loaded` is the load order."""
    incoming = []
    for run_code, zip_url, content in sorted(archives, key=lambda archive: archive[:2]):
        for doc_no, row in enumerate(
            (filing(document, concept_map) for _, document in documents(content)), 1
        ):
            key_date = row["balance_sheet_date"] or row["period_end"]
            year, half = half_year(
                key_date or fallback_date or date.fromisoformat(run_code)
            )
            meta = {
                "store_year": year,
                "store_half": half,
                "run_code": run_code,
                "zip_url": zip_url,
                "doc_no": doc_no,
            }
            if row["registered_number"]:
                incoming.append(
                    {
                        **row,
                        **meta,
                        "key_date": key_date,
                        "origin": "incoming",
                        "loaded": (1, len(incoming)),
                    }
                )
    affected_partitions = {(row["store_year"], row["store_half"]) for row in incoming}
    latest_by_key = {}
    for row in [
        *sorted(to_stored_rows(stored), key=lambda row: row["loaded"]),
        *incoming,
    ]:
        if (row["store_year"], row["store_half"]) in affected_partitions:
            latest_by_key[
                row["store_year"],
                row["store_half"],
                row["registered_number"],
                row["key_date"],
            ] = row
    return list(latest_by_key.values())


def to_stored_rows(filings):
    for row in filings:
        key_date = read_date(row["balance_sheet_date"]) or read_date(row["period_end"])
        yield {
            **row,
            "key_date": key_date,
            "origin": "stored",
            "loaded": (0, row["filing_seq"]),
        }


def snapshot_records(volumes):
    for volume in sorted(volumes, key=lambda volume: volume["zip_url"]):
        files = [
            data
            for path, data in walk(volume["zip_bytes"])
            if path.lower().endswith(".csv")
        ]
        lines = (
            [
                line
                for line in csv.reader(io.StringIO(files[0].decode("utf-8-sig"), ""))
                if line
            ]
            if files
            else []
        )
        for record_no, line in enumerate(lines[1:], 1):
            header = [re.sub("[^a-z0-9]", "", name.lower()) for name in lines[0]]
            record = {
                name: value or None
                for name, value in zip(header, line + [""] * len(header))
            }
            sic_codes = [
                (record.get(f"siccodesictext{suffix}") or "").strip()
                for suffix in "1234"
            ]
            yield {
                "zip_url": volume["zip_url"],
                "record_no": record_no,
                "registered_number": record.get("companynumber"),
                "entity_current_legal_name": record.get("companyname"),
                "company_type": record.get(
                    "companycategory", record.get("companytype")
                ),
                "company_status": record.get("companystatus"),
                "incorporation_date": read_date(record.get("incorporationdate")),
                "sic_codes": [code for code in sic_codes if code] or None,
                "registered_office_postcode": record.get("regaddresspostcode"),
                "registered_office_post_town": record.get("regaddressposttown"),
            }

"""Small synthetic versions of all input tables, generated from edge-case values.

The data is skewed: one company, one concept and one archive volume each account for about a third of their
table. Most columns are often null, and some markup, JSON, CSV and ZIP files are deliberately malformed.
"""

import csv
import io
import json
import random
from datetime import UTC, datetime, timedelta

import pyarrow.parquet as pq

from ledgerloom.schemas import AMOUNTS
from tests.support import make_arrow_table, make_zip

HOT_NUMBER = "99999999"
SPELLINGS = ["00{}"] * 6 + [
    "{}",
    " 00{}\xa0",
    "SC{}",
    "sc{}",
    "SC {}",
    "No. 0{}",
    "R00{}",
    "x_{}",
    "é{}",
    "{}/1234",
]
JUNK_NUMBERS = [
    None,
    None,
    "",
    " \t",
    "n/a",
    "000",
    "00000000",
    "０１２３４５６７",
    "54321",
    "None",
]
DATES = [
    *(
        "2024-03-31",
        "2024-06-30",
        "2024-07-01",
        "2023-12-31",
        "2023-03-31",
        "2025-01-31",
        "2042-03-31",
    ),
    *(
        "31 March 2024",
        "31 mar 2024",
        "1 MAY 2022",
        "31/03/2024",
        "1/2/2024",
        "31.3.2024",
        "31.3.24",
        "29.2.24",
    ),
    *(
        "\xa02024-03-31\n",
        "2024-3-31",
        "31March2024",
        "31/02/2024",
        "1 Sept 2024",
        "31/3.2024",
        "31/03/24",
    ),
    *(
        "2024-03-31T00:00",
        "31  March 2024",
        "2009-03-31",
        "2021-05-31",
        "n/a",
        "",
        None,
        None,
        None,
    ),
]
NAMES = [
    *(
        "Acme Tools Ltd",
        "ACME TOOLS LIMITED",
        "Acme-Tools, plc",
        "Acme Tool Limited",
        "CAFÉ ÖRN LTD",
        "Café Örn",
    ),
    *(
        "100% Estates Ltd",
        "A\\B e_tates LLP",
        "Northern Lights Holdings Ltd",
        "Northern Light Holdings Limited",
    ),
    *(
        "Northern Lights Holding",
        "LTD",
        "AB Ltd",
        "ABC",
        "abc plc",
        "a.*z \U0001d538 limited",
        "Two\nLines",
        "",
        " ",
        None,
    ),
]
STATUSES = ["active"] * 5 + [
    "Active",
    "Dissolved",
    "liquidation",
    "Administration",
    "",
    None,
]
TYPES = ["ltd", "ltd", "plc", "Private Limited Company", "", None]
CODES = [
    "10110",
    "33200 - Fitting",
    " 62020",
    "6202",
    "3511",
    "04000",
    "620201",
    "99999",
    "None Supplied",
    "",
    None,
]
FIGURES = [
    None,
    None,
    0.0,
    -0.01,
    1.0,
    2.5,
    -40000.0,
    50000.0,
    99999.99,
    100000.0,
    250000.0,
    1e6,
]
TEXTS = [
    *(
        "1,234",
        "£1,234.50",
        "(500)",
        "(-5)",
        "£(5)",
        "(0)",
        "-0",
        "1e3",
        "-",
        "1.2.3",
        ".5",
        "5.",
        "5-",
        "1 000",
    ),
    *(
        " (7)\n",
        "\xa012",
        "nil",
        "NaN",
        "-inf",
        "1_0",
        "1__0",
        "1d",
        "",
        "\xa0",
        'a "b"\n\tc',
        "\U0001d538" * 130,
        None,
    ),
]
CONCEPT_LISTS = {
    ("company_id", "default"): ["bus:Number", "old:Number"],
    ("entity_current_legal_name", "default"): ["bus:Name"],
    ("balance_sheet_date", "default"): ["bus:Date"],
    ("period_end", "default"): ["bus:End"],
    ("current_assets", "default"): ["old:Assets", "core:Assets"],
    ("current_assets", "override"): ["core:Assets", "old:Assets", "core:Assets"],
    ("debtors", "default"): ["core:Debtors"],
    ("debtors", "override"): [None],
    ("shareholder_funds", "default"): ["core:Equity", "", "old:Equity"],
    ("called_up_share_capital", "override"): ["old:Equity"],
}
AMOUNT_CONCEPTS = ["core:Equity"] * 5 + [
    "old:Equity",
    "core:Assets",
    "old:Assets",
    "core:Debtors",
    "new:Equity",
]
OTHER_CONCEPTS = [
    "Assets",
    "a:b:Assets",
    "core:assets",
    "ext:Loan",
    "bus:Name",
    "",
    None,
]
ARCHIVE_NAMES = [
    *(f"Accounts_Bulk_Data-2025-03-{day}.zip" for day in (12, 14, 15, 15, 15, 18, 32)),
    "archive/Accounts_Bulk_Data-2025-03-15.zip",
    "old-Accounts_Bulk_Data-2025-03-16.zip",
    "Accounts_Monthly_Data-November2024.zip",
    "archive/Accounts_Monthly_Data-November2024.zip",
    "archive/Accounts_Monthly_Data-December2024.zip",
    "Accounts_Monthly_Data-March2025.zip",
    "archive/Accounts_Monthly_Data-March2009.zip",
]
SNAPSHOT_HEADERS = [
    "\ufeffCompanyName, CompanyNumber,CompanyCategory,CompanyStatus,IncorporationDate,SICCode.SicText_1",
    "COMPANY NUMBER,company_status,Company Type,CompanyStatus,REGADDRESS_POSTCODE,SICCode.SicText_2,SICCode.SicText_1",
    "CompanyNumber,CompanyType,CompanyCategory,RegAddress.PostTown,CompanyName",
]
PAGE_STARTS = [0, 0, 0, 100, 100, 200, 300, 400, 500, 50, None]
LABELS = [
    *(
        "data-2024-H2-metadata",
        "data_2023_h1_Financials",
        "2021H1Metadata",
        "Financials 2023 H1",
        "v1.0",
        "",
        None,
    ),
    *(
        "financial 2018 to 2022 H1 H2",
        "x2024-H1-metadata",
        "2024-H1-metadatas",
        "metadata_2024_H1",
        "2022-H3-metadata",
    ),
    *(
        "metadata 2019 H1 2020\xa0H2\xa0financial",
        "Metadata\n2022, h2.",
        "2020 h1 financials 2021 h2 metadata",
    ),
]
REQUESTS = [
    {},
    {"latest_only": False, "row_cap": 1500},
    {"row_cap": 0},
    *(
        {"name_text": text}
        for text in (
            "tool",
            " café\t",
            "e_tates%l",
            "100%",
            "\\",
            "a.*z _ l",
            "o\nl",
            " ",
        )
    ),
    *(
        {"number_text": text, "latest_only": False}
        for text in (" 9999-9999", "sc 100003", "none")
    ),
    {"number_text": "0099999999"},
    *({"sic_text": text} for text in ("6202", "62 ;33200,\xa062020", ",")),
    *(
        {"sic_section": text, "sic_text": codes}
        for text, codes in (("C", None), ("J", "10110"), ("(any)", ""), ("c", ""))
    ),
    {"company_type": "ltd", "company_status": "active"},
    {"company_type": "(any)", "date_from": "2024-03-31", "date_to": "2024-06-30"},
    *({"date_to": text} for text in ("2024-02-30", " 2024-03-31", "2024-03-31\n")),
    *(
        {"latest_only": latest_only, "amount_bounds": bounds}
        for latest_only, bounds in (
            (True, [("current_assets", " 1e5 ", None), ("staff_costs", "1", None)]),
            (
                False,
                [("shareholder_funds", "", "-.01"), ("debtors", "+0", "250000."), None],
            ),
            (False, [("debtors", "1,000", None)]),
            (False, [("debtors", None, "inf")]),
            (
                False,
                [("Debtors", "1", None), ("filing_seq", "1", None), (None, "1", "2")],
            ),
            (False, [("turnover_gross_operating_revenue", "1", None)]),
        )
    ),
]


def write_tables(folder, seed=7):
    """Write all tables into a folder as Parquet files."""
    generator = RandomRowGenerator(seed)
    tables = {
        "filings": [generator.stored_filing(seq) for seq in range(900)],
        "incoming_filings": generator.with_repeats(
            [generator.incoming_filing(seq) for seq in range(500)]
        ),
        "company_register": [generator.entry(seq) for seq in range(600)],
        "account_facts": generator.with_repeats(
            [generator.fact(doc, i) for doc in range(70) for i in range(1, 14)]
        ),
        "concept_map": concept_map_rows(),
        "account_documents": [generator.document_row(doc_id) for doc_id in range(80)],
        "account_archives": generator.volume_rows(generator.account_volumes()),
        "snapshot_archives": generator.volume_rows(generator.snapshot_volumes()),
        "api_responses": [
            generator.response(response_id) for response_id in range(1200)
        ],
        "seen_ids": [
            {"company_id": number}
            for number in sorted({generator.number() or "" for _ in range(40)})
        ],
        "release_assets": generator.with_repeats(
            [generator.asset(asset_id) for asset_id in range(120)]
        ),
        "search_requests": [
            {"request_id": index, "latest_only": True, "row_cap": 7, **fields}
            for index, fields in enumerate(REQUESTS)
        ],
    }
    for name, rows in tables.items():
        generator.shuffle(rows)
        pq.write_table(make_arrow_table(name, rows), f"{folder}/{name}.parquet")


def concept_map_rows():
    return [
        {
            "field_name": field,
            "map_layer": layer,
            "concept_rank": rank,
            "concept": concept,
        }
        for (field, layer), concepts in CONCEPT_LISTS.items()
        for rank, concept in enumerate(concepts, 1)
    ]


class RandomRowGenerator(random.Random):
    def one_in(self, n):
        return self.randrange(n) == 0

    def some(self, population, max_count):
        return self.choices(population, k=self.randint(0, max_count))

    def with_repeats(self, rows):
        return rows + self.choices(rows, k=len(rows) // 5)

    def number(self):
        if self.one_in(3):
            return HOT_NUMBER
        return (
            self.choice(JUNK_NUMBERS)
            if self.one_in(8)
            else self.choice(SPELLINGS).format(100000 + self.randrange(70))
        )

    def moment(self):
        start = self.choice(
            [
                datetime(2024, 3, 31, 23, tzinfo=UTC),
                datetime(2024, 12, 31, 23, tzinfo=UTC),
            ]
        )
        return start + timedelta(
            minutes=self.randrange(120), days=self.choice([0, 0, 0, -400, 70])
        )

    def filing(self):
        number = self.number()
        return {
            "run_code": self.choice(["2024-11", "2024-13", "2025-02", "2025-03-15"]),
            "registered_number": number,
            "company_id": self.number() if self.one_in(4) else number,
            "file_type": "html",
            "zip_url": "https://bulk.example/gone.zip",
            "entity_current_legal_name": self.choice(NAMES),
            "parse_error": "ValueError: made up" if self.one_in(15) else None,
            **{
                name: self.choice(DATES)
                for name in (
                    "balance_sheet_date",
                    "period_start",
                    "period_end",
                    "report_date",
                )
            },
            **{name: self.choice(FIGURES) for name in AMOUNTS},
        }

    def stored_filing(self, seq):
        partition = {
            "store_year": self.choice([2009, 2023, 2024, 2024, 2025]),
            "store_half": self.choice(["H1", "H2"]),
        }
        return {
            **self.filing(),
            **partition,
            "filing_seq": seq,
            "turnover_gross_operating_revenue": self.choice(FIGURES),
        }

    def incoming_filing(self, seq):
        row = {**self.filing(), "arrival_seq": seq, "received_at": self.moment()}
        # Cover one half-year partition with no balance sheet dates and one with only rejected rows.
        if seq < 6:
            row.update(balance_sheet_date=None, period_end="2009-09-30")
        elif seq < 9:
            row.update(balance_sheet_date="2025-09-30", registered_number=" ")
        return row

    def entry(self, seq):
        officers = [
            f"OFFICER, No{self.randrange(500)}",
            self.choice(["NOMINEE, Busy", " ", None]),
        ]
        factories = {
            (
                "registered_number",
                "registered_number",
                "companynumber",
                "company_number",
            ): self.number,
            ("entity_current_legal_name", "company_name"): lambda: self.choice(NAMES),
            ("company_type", "companycategory"): lambda: self.choice(TYPES),
            ("company_status", "companystatus"): lambda: self.choice(STATUSES),
            (
                "incorporation_date",
                "incorporationdate",
                "date_of_creation",
            ): lambda: self.choice([*DATES, "1.1.05"] * 2),
            (
                "registered_office_post_town",
                "registered_office_locality",
            ): lambda: self.choice(["Alby", "", None]),
        }
        row = {
            self.choice(columns): factory()
            for columns, factory in factories.items()
            for _ in range(2)
        }
        if self.one_in(2):
            row.update(
                entity_current_legal_name="Steady Limited",
                company_status="active",
                incorporation_date="1/1/2010",
            )
        return {
            **row,
            "entry_seq": seq,
            "sic_codes": None if self.one_in(8) else self.some(CODES, 4),
            "officers": None if self.one_in(8) else self.some(officers, 3),
            "registered_office_postcode": None if self.one_in(8) else "ZZ1 1ZZ",
            "last_updated": None if self.one_in(6) else self.moment(),
            "store_year": self.choice([2019, 2020, 2021, 2024, 2025]),
            "store_half": self.choice(["H1", "H2"]),
        }

    def fact(self, doc_id, ordinal):
        return {
            "doc_id": doc_id,
            "fact_ord": ordinal,
            "run_code": ["2024-01", "2024-01-15", "2024-02-01", "2024-05"][doc_id % 4],
            "fact_tag": self.choice(["nonFraction", "nonFraction", "nonNumeric"]),
            "concept": self.choice(
                [*AMOUNT_CONCEPTS, *OTHER_CONCEPTS, f"ext:Rare{self.randrange(40)}"]
            ),
            "context_ref": ["now", "now", "prior", "", None][
                (doc_id * ordinal + doc_id // 5) % 5
            ],
            "scale_attr": self.choice([None, None, "3", "-2", "0", "+3", "100", "3\n"]),
            "sign_attr": self.choice([None, None, "-", " -"]),
            "fact_text": self.choice(TEXTS),
        }

    def document(self):
        prefix = self.choice(["ix:", "inl:", ""])

        def render_fact(concept, text):
            tag = prefix + self.choice(
                ["nonFraction", "nonNumeric", "nonfraction", "NONNUMERIC"]
            )
            attr_fmt = self.choice(
                ['name="{}"'] * 6
                + ["NAME = '{}'", 'name="" concept="{}"', 'title="a > b" name={}']
            )
            start_tag = f"<{tag}\n {attr_fmt.format(concept) if concept else ''} contextRef='now'"
            text_fmt = self.choice(
                ["{}"] * 4 + ["&nbsp;<b>{}</b><br>", "{}<!-- 9 -->&#160;"]
            )
            return (
                f"{start_tag}/>"
                if text is None
                else f"{start_tag}>{text_fmt.format(text)}</{tag}>"
            )

        parts = [
            render_fact(self.choice(["bus:Number", "old:Number"]), self.number()),
            render_fact("bus:Name", self.choice([*NAMES, "R &amp; D “Labs”"])),
            *(
                render_fact(concept, self.choice(DATES))
                for concept in ("bus:Date", "bus:End")
            ),
            *(
                render_fact(concept, self.choice(TEXTS))
                for concept in self.some(AMOUNT_CONCEPTS + OTHER_CONCEPTS, 8)
            ),
            render_fact(
                "core:Note", f"1 < 2 and {render_fact('core:Equity', '389')} more"
            ),
            f"<!-- {render_fact('core:Assets', '1')} -->",
        ]
        self.shuffle(parts)
        markup = "<html><body>" + "<p>".join(parts)
        markup += (
            f"<{prefix}nonFraction name='core:Assets'>72,2"
            if self.one_in(6)
            else "</body></html>"
        )
        encoding = self.choice(
            ["utf-8", "utf-8", "utf-16", "iso-8859-1", "windows-1252"]
        )
        content = f'<?xml version="1.0" encoding="{encoding}"?>{markup}'.encode(
            encoding, "xmlcharrefreplace"
        )
        return self.choice(
            [content] * 12
            + [b"", b"<html>no facts</html>", markup.encode("utf-8-sig") + b"\xff"]
        )

    def document_row(self, doc_id):
        source_fields = {
            "run_code": "2025-01",
            "zip_url": "https://bulk.example/a.zip",
            "member_name": "a.html",
        }
        return {
            **source_fields,
            "doc_id": doc_id,
            "doc_bytes": None if self.one_in(15) else self.document(),
        }

    def accounts_zip(self, num_documents, depth=0):
        suffixes = [".html"] * 4 + [".HTML", ".xhtml", ".htm", ".xml"]
        members = [
            (f"acc{index}{self.choice(suffixes)}", self.document())
            for index in range(num_documents)
        ]
        extras = [
            ("notes/", b""),
            ("notes/index.txt", b"x"),
            ("bad.zip", b"PK no zip"),
            ("none.zip", b""),
        ]
        members += self.sample(extras, self.randrange(4))
        if depth < 2 and self.one_in(2):
            members.append(("late/More.ZIP", self.accounts_zip(2, depth + 1)))
        self.shuffle(members)
        return make_zip(*members)

    def account_volumes(self):
        days = ["2009-01-05", "2009-03-02", "2009-06-30", "2009-07-01", "2008-01-05"]
        bundle = [
            (f"days/Accounts_Bulk_Data-{day}.zip", self.accounts_zip(5)) for day in days
        ]
        bundle += [
            ("ACCOUNTS_BULK_DATA-2009-02-09.ZIP", self.accounts_zip(5)),
            ("Accounts_Bulk_Data-2009-04-01.zip", b"broken"),
            ("wrapped.zip", make_zip(bundle[0])),
            ("loose.html", self.document()),
        ]
        return [
            *((name, self.accounts_zip(8)) for name in ARCHIVE_NAMES),
            ("Accounts_Bulk_Data-2025-03-15.zip", self.accounts_zip(100)),
            ("Accounts_Bulk_Data-2025-03-15.zip", make_zip()),
            ("Accounts_Bulk_Data-2025-03-17.zip", self.accounts_zip(3, depth=2)[:-40]),
            ("Accounts_Monthly_Data-December2024.zip", b""),
            ("Accounts_Monthly_Data-October2024.zip", make_zip()),
            ("archive/Accounts_Monthly_Data-October2024.zip", self.accounts_zip(3)),
            (
                "archive/Accounts_Monthly_Data-JanuaryToDecember2009.zip",
                make_zip(*bundle),
            ),
            ("Accounts_Monthly_Data-JanuaryToDecember2008.zip", make_zip(*bundle)),
            (
                "archive/Accounts_Monthly_Data-JanuaryToDecember2010.zip",
                make_zip(*bundle),
            ),
        ]

    def snapshot_csv(self, header):
        pools = {
            "name": [*NAMES, "NA", 'Say "A", B\\'],
            "date": DATES,
            "sic": CODES,
            "status": STATUSES,
        }
        buffer = io.StringIO()
        buffer.write(f"{header}\r\n\r\n")
        for _ in range(20):
            record = [
                (
                    self.number()
                    if "number" in name
                    else self.choice(
                        next((pools[k] for k in pools if k in name), TYPES)
                    )
                )
                for name in header.lower().split(",")
            ]
            csv.writer(buffer).writerow(
                self.choice([record] * 6 + [record[:2], [*record, "surplus"]])
            )
        return buffer.getvalue()

    def snapshot_volumes(self):
        for month in ("2025-01", "2025-02"):
            name = f"BasicCompanyDataAsOneFile-{month}-01.zip"
            for header in SNAPSHOT_HEADERS:
                yield name, make_zip(
                    ("about.txt", "x"),
                    ("list.CSV", self.snapshot_csv(header)),
                    ("more.csv", "a\n1"),
                )
            yield from (
                (name, content)
                for content in (
                    make_zip(("about.txt", "x")),
                    make_zip(("empty.csv", "")),
                )
            )
        yield "BasicCompanyDataAsOneFile-2025-03-01.zip", b"not a zip"

    def volume_rows(self, volumes):
        return [
            {
                "zip_url": f"https://bulk.example/v{index}/{name}",
                "landed_at": self.moment(),
                "zip_bytes": content,
            }
            for index, (name, content) in enumerate(volumes)
        ]

    def company_json(self, number):
        fields = {
            "company_number": number,
            "company_name": self.choice(NAMES),
            "type": self.choice(TYPES),
            "company_status": self.choice(STATUSES),
            "date_of_creation": self.choice(DATES),
            "sic_codes": self.choice([self.some(CODES, 3), None]),
            "registered_office_address": self.choice(
                [{"postal_code": "", "locality": "Byby"}, {"postal_code": "Y1"}, None]
            ),
        }
        return {name: value for name, value in fields.items() if not self.one_in(8)}

    def response(self, response_id):
        number = self.number() or "n/a"
        endpoint = self.choice(["profile", "search", "officers"])
        officers = [
            {
                "name": self.choice(
                    [f"OFFICER, No{self.randrange(150)}"] * 9 + [" ", "", None]
                )
            }
            for _ in range(100)
        ]
        body = {
            "profile": {
                **self.company_json(number),
                **({"sic_codes": "62020"} if self.one_in(8) else {}),
            },
            "search": {
                "items": [
                    self.company_json(self.choice([number, number[1:], self.number()]))
                    for _ in range(3)
                ]
            },
            "officers": self.choice(
                [{"items": officers}] * 8
                + [{"items": officers[:3]}, {"items": None}, {}]
            ),
        }[endpoint]
        text = json.dumps(body)
        return {
            "response_id": response_id,
            "endpoint": endpoint,
            "requested_id": number,
            "start_index": self.choice(PAGE_STARTS) if endpoint == "officers" else None,
            "http_status": self.choice([200] * 12 + [404, 429, 503, None]),
            "fetched_at": self.moment(),
            "body_text": self.choice(
                [text] * 24
                + [
                    f"\n {text} ",
                    text[:-1],
                    f"[{text}]",
                    text * 2,
                    f"{text},{{}}",
                    "",
                    None,
                ]
            ),
        }

    def asset(self, asset_id):
        name = self.choice(
            [
                "rows.parquet",
                "Metadata.PARQUET",
                "meta_financials.parquet",
                "rows.csv",
                None,
            ]
        )
        labels = {"tag_name": self.choice(LABELS), "release_title": self.choice(LABELS)}
        url = f"https://files.example/{self.randrange(60)}/{name}"
        return {**labels, "asset_id": asset_id, "asset_name": name, "download_url": url}

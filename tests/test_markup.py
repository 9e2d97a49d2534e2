"""Test parsing facts and filing rows from documents. All markup is synthetic, and some is deliberately malformed."""

from datetime import date

import pytest

from ledgerloom.operators.facts import (
    resolve_concept_map,
    filings_from_documents,
    deduplicate_facts,
    resolve_field_facts,
)
from ledgerloom.sources.concept_map import build_concept_map, load_overrides
from ledgerloom.sources.markup import FactParseOptions, extract_facts
from tests.support import table, values

ACCOUNTS = """<html xmlns:ix="http://www.xbrl.org/2013/inlineXBRL"><body>
  <ix:nonNumeric name="bus:EntityCurrentLegalRegisteredName">Example <b>Tools</b> Ltd</ix:nonNumeric>
  <ix:nonNumeric name="bus:BalanceSheetDate">2024-03-31</ix:nonNumeric>
  <ix:nonFraction name="ns5:CurrentAssets">999</ix:nonFraction>
  <ix:nonFraction name="core:CurrentAssets" contextRef="now">1,200</ix:nonFraction>
  <ix:nonFraction name="core:CurrentAssets" contextRef="prior">900</ix:nonFraction>
  <ix:nonFraction name="core:Debtors"></ix:nonFraction>
  <ix:nonFraction name="ns5:Debtors">70</ix:nonFraction>
  <ix:nonFraction name="core:Equity" scale="3" sign="-" contextRef="now">(45)</ix:nonFraction>
</body></html>"""

FACT = "<nonNumeric name='a'>{}</nonNumeric>"
TEXTS_BY_DOCUMENT = {
    FACT.format("x <![CDATA[<b>&amp;</nonNumeric>]]> y"): ["x <b>&amp;</nonNumeric> y"],
    FACT.format("&am<b></b>p; &lt;i&gt;"): ["&amp; <i>"],
    FACT.format(f"1{FACT.format('2')}3"): ["123", "2"],
    FACT.format("1<nonNumeric>2</nonNumeric>3"): ["123"],
    FACT.format("<span title=it's>1</span><?page 2?>"): ["1"],
    f"</nonNumeric>{FACT.format(1)}<nonNumerical name='a'>2</nonNumerical>": ["1"],
    f"{FACT.format(1)}<!-- {FACT.format(2)}": ["1"],
    "<nonFraction name='a'>72,292</nonFrac": ["72,292"],
    "<nonFraction name='a'>5<span class=\"cut": ["5"],
    f"{FACT.format(1)}<nonFraction name='b' contextRef=": ["1"],
    f'<meta charset="windows-1252">{FACT.format("€5")}'.encode("cp1252"): ["€5"],
    f'<?xml version="1.0" encoding="utf-16"?>{FACT.format("é")}': ["é"],
    f'<?xml version="1.0" encoding="no-such"?>{FACT.format("é")}': ["é"],
    f'\ufeff<?xml version="1.0" encoding="latin-1"?>{FACT.format("é")}': ["é"],
    f"\ufeff{FACT.format('é')}".encode("utf-16-be"): ["é"],
    FACT.format("é").encode("latin-1"): ["\ufffd"],
    FACT.format(1) + '<nonNumeric never="closed ' * 100_000: ["1"],
    FACT.format("word " * 200_000 + "end"): ["word " * 200_000 + "end"],
}
NUMBERS = {"company_id": ["bus:Number"]}


def documents(spark, *contents):
    rows = [
        {
            "doc_id": doc_id,
            "run_code": "2025-01",
            "doc_bytes": doc.encode() if isinstance(doc, str) else doc,
        }
        for doc_id, doc in enumerate(contents)
    ]
    return table(spark, "account_documents", rows)


def test_extract_facts_handles_malformed_markup_and_encodings(spark):
    facts = values(
        extract_facts(documents(spark, *TEXTS_BY_DOCUMENT)),
        "doc_id",
        "fact_ord",
        "fact_text",
    )
    for doc_id, expected in enumerate(TEXTS_BY_DOCUMENT.values()):
        assert [
            text for fact_doc_id, _, text in facts if fact_doc_id == doc_id
        ] == expected


def test_extract_facts_applies_parse_options(spark):
    facts_df = extract_facts(
        documents(spark, ACCOUNTS),
        FactParseOptions(trim_each_piece=True, with_qualifiers=True),
    )
    facts = values(
        facts_df, "fact_ord", "fact_text", "context_ref", "scale_attr", "sign_attr"
    )
    assert (facts[0], facts[-1]) == (
        (1, "ExampleToolsLtd", None, None, None),
        (8, "(45)", "now", "3", "-"),
    )


def test_preferred_concept_takes_precedence_even_if_blank(spark):
    [row] = filings_from_documents(
        documents(spark, ACCOUNTS), build_concept_map(spark, NUMBERS), ["doc_id"]
    ).collect()
    assert (row.entity_current_legal_name, row.balance_sheet_date) == (
        "Example Tools Ltd",
        date(2024, 3, 31),
    )
    assert (row.current_assets, row.debtors, row.shareholder_funds) == (1200, None, -45)


def test_skip_blank_falls_back_to_next_concept(spark):
    facts_df = extract_facts(documents(spark, ACCOUNTS))
    assert deduplicate_facts(facts_df).count() == 7
    resolved_df = resolve_field_facts(
        facts_df, build_concept_map(spark, NUMBERS), skip_blank=True
    )
    assert dict(values(resolved_df, "field_name", "amount"))["debtors"] == 70


def test_only_missing_content_is_a_parse_failure(spark, concept_map):
    filings_df = filings_from_documents(
        documents(spark, None, b"", "<p>no facts"), concept_map, ["doc_id"]
    )
    assert values(filings_df, "doc_id", "failed", "parse_error") == [
        (0, True, "MissingContent: the document has no bytes"),
        (1, False, None),
        (2, False, None),
    ]
    empty_df = filings_from_documents(documents(spark), concept_map, ["doc_id"])
    assert empty_df.dtypes == filings_df.dtypes and empty_df.isEmpty()


@pytest.mark.parametrize(
    "name, content",
    [
        (
            "map.yaml",
            "debtors: [x:Owed]\ncurrent_assets: []\nperiod_end: ignored\nloans: [x:Loan]",
        ),
        (
            "map.json",
            '{"debtors": ["x:Owed"], "current_assets": [], "period_end": "ignored", "loans": ["x:Loan"]}',
        ),
    ],
)
def test_overrides_replace_entire_concept_lists(spark, tmp_path, name, content):
    (tmp_path / name).write_text(content)
    resolved_map = resolve_concept_map(
        build_concept_map(spark, NUMBERS | load_overrides(str(tmp_path / name)))
    )
    mappings = values(resolved_map, "field_name", "concept")
    assert [
        pair
        for pair in mappings
        if pair[0] in ("debtors", "current_assets", "period_end", "loans")
    ] == [
        ("debtors", "x:Owed"),
        ("loans", "x:Loan"),
        ("period_end", "bus:EndDateForPeriodCoveredByReport"),
    ]

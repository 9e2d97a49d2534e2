"""Mappings from filing fields to taxonomy concepts: standard defaults plus source-specific overrides."""

import json
from collections.abc import Mapping
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators.frames import create_local_df
from ledgerloom.schemas import CONCEPT_MAP

# Taxonomy concepts that populate each filing field, in priority order.
STANDARD_CONCEPTS = {
    "entity_current_legal_name": [
        "bus:EntityCurrentLegalRegisteredName",
        "uk-bus:EntityCurrentLegalRegisteredName",
    ],
    "balance_sheet_date": ["bus:BalanceSheetDate"],
    "period_start": ["bus:StartDateForPeriodCoveredByReport"],
    "period_end": ["bus:EndDateForPeriodCoveredByReport"],
    "tangible_fixed_assets": [
        "ns5:TangibleFixedAssets",
        "uk-gaap-pt:TangibleFixedAssets",
        "core:PropertyPlantEquipment",
    ],
    "debtors": ["core:Debtors", "ns5:Debtors"],
    "cash_bank_in_hand": ["core:CashBankOnHand", "ns5:CashBankOnHand"],
    "current_assets": ["core:CurrentAssets", "ns5:CurrentAssets"],
    "creditors_due_within_one_year": [
        "ns5:CreditorsDueWithinOneYear",
        "core:Creditors",
    ],
    "net_current_assets_liabilities": [
        "core:NetCurrentAssetsLiabilities",
        "ns5:NetCurrentAssetsLiabilities",
        "uk-gaap-pt:NetCurrentAssetsLiabilities",
        "uk-gaap:NetCurrentAssetsLiabilities",
    ],
    "total_assets_less_current_liabilities": [
        "core:TotalAssetsLessCurrentLiabilities",
        "ns5:TotalAssetsLessCurrentLiabilities",
        "uk-gaap-pt:TotalAssetsLessCurrentLiabilities",
        "uk-gaap:TotalAssetsLessCurrentLiabilities",
    ],
    "net_assets_liabilities_including_pension_asset_liability": [
        "uk-gaap:NetAssetsLiabilitiesIncludingPensionAssetLiability",
        "core:NetAssetsLiabilities",
    ],
    "called_up_share_capital": [
        "ns5:CalledUpShareCapital",
        "uk-gaap-pt:ShareholderFunds",
    ],
    "shareholder_funds": ["ns5:ShareholderFunds", "core:Equity", "ns5:Equity"],
}


def build_concept_map(
    spark: SparkSession, overrides: Mapping[str, object]
) -> DataFrame:
    """Build a concept map with the standard concepts as the `default` layer and `overrides` as the `override` layer.

    `overrides` must list the concepts for `company_id`, which are registrar-specific and have no default.
    An override that is not a list is ignored. An empty list produces one row with a null concept.
    """
    if not (isinstance(overrides.get("company_id"), list) and overrides["company_id"]):
        raise ValueError(
            "the concept map must list the concepts of company_id; concept-report shows a source's"
        )
    layers = {"default": STANDARD_CONCEPTS, "override": overrides}
    rows = [
        (field, layer, rank, concept)
        for layer, fields in layers.items()
        for field, concepts in fields.items()
        if isinstance(concepts, list)
        for rank, concept in enumerate(concepts or [None], 1)
    ]
    return create_local_df(spark, rows, CONCEPT_MAP)


def load_overrides(path: str) -> dict[str, object]:
    """Read `field: [concepts]` from a JSON file or, with PyYAML installed, a YAML file."""
    text = Path(path).read_text(encoding="utf-8")
    if path.lower().endswith(".json"):
        return json.loads(text)
    import yaml

    return yaml.safe_load(text) or {}

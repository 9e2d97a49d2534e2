"""Test the models on held-out data and on inputs with too little training data."""

import math
import statistics
from collections import Counter
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql.functions import coalesce, col, lit, when, xxhash64

from ledgerloom.models.concept_fields import suggest_fields
from ledgerloom.models.failure import predict_failure
from ledgerloom.models.peer_groups import ASSET_SHARES, cluster_companies
from ledgerloom.models.sic_from_name import predict_sections, with_predicted_section
from ledgerloom.models.turnover import estimate_turnover
from ledgerloom.models.unusual import score_filings
from ledgerloom.operators import facts
from ledgerloom.schemas import AMOUNTS
from ledgerloom.sources.tables import Tables
from tests.support import (
    assert_same_rows,
    make_df,
    collect_rows,
    run_sql,
    table,
    values,
)


@pytest.fixture
def tables(spark, data_root):
    return Tables(spark, str(data_root / "sf0.1"))


@pytest.fixture
def awkward(spark, awkward_dir):
    return Tables(spark, awkward_dir)


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "model")


def split(predictions_df):
    rows = collect_rows(predictions_df)
    train, test = (
        [row for row in rows if row["data_role"] == split_name]
        for split_name in ("train", "test")
    )
    assert {row["company_key"][-1] for row in test} == {"0", "5"}
    assert not {row["company_key"][-1] for row in train} & {"0", "5"}
    return train, test


def test_section_classifier_outperforms_majority_class_baseline(spark, tables, folder):
    result = predict_sections(tables.read("company_register"), folder)
    train, test = split(result.predictions)
    [(majority_class, _)] = Counter(row["actual_section"] for row in train).most_common(
        1
    )
    accuracy = statistics.mean(
        row["actual_section"] == row["predicted_section"] for row in test
    )
    baseline = statistics.mean(row["actual_section"] == majority_class for row in test)
    assert (result.score, result.baseline) == pytest.approx((accuracy, baseline))
    assert accuracy >= baseline + 0.3

    names_df = make_df(
        spark,
        "entity_current_legal_name string",
        [("Zzz Builders Ltd",), ("ZZZ BUILDERS",)],
    )
    assert values(with_predicted_section(names_df, folder), "predicted_section") == [
        "F",
        "F",
    ]


def test_section_classifier_does_not_truncate_large_vocabulary(spark, folder):
    register_df = spark.range(140_000).selectExpr(
        "concat(id, '1') AS registered_number",
        "concat('W', id, ' V', id) AS company_name",
        "array(if(id % 2 = 0, '10110', '41100')) AS sic_codes",
    )
    assert (
        predict_sections(register_df, folder)
        .predictions.where("predicted_section <> actual_section")
        .isEmpty()
    )


def test_failure_model_meets_minimum_auc(tables, folder):
    result = predict_failure(
        tables.read("filings"), tables.read("company_register"), folder
    )
    _, test = split(result.predictions)
    failed_scores, active_scores = (
        np.array([row["failure_score"] for row in test if row["failed"] == label])
        for label in (True, False)
    )
    auc = (np.sign(failed_scores[:, None] - active_scores).mean() + 1) / 2
    assert result.score == pytest.approx(auc)
    assert auc >= 0.65


def test_turnover_model_halves_median_baseline_error(tables, folder):
    result = estimate_turnover(tables.read("filings"), folder)
    train, test = split(result.predictions)
    median = statistics.median(row["reported_turnover"] for row in train)
    error = statistics.mean(
        abs(math.log(row["estimated_turnover"] / row["reported_turnover"]))
        for row in test
    )
    baseline = statistics.mean(
        abs(math.log(median / row["reported_turnover"])) for row in test
    )
    assert (result.score, result.baseline) == pytest.approx((error, baseline), rel=0.01)
    assert error <= baseline / 2
    assert LinearRegressionModel.load(folder).numFeatures > len(AMOUNTS)


def test_peer_clusters_are_compact_and_centroids_are_saved(spark, tables, folder):
    companies_pdf = cluster_companies(tables.read("filings"), folder).toPandas()
    points = companies_pdf[list(ASSET_SHARES)].to_numpy()
    labels = companies_pdf.cluster_no.to_numpy()
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(4)])
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.98
    assert (
        squared_distances[np.arange(len(points)), labels].sum()
        <= ((points - points.mean(axis=0)) ** 2).sum() / 4
    )
    saved_pdf = spark.read.parquet(folder).toPandas().sort_values("cluster_no")
    assert np.allclose(saved_pdf[list(ASSET_SHARES)], centroids) and list(
        saved_pdf.company_count
    ) == list(np.bincount(labels))


@pytest.mark.parametrize("different", [0, 1, 4])
def test_up_to_k_distinct_points_get_separate_clusters(spark, folder, different):
    cash_amounts = ([1.0] * 300 + [1.001, 1.002, 9.0])[
        : {0: 0, 1: 300, 4: 303}[different]
    ]
    rows = [
        {
            "filing_seq": seq,
            "company_id": str(seq),
            "tangible_fixed_assets": 1.0,
            "debtors": 0.0,
            "cash_bank_in_hand": amount,
        }
        for seq, amount in enumerate([*cash_amounts, None, -1.0], 1)
    ]
    labels = values(
        cluster_companies(table(spark, "filings", rows), folder), "cluster_no"
    )
    assert (len(labels), set(labels)) == (len(cash_amounts), set(range(different)))


def test_dirty_input_causes_no_dropped_companies_or_null_predictions(awkward, tmp_path):
    filings_df = awkward.read("filings")
    register_df = awkward.read("company_register")
    scores = values(
        predict_failure(filings_df, register_df, str(tmp_path / "failure")).predictions,
        "failure_score",
    )
    assert (
        len(scores) == len(run_sql(awkward.folder, "latest_filing"))
        and 0 <= scores[0] <= scores[-1] <= 1
    )
    estimates = values(
        estimate_turnover(filings_df, str(tmp_path / "turnover")).predictions,
        "estimated_turnover",
    )
    rows_with_assets = [
        row
        for row in run_sql(awkward.folder, "_keyed_filings")
        if (row["current_assets"] or 0) > 0
    ]
    assert (
        len(estimates) == len(rows_with_assets)
        and 0 < estimates[0] <= estimates[-1] < math.inf
    )
    assert None not in values(
        predict_sections(register_df, str(tmp_path / "sections")).predictions,
        "predicted_section",
    )


@pytest.mark.parametrize("number", ["11", "10"], ids=["one training row", "none"])
def test_models_handle_single_company_input(spark, tmp_path, number):
    filing = {
        "filing_seq": 1,
        "company_id": number,
        "current_assets": 5.0,
        "turnover_gross_operating_revenue": 1.0,
    }
    entry = {
        "registered_number": number,
        "company_name": "?",
        "company_status": "active",
        "sic_codes": ["10110"],
    }
    filings_df = table(spark, "filings", [filing])
    register_df = table(spark, "company_register", [entry])
    assert values(
        predict_failure(filings_df, register_df, str(tmp_path / "failure")).predictions,
        "failure_score",
    ) == [0.5]
    assert (
        values(
            estimate_turnover(filings_df, str(tmp_path / "turnover")).predictions,
            "estimated_turnover",
        )[0]
        > 0
    )
    sections = values(
        predict_sections(register_df, str(tmp_path / "sections")).predictions,
        "predicted_section",
    )
    assert sections == (["C"] if number == "11" else [None])


def test_injected_scale_errors_are_flagged_for_review(tables):
    is_injected = (xxhash64("filing_seq") % 100 == 0) & (col("current_assets") > 0)
    filings_df = tables.read("filings").withColumn(
        "planted", coalesce(is_injected, lit(False))
    )
    filings_df = filings_df.withColumn(
        "current_assets", col("current_assets") * when(is_injected, 1000).otherwise(1)
    )
    scores = score_filings(filings_df, tables.read("company_register"))
    scores = scores.join(
        filings_df.select("filing_seq", "planted"), "filing_seq"
    ).toPandas()
    errors = scores[scores.planted]
    is_template = errors.company_key == "99999999"
    assert errors[is_template].history_score.isna().all()
    for mask in (
        errors.history_score.notna(),
        errors.history_score.isna() & ~is_template,
        is_template,
    ):
        assert errors[mask].needs_review.mean() > 0.9
    assert (
        errors[errors.history_score.notna()].likely_cause == "thousandfold"
    ).mean() > 0.85
    assert scores[~scores.planted].needs_review.mean() < 0.05
    assert (
        scores[scores.planted].unusual_score.quantile(0.1)
        > scores[~scores.planted].unusual_score.median()
    )


def test_every_keyed_filing_gets_an_anomaly_score(awkward):
    scores = values(
        score_filings(awkward.read("filings"), awkward.read("company_register")),
        "unusual_score",
    )
    assert (
        len(scores) == len(run_sql(awkward.folder, "_keyed_filings"))
        and 0 <= scores[0] <= scores[-1] < math.inf
    )


def test_suggests_original_fields_for_held_out_concepts(tables):
    held_out = {
        "ns5:Debtors": "debtors",
        "core:CashBankOnHand": "cash_bank_in_hand",
        "ns10:RegisteredNumber": "company_id",
        "uk-gaap:NetCurrentAssetsLiabilities": "net_current_assets_liabilities",
        "core:NetAssetsLiabilities": "net_assets_liabilities_including_pension_asset_liability",
        "core:PropertyPlantEquipment": "tangible_fixed_assets",
    }
    concept_map = tables.read("concept_map").where(~col("concept").isin(*held_out))
    suggestions = {
        row["concept"]: row
        for row in collect_rows(
            suggest_fields(tables.read("account_facts"), concept_map)
        )
    }
    assert {
        concept: suggestions[concept]["suggested_field"] for concept in held_out
    } == held_out
    assert suggestions["ns5:Debtors"]["confident"]
    unrelated = [
        row
        for name, row in suggestions.items()
        if name.startswith("ext:") or name.endswith(("Note", "AfterOneYear"))
    ]
    assert unrelated and not any(row["confident"] for row in unrelated)


def test_every_unmapped_concept_gets_one_suggestion(awkward):
    suggestions_df = suggest_fields(
        awkward.read("account_facts"), awkward.read("concept_map")
    )
    expected = sorted(
        (row["concept"], row["fact_count"])
        for row in run_sql(awkward.folder, "unmapped_concepts")
    )
    assert values(suggestions_df, "concept", "fact_count") == expected


def test_slicing_long_documents_preserves_neighbour_pairs(awkward):
    inputs = awkward.read("account_facts"), awkward.read("concept_map")
    with patch.object(facts, "FACTS_IN_MEMORY", 3):
        sliced_df = suggest_fields(*inputs)
    assert_same_rows(sliced_df, suggest_fields(*inputs))

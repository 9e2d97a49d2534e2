"""Queries that fit a model, save it and return its predictions."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.models import turnover
from ledgerloom.models.failure import predict_failure
from ledgerloom.models.peer_groups import cluster_companies
from ledgerloom.models.sic_from_name import predict_sections
from ledgerloom.plans.trial import output_folder
from ledgerloom.sources.tables import Tables


def predict_sic_section(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each company's SIC section from its name."""
    register = Tables(spark, data_dir).read("company_register")
    return predict_sections(register, output_folder(spark, "section-model")).predictions


def predict_company_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each company has failed, based on its latest accounts."""
    inputs = map(Tables(spark, data_dir).read, ("filings", "company_register"))
    return predict_failure(*inputs, output_folder(spark, "failure-model")).predictions


def estimate_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate turnover for every filing with current assets."""
    filings = Tables(spark, data_dir).read("filings")
    return turnover.estimate_turnover(
        filings, output_folder(spark, "turnover-model")
    ).predictions


def cluster_balance_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster companies into four peer groups by asset composition."""
    return cluster_companies(
        Tables(spark, data_dir).read("filings"), output_folder(spark, "peer-groups")
    )

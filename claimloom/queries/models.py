"""Model training and scoring queries.

Each model is saved with its evaluation metrics to ``model_dir``, or to a scratch directory by default. An existing
model in ``model_dir`` is reused without retraining, which allows periodic training with daily scoring.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from claimloom.models.allowed_amount import allowed_amounts
from claimloom.models.denial import denial_risk
from claimloom.models.linkage import link_patients
from claimloom.models.repayment import (
    build_receivable_examples,
    predict_repayment_likelihood,
)
from claimloom.models.segments import billing_segments
from claimloom.models.store import ModelFolder
from claimloom.sources.scratch import new_scratch_folder
from claimloom.sources.tables import (
    CLAIM_LINES,
    CLAIMS,
    MEMBERS,
    PROVIDERS,
    RECEIVABLES,
    SUBMISSIONS,
)
from claimloom.sources.warehouse import open_table, open_tables
from claimloom.sources.warnings import open_warnings

# The last two months before the run time are held out from training.
HOLD_OUT_FROM = datetime(2026, 8, 1)
# Repayment labels take two months to mature, so the receivable holdout starts two months earlier.
DEBT_HOLD_OUT_FROM = datetime(2026, 6, 1)


def denial_risk_model(
    spark: SparkSession,
    data_dir: str,
    train_before: datetime = HOLD_OUT_FROM,
    model_dir: str | None = None,
) -> DataFrame:
    """Predict the probability that each recent or unpaid claim is denied (zero-paid)."""
    return denial_risk(
        *open_tables(spark, data_dir, CLAIMS, CLAIM_LINES),
        train_before,
        _folder(spark, model_dir)
    )


def recovery_likelihood_model(
    spark: SparkSession,
    data_dir: str,
    train_before: datetime = DEBT_HOLD_OUT_FROM,
    mature_before: datetime = HOLD_OUT_FROM,
    model_dir: str | None = None,
) -> DataFrame:
    """Predict the probability that each recent receivable is repaid in full."""
    input_dfs = open_tables(spark, data_dir, RECEIVABLES, CLAIMS, PROVIDERS)
    examples = build_receivable_examples(
        *input_dfs, mature_before, warnings=open_warnings(spark, data_dir)
    )
    return predict_repayment_likelihood(
        examples, train_before, _folder(spark, model_dir)
    )


def allowed_amount_model(
    spark: SparkSession,
    data_dir: str,
    train_before: datetime = HOLD_OUT_FROM,
    model_dir: str | None = None,
) -> DataFrame:
    """Predict the allowed amount for each recent or unpaid claim line."""
    return allowed_amounts(
        open_table(spark, data_dir, CLAIM_LINES),
        train_before,
        _folder(spark, model_dir),
    )


def provider_billing_segments(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Cluster paid providers into five segments by billing behaviour."""
    return billing_segments(
        open_table(spark, data_dir, CLAIMS), _folder(spark, model_dir)
    )


def member_linkage_model(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return a probable member and a confidence score for each submitted patient with no exact match."""
    return link_patients(
        *open_tables(spark, data_dir, SUBMISSIONS, MEMBERS), _folder(spark, model_dir)
    )


def _folder(spark: SparkSession, model_dir: str | None) -> ModelFolder:
    return ModelFolder(spark, model_dir or new_scratch_folder(spark, "model"))

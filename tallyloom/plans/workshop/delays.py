"""Repair delay prediction using features available before a repair starts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.columns import indicator
from tallyloom.functions.dates import days_between
from tallyloom.ml.features import FeatureEncoder, standardise_features
from tallyloom.ml.models import fit_logistic
from tallyloom.ml.reports import publish_classification
from tallyloom.ml.splits import held_out_rows, random_split, training_rows
from tallyloom.plans.workshop.cleaning import AMOUNTS, read_jobs
from tallyloom.runtime import materialize
from tallyloom.sources.store import open_run_store

ESTIMATES = (*AMOUNTS, "body_hours_estimate", "paint_hours_estimate", "repair_time")
# Delays are rare and false positives are cheap, so the decision threshold is well below 0.5.
DELAY_PROBABILITY_THRESHOLD = 0.25


def _delay_predictions(
    spark: SparkSession, data_dir: str, output: str | None
) -> DataFrame:
    input_cols = [
        "workshop",
        "brand",
        "towing_serial",
        "authorization_date",
        "scheduled_date",
        *ESTIMATES,
    ]
    jobs = read_jobs(spark, data_dir, output, [*input_cols, "delay_days"]).withColumns(
        {
            "delayed": indicator(F.col("delay_days") >= 1),
            "towed": indicator(F.col("towing_serial").isNotNull()),
            "scheduled_month": F.month("scheduled_date"),
            "waiting_days": days_between("authorization_date", "scheduled_date"),
        }
    )
    jobs = materialize(random_split(jobs, ["job_id"], test_share=0.2))
    numeric_cols = [*ESTIMATES, "towed", "waiting_days"]
    categorical_cols = ["workshop", "brand", "scheduled_month"]
    encoder = FeatureEncoder.fit(
        training_rows(jobs), numeric_cols, categorical_cols, scaling="standard"
    )
    encoded = standardise_features(
        encoder.transform(jobs), fit_on=encoder.transform(training_rows(jobs))
    )
    model = fit_logistic(
        training_rows(encoded), F.col("delayed") == 1, len(encoder.names)
    )
    predictions = model.classify(held_out_rows(encoded), DELAY_PROBABILITY_THRESHOLD)
    return predictions.select("job_id", "delayed", "probability", "predicted")


def repair_delay_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a logistic regression on 80% of jobs, then predict delay probabilities and evaluate on the other 20%.

    Indicator and numeric features are both standardised so that regularisation penalises all features equally.
    """
    store = open_run_store(spark, data_dir, output)
    return publish_classification(
        store, "delay", lambda: _delay_predictions(spark, data_dir, output), "delayed"
    )

"""Predict the risk that a carrier rejects a claim, so high-risk claims can be reviewed before submission.

Most rejections are caused by missing fields, so a logistic regression is trained on which document keys
are populated, along with the carrier and claim type.
"""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.functions.dates import timestamp
from claimflow.models.linear import categorical_feature, train_and_reload, with_features
from claimflow.operators.documents import doc, with_document
from claimflow.sources.scratch import Result, stage_with_counters
from claimflow.sources.warehouse import Warehouse

TRAIN_BEFORE = datetime(2021, 11, 1)

# Document keys whose values are used as categorical features, in addition to their presence.
CATEGORY_KEYS = ["claim_type", "vx_carrier_lob", "vx_carrier_name", "vx_carrier_phone"]

# L2 regularization strength. The prior is fixed, so its influence decreases as the training set grows.
PRIOR_PRECISION = 5.0

# Fallback risk for every claim when there is no training data.
DEFAULT_RISK = 0.5


def claim_features() -> Column:
    """Build feature tokens for a claim with a decoded ``doc``. No feature depends on its bills or alerts."""
    populated_keys = F.map_keys(
        F.map_filter("doc", lambda key, value: (value != "") & ~key.startswith("LX"))
    )
    categories = F.array(
        categorical_feature("carrier", "insurance_name"),
        categorical_feature("party", "claim_type"),
        *(categorical_feature(key, doc(key)) for key in CATEGORY_KEYS),
    )
    return F.concat(F.array_compact(categories), F.coalesce(populated_keys, F.array()))


def label_claims(claims: DataFrame, billing: DataFrame, alerts: DataFrame) -> DataFrame:
    """Return billed claims with their feature tokens and a ``rejected`` label, true if the claim has any alert."""
    featurized = with_document(claims.filter("created_at IS NOT NULL")).withColumn(
        "facts", claim_features()
    )
    return (
        featurized.join(billing.select("pm_sk").distinct(), "pm_sk")
        .join(
            alerts.selectExpr("pm_sk", "true AS has_alert").distinct(), "pm_sk", "left"
        )
        .selectExpr("pm_sk", "created_at", "facts", "has_alert IS TRUE AS rejected")
    )


def run_rejection_model(
    warehouse: Warehouse, train_before: datetime = TRAIN_BEFORE
) -> Result:
    """Train and save the rejection model, then score later claims with the reloaded model."""
    is_training = F.col("created_at") < timestamp(train_before)
    examples = stage_with_counters(
        label_claims(
            warehouse.claims(), warehouse.table("billing"), warehouse.table("alerts")
        ),
        {"training_claims": F.count_if(is_training)},
    )
    test_df = examples.rows.filter(~is_training)
    risk = F.lit(DEFAULT_RISK)
    if train_count := examples.counts["training_claims"]:
        train_df = examples.rows.filter(is_training).selectExpr(
            "facts", "double(rejected) AS label"
        )
        estimator = LogisticRegression(
            regParam=PRIOR_PRECISION / train_count, standardization=False, tol=1e-4
        )
        test_df = train_and_reload(
            warehouse, "rejection", estimator, train_df
        ).transform(with_features(test_df))
        risk = vector_to_array(F.col("probability"))[1]

    counters = {
        "scored_claims": F.count("*"),
        "rejected_claims": F.count_if("rejected"),
    }
    scored = warehouse.publish(
        "rejection_risks",
        test_df.select("pm_sk", risk.alias("risk"), "rejected"),
        counters,
    )
    roc_auc = None
    if 0 < scored.counts["rejected_claims"] < scored.counts["scored_claims"]:
        labeled = scored.rows.selectExpr("risk", "double(rejected) AS label")
        roc_auc = BinaryClassificationEvaluator(rawPredictionCol="risk").evaluate(
            labeled
        )
    return Result(
        scored.rows, examples.counts | scored.counts | {"area_under_roc": roc_auc}
    )

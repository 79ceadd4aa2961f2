"""Claim denial prediction from features available at filing time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, log10

from wardlake.functions.keys import cpt_code
from wardlake.functions.parsing import day
from wardlake.models.classifier import Classifier
from wardlake.sources.claims import read_claims
from wardlake.storage.lake import Lake, Source
from wardlake.storage.scratch import materialize

# Common payor timely filing limits, in days from the service date.
FILING_LIMITS = (30, 45, 60, 90, 180)

DENIAL_MODEL = Classifier(
    "claim_denial",
    categorical=("payor_id", "procedure_section"),
    numeric=("log_amount", *(f"over_{limit}_days" for limit in FILING_LIMITS)),
    penalty=4.0,
)


def claim_denial_model(
    spark: SparkSession,
    source: Source,
    lake: Lake | None = None,
    *,
    cutoff: str = "2024-07-01",
) -> DataFrame:
    """Train on adjudicated original claims filed before ``cutoff``, and score those filed on or after it.

    Persists the model, its scores, and evaluation metrics for the scored claims that have been adjudicated.
    """
    lake = lake or Lake.scratch(spark)
    original_claims = read_claims(spark, source).filter(
        col("original_claim_id").isNull()
    )
    claims = materialize(with_filing_features(original_claims))
    is_adjudicated = col("outcome") != "open"
    is_denied = col("outcome") == "denied"
    is_before_cutoff = col("claim_date") < day(cutoff)

    DENIAL_MODEL.train(
        lake,
        claims.filter(is_before_cutoff & is_adjudicated).withColumn("label", is_denied),
    )
    scored = DENIAL_MODEL.score(
        lake, claims.filter(~is_before_cutoff), "denial_probability"
    )
    columns = ["datasource", "claim_id", "outcome", "denial_probability"]
    scores = lake.table("models.claim_denial_scores").replace(scored.select(*columns))
    DENIAL_MODEL.record_quality(
        lake, scores.filter(is_adjudicated), is_denied, "denial_probability"
    )
    return scores


def with_filing_features(claims: DataFrame) -> DataFrame:
    """Add the model's feature columns, all of which are known at filing time."""
    days_to_file = datediff("claim_date", "service_date")
    return claims.withColumns(
        {
            "procedure_section": cpt_code("procedure_code").substr(1, 1),
            "log_amount": F.round(log10(F.abs("claim_amount") / 1000), 1),
            **{
                f"over_{limit}_days": (days_to_file > limit).cast("int")
                for limit in FILING_LIMITS
            },
        }
    )

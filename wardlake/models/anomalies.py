"""Provider billing anomaly detection by peer group comparison."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    expr,
    greatest,
    lit,
    ln,
    percentile_approx,
    regexp_replace,
    struct,
    zeroifnull,
)

from wardlake.functions.keys import PROVIDER_PREFIXES, cpt_code
from wardlake.functions.money import total
from wardlake.operators.joins import lookup
from wardlake.sources.extracts import read_charges, read_latest_records
from wardlake.storage.lake import Source
from wardlake.storage.scratch import materialize

SIGNALS = ("mix", "price", "volume")
# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349
# Lower bound on a peer group's estimated standard deviation. All signals are natural logs, so this is about 5%.
_MIN_SPREAD = 0.05

_PEER_GROUP_KEY = ["hospital", "specialization"]
_PROVIDER_KEY = [*_PEER_GROUP_KEY, "providerid"]


def provider_billing_anomalies(
    spark: SparkSession,
    source: Source,
    *,
    threshold: float = 3.5,
    min_lines: int = 20,
    min_peers: int = 5,
) -> DataFrame:
    """Score each billing provider against peers with the same hospital and specialization.

    Three signals are converted to robust z-scores within the peer group: how unusual the procedure ``mix`` is,
    the ``price`` level relative to the hospital's geometric mean for each procedure, and the ``volume`` of
    charge lines per active month. ``anomaly_score`` is the largest z-score, floored at 0. A provider is flagged
    if it is at least ``threshold`` and the sample meets ``min_lines`` and ``min_peers``, so the score is reliable.
    """
    signals = materialize(
        _compute_signals(materialize(_aggregate_billed_procedures(spark, source)))
    )
    quartiles = [
        percentile_approx(name, [0.25, 0.5, 0.75]).alias(f"{name}_quartiles")
        for name in SIGNALS
    ]
    peer_stats = signals.groupBy(*_PEER_GROUP_KEY).agg(
        count("*").alias("peer_count"), *quartiles
    )

    def z_score(name: str) -> Column:
        q1, median, q3 = (col(f"{name}_quartiles")[index] for index in range(3))
        return (col(name) - median) / greatest(
            (q3 - q1) / _NORMAL_IQR, lit(_MIN_SPREAD)
        )

    z_scores = {f"{name}_z": z_score(name) for name in SIGNALS}
    top_signal = greatest(
        *[
            struct(col(f"{name}_z").alias("z"), lit(name).alias("name"))
            for name in SIGNALS
        ]
    )
    is_reliable = (col("charge_lines") >= min_lines) & (col("peer_count") >= min_peers)
    return (
        lookup(signals, peer_stats, _PEER_GROUP_KEY, match_nulls=True)
        .withColumns(z_scores)
        .select(
            "hospital",
            "providerid",
            "specialization",
            "peer_count",
            "charge_lines",
            "charged",
            *z_scores,
            greatest(top_signal["z"], lit(0.0)).alias("anomaly_score"),
            top_signal["name"].alias("leading_signal"),
            (is_reliable & (top_signal["z"] >= threshold)).alias("flagged"),
        )
    )


def _aggregate_billed_procedures(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate charges by provider and procedure. Providers missing from ``providers`` get a null specialization."""
    charges = read_charges(
        spark, source, "providerid", "servicedate", "amount", "procedurecode"
    )
    procedure_totals = (
        charges.filter(col("amount") > 0)
        .dropna(subset=["providerid", "procedurecode"])
        .groupBy("hospital", "providerid", cpt_code("procedurecode").alias("procedure"))
        .agg(
            count("*").alias("lines"),
            F.sum("amount").alias("amount"),
            F.sum(ln("amount")).alias("log_amounts"),
            F.min("servicedate").alias("first_day"),
            F.max("servicedate").alias("last_day"),
        )
    )
    # Normalize the join key: ids in the providers extract may have a hospital prefix, but ids in charges never do.
    providers = read_latest_records(spark, source, "providers", "specialization")
    unprefixed_id = regexp_replace(
        "providerid", f"^({'|'.join(PROVIDER_PREFIXES)})", ""
    )
    by_provider = providers.groupBy("hospital", unprefixed_id.alias("providerid"))
    return lookup(
        procedure_totals,
        by_provider.agg(F.min("specialization").alias("specialization")),
        ["providerid", "hospital"],
    )


def _compute_signals(procedure_totals: DataFrame) -> DataFrame:
    line_count = F.sum("lines")
    mean_log_prices = procedure_totals.groupBy("hospital", "procedure").agg(
        (F.sum("log_amounts") / line_count).alias("usual_price")
    )
    peer_procedures = procedure_totals.groupBy(*_PEER_GROUP_KEY, "procedure").agg(
        line_count.alias("peer_procedure_lines")
    )
    peer_totals = procedure_totals.groupBy(*_PEER_GROUP_KEY).agg(
        line_count.alias("peer_lines")
    )
    enriched = lookup(procedure_totals, mean_log_prices, ["procedure", "hospital"])
    enriched = lookup(
        enriched, peer_procedures, ["procedure", *_PEER_GROUP_KEY], match_nulls=True
    )
    enriched = lookup(enriched, peer_totals, _PEER_GROUP_KEY, match_nulls=True)

    # The mix signal is the mean surprisal (cross-entropy) of a provider's lines under the peer group's procedure
    # distribution. Unlike a divergence between the two distributions, it is not inflated for providers with few lines.
    surprisal = ln(col("peer_lines") / col("peer_procedure_lines"))
    months_active = 1 + zeroifnull(datediff(F.max("last_day"), F.min("first_day"))) / 30
    return enriched.groupBy(*_PROVIDER_KEY).agg(
        line_count.alias("charge_lines"),
        total("amount").alias("charged"),
        (F.sum(col("lines") * surprisal) / line_count).alias("mix"),
        (expr("sum(log_amounts - lines * usual_price)") / line_count).alias("price"),
        ln(line_count / months_active).alias("volume"),
    )

"""Registry of all jobs, by category and by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from wardlake.analytics import (
    billing,
    care,
    claims,
    codes,
    identity,
    receivables,
    revenue,
    sketches,
    temporal,
)
from wardlake.models import (
    anomalies,
    denials,
    forecast,
    linkage,
    payments,
    readmissions,
    segments,
)
from wardlake.plans import (
    audit,
    bronze,
    gold,
    lakehouse,
    marts,
    recovery,
    refresh,
    silver,
    variants,
)
from wardlake.plans.claims import silver_claims
from wardlake.quality import deliveries, dimensions, histories
from wardlake.streaming import balances, ingest, matching, monitor

Job = Callable[..., DataFrame]

JOBS_BY_CATEGORY: dict[str, tuple[Job, ...]] = {
    "Whole runs": (lakehouse.lakehouse_full_run, lakehouse.lakehouse_incremental_run),
    "Bronze and the load log": (
        bronze.bronze_emr_extracts,
        bronze.bronze_claims,
        bronze.bronze_cpt_codes,
        bronze.bronze_icd_codes,
        bronze.bronze_npi_extract,
        bronze.claims_schema_evolution,
        audit.audit_load_log,
        audit.incremental_watermark_copy,
    ),
    "Silver": (
        silver.silver_departments,
        silver.silver_providers,
        silver.silver_patients,
        silver.silver_encounters,
        silver.silver_transactions,
        silver_claims,
        silver.silver_last_delivered,
        silver.silver_cpt_codes,
        silver.silver_icd_codes,
        silver.silver_npi_extract,
        variants.patients_history_null_safe,
        variants.icd_codes_versioned,
        variants.transactions_upsert_newest,
        recovery.transactions_merge_restart,
        recovery.encounters_load_rollback,
    ),
    "Gold": (
        gold.gold_dim_patient,
        gold.gold_dim_provider,
        gold.gold_dim_department,
        gold.gold_dim_cpt_code,
        gold.gold_dim_icd,
        gold.gold_dim_npi,
        gold.gold_fact_transactions,
        gold.gold_dim_patient_masked,
        refresh.gold_fact_incremental_refresh,
        marts.gold_fact_encounters,
        marts.gold_fact_claims,
        marts.gold_code_crosswalk,
    ),
    "Data quality": (
        deliveries.emr_schema_violations,
        deliveries.merge_source_conflicts,
        deliveries.quarantine_report,
        deliveries.claims_file_audit,
        histories.report_patient_key_counts,
        histories.report_encounter_patient_counts,
        histories.layer_reconciliation,
        histories.silver_history_audit,
        dimensions.star_orphan_keys,
        dimensions.provider_registry_check,
    ),
    "History": (
        temporal.encounters_effective_history,
        temporal.patients_as_of,
        temporal.charges_with_patient_as_of,
        temporal.patient_change_feed,
        temporal.providers_snapshot_diff,
    ),
    "Revenue and receivables": (
        revenue.star_wide_transactions,
        revenue.revenue_rollup,
        revenue.revenue_restatements,
        revenue.top_providers_by_department,
        revenue.patient_mix,
        revenue.procedure_price_comparison,
        revenue.revenue_by_icd_hierarchy,
        receivables.receivables_aging,
        receivables.credit_balances,
        receivables.days_in_receivables,
        receivables.payor_performance,
        receivables.collection_curve,
        receivables.patient_running_balance,
        billing.charge_price_outliers,
        billing.duplicate_charges,
        billing.encounter_billing_gaps,
        billing.billing_audit_sample,
        claims.claims_ledger_reconciliation,
        claims.claim_denial_rates,
        claims.claim_status_durations,
        claims.claim_resubmission_chains,
    ),
    "Patients, care and codes": (
        care.readmissions_30_days,
        care.care_episodes,
        care.provider_referral_rank,
        identity.patient_match_candidates,
        identity.patient_identity_clusters,
        codes.npi_city_search,
        codes.npi_city_directory,
        codes.diagnosis_pairs,
        codes.icd_hierarchy_closure,
    ),
    "Estimates": (
        sketches.approx_distinct_patients,
        sketches.approx_charge_percentiles,
        sketches.approx_frequent_values,
        sketches.approx_load_profile,
    ),
    "Streams": (
        ingest.stream_claims_ingest,
        ingest.stream_encounters_history,
        ingest.stream_transactions_dedup,
        balances.stream_patient_balances,
        matching.stream_encounter_charge_join,
        monitor.stream_weekly_feed_monitor,
    ),
    "Models": (
        denials.claim_denial_model,
        payments.expected_payment_model,
        readmissions.readmission_risk_model,
        segments.patient_segments,
        forecast.encounter_volume_forecast,
        linkage.patient_match_model,
        anomalies.provider_billing_anomalies,
    ),
}
JOBS: dict[str, Job] = {
    job.__name__: job for jobs in JOBS_BY_CATEGORY.values() for job in jobs
}

"""Registry of all queries that run against a data directory, keyed by name."""

from wagelake.plans.loading import batch, conforming, deliveries, landing, replay
from wagelake.plans.models import anomalies, imputation, salary
from wagelake.plans.monitoring import alarms, dashboard, runs
from wagelake.plans.people import duplicates, hierarchy, matching, titles
from wagelake.plans.quality import audits, drift, gates, reconciliation, verification
from wagelake.plans.reports import departments, headline, history, metered, peers
from wagelake.plans.serving import profiles, usage
from wagelake.plans.upkeep import (
    anonymity,
    erasure,
    lake,
    privacy,
    refresh,
    repair,
    suppression,
)
from wagelake.streaming import lookups, metrics, notifications, payroll

_QUERY_FUNCTIONS = (
    # Batch loads and landing files
    batch.employee_batch_load,
    batch.profile_store_load,
    batch.quarantine_load,
    batch.profile_upsert,
    batch.enrich_employees,
    landing.csv_landing_load,
    landing.csv_scan,
    landing.source_row_count,
    landing.csv_infer_schema,
    landing.csv_header_drift,
    landing.dq_column_types,
    conforming.csv_conform,
    replay.full_replay,
    # Incremental loads and streams
    deliveries.incremental_profile_load,
    deliveries.incremental_lake_merge,
    deliveries.delivery_rollback,
    lookups.stream_profile_lookup,
    lookups.stream_lookup_sessions,
    metrics.stream_metric_rollup,
    metrics.stream_alarm_episodes,
    notifications.stream_alarm_notifications,
    metrics.stream_reconciliation_watch,
    payroll.stream_department_payroll,
    # Lake maintenance, privacy and quarantine
    erasure.erasure_run,
    erasure.erasure_backlog,
    erasure.erasure_audit,
    suppression.erasure_suppression,
    anonymity.k_anonymous_extract,
    lake.list_partitions,
    lake.lake_scan,
    lake.lake_replace_partitions,
    lake.lake_deduplicate,
    lake.lake_compact,
    repair.lake_partition_repair,
    refresh.dimension_refresh,
    privacy.masking_audit,
    privacy.lake_remask,
    privacy.pseudonymize_export,
    privacy.reidentification_risk,
    # Data quality and reconciliation
    audits.column_profile,
    audits.orphan_references,
    audits.label_drift,
    audits.hire_date_faults,
    audits.sink_salary_audit,
    audits.profile_sample,
    audits.stratified_audit_sample,
    gates.dq_evaluate,
    gates.dq_strict_rules,
    gates.dq_custom_rules,
    gates.run_ledger,
    gates.duplicate_ids,
    reconciliation.reconcile_counts,
    reconciliation.reconciliation_view,
    reconciliation.reconcile_keys,
    reconciliation.profile_field_drift,
    reconciliation.lake_partition_check,
    verification.warehouse_verification,
    drift.delivery_drift,
    # Reports
    departments.pay_band_compliance,
    departments.budget_utilisation,
    departments.review_reason_breakdown,
    departments.band_change_impact,
    departments.manager_team_summary,
    departments.payroll_cube,
    departments.headcount_growth,
    departments.approx_salary_percentiles,
    headline.review_queue,
    headline.department_summary,
    headline.top_earners,
    headline.hiring_trend,
    metered.metered_reports,
    history.employee_history,
    history.employee_snapshot_as_of,
    history.salary_changes,
    history.delivery_changes,
    history.department_moves,
    peers.title_pay_distribution,
    peers.salary_rank_in_title,
    peers.pay_compression,
    peers.salary_outliers,
    # Monitoring
    alarms.metric_alarms,
    runs.monitored_load,
    dashboard.metric_rollup,
    dashboard.job_health_daily,
    dashboard.scan_cost_report,
    # Lookups
    profiles.profile_lookup,
    profiles.profile_payload_export,
    usage.approx_distinct_lookups,
    usage.frequent_lookups,
    usage.lookup_miss_causes,
    # Hierarchy, duplicates and titles
    duplicates.duplicate_person_clusters,
    hierarchy.reporting_chains,
    hierarchy.org_payroll_rollup,
    hierarchy.nearest_active_manager,
    matching.fuzzy_person_matching,
    titles.job_title_standardisation,
    # Models
    anomalies.pay_anomaly_scores,
    imputation.department_imputation,
    salary.salary_model,
    salary.pay_band_model,
)

QUERIES = {function.__name__: function for function in _QUERY_FUNCTIONS}

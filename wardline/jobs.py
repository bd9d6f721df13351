"""Registry of the jobs that can be run by name from the command line."""

from __future__ import annotations

from wardline.features import admission, kidney, vitals
from wardline.models import creatinine, effects, risk, weight
from wardline.plans import flatten, outside_extracts, rules, silver
from wardline.quality import catalog, cleaning, derivation, integrity, profile, readings
from wardline.sharing import cohort, release
from wardline.streaming import alerts, followup, ingest, summaries
from wardline.studies import cohorts, criteria, drugs, onset, severity

# Each batch job takes a SparkSession and a data directory, and returns a DataFrame.
BATCH_JOBS = {
    job.__name__: job
    for job in (
        flatten.flatten_patients,
        flatten.flatten_encounters,
        flatten.flatten_observations,
        flatten.flatten_conditions,
        flatten.flatten_medications,
        outside_extracts.scan_csv_extracts,
        outside_extracts.infer_csv_schema,
        rules.classify_readings,
        rules.diagnosis_families,
        silver.silver_stays,
        silver.silver_creatinine,
        silver.silver_urine_output,
        silver.silver_aki_baselines,
        silver.silver_kdigo_labels,
        silver.silver_vitals,
        silver.silver_comorbidities,
        silver.silver_layer_build,
        cleaning.onsets_after_cleaning,
        derivation.item_match_audit,
        derivation.comorbidity_rule_audit,
        derivation.silver_reconciliation,
        derivation.urine_charting_gaps,
        integrity.reference_integrity,
        integrity.stay_period_audit,
        integrity.linked_patient_records,
        profile.bronze_column_profile,
        profile.approx_item_quantiles,
        profile.approx_patients_per_item,
        profile.approx_frequent_diagnoses,
        profile.nested_key_profile,
        catalog.code_catalog,
        profile.item_monthly_drift,
        readings.observation_quarantine,
        readings.repeated_readings,
        readings.reading_plausibility,
        readings.charting_delay,
        admission.first_day_summary,
        admission.comorbidities_at_admission,
        admission.baseline_kidney_function,
        kidney.creatinine_sequence,
        kidney.bun_creatinine_ratio,
        kidney.daily_fluid_balance,
        vitals.vitals_single_stay,
        vitals.hourly_vitals_grid,
        vitals.vitals_at_labels,
        vitals.rolling_vital_stats,
        vitals.hypotension_burden,
        cohorts.aki_incidence_cube,
        cohorts.diagnosis_aki_odds,
        cohorts.aki_free_survival,
        cohorts.daily_unit_census,
        cohorts.frequent_family_sets,
        cohorts.marker_discrimination,
        criteria.criteria_agreement,
        criteria.baseline_comparison,
        criteria.threshold_sweep,
        drugs.drug_exposure_before_aki,
        onset.aki_onset,
        onset.aki_episodes,
        onset.aki_recovery,
        onset.aki_alert_suppression,
        severity.kdigo_stages,
        severity.stage_transitions,
        severity.outcomes_by_stage,
        creatinine.next_creatinine_forecast,
        creatinine.creatinine_trajectory_clusters,
        effects.matched_drug_effect,
        effects.adjusted_aki_odds,
        effects.unit_standardized_incidence,
        risk.aki_risk_model,
        risk.aki_early_warning,
        weight.weight_imputation,
        weight.onsets_with_imputed_weight,
        cohort.study_cohort_extract,
        release.pseudonymized_release,
    )
}

STREAM_JOBS = {
    job.name: job
    for job in (
        ingest.ChartIngest,
        alerts.CreatinineAlerts,
        alerts.UrineAlerts,
        summaries.VitalWindows,
        summaries.MonitoringSessions,
        summaries.LatestVitals,
        summaries.ComorbidityFlags,
        followup.DoseFollowUp,
    )
}

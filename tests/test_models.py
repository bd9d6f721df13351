"""Model tests: held-out accuracy on the shared datasets, no temporal leakage, and valid output on edge cases."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tests.comparison import assert_rows_equal, connect_duckdb, get_data_dir
from tests.records import (
    CREATININE,
    HEART_RATE,
    URINE,
    WEIGHT,
    at,
    condition,
    encounter,
    make_reference,
    reading,
)
from wardline.models.creatinine import (
    TRAJECTORY_DAYS,
    creatinine_trajectory_clusters,
    next_creatinine_forecast,
    with_cluster,
)
from wardline.models.effects import (
    adjusted_aki_odds,
    estimate_matched_effects,
    matched_drug_effect,
    unit_standardized_incidence,
)
from wardline.models.risk import FIRST_DAY_RISK, aki_early_warning, aki_risk_model
from wardline.models.weight import onsets_with_imputed_weight, weight_imputation
from wardline.operators.matching import match_nearest_untreated
from wardline.plain_sql import SqlStatements
from wardline.plans.layers import Layers
from wardline.sources.store import TableStore


def run_reference_sql(query_name: str, folder: str) -> pd.DataFrame:
    with connect_duckdb(folder) as connection:
        return connection.execute(SqlStatements().standalone(query_name)).df()


def assert_matches_reference_rows(df, query_name: str, folder: str) -> None:
    with connect_duckdb(folder) as connection:
        cursor = connection.execute(SqlStatements().standalone(query_name))
        assert_rows_equal(
            df.select(*(column[0] for column in cursor.description)), cursor.fetchall()
        )


def compute_roc_auc(scores_pdf: pd.DataFrame, label_col: str) -> float:
    num_cases = scores_pdf[label_col].sum()
    return (
        (
            scores_pdf.risk.rank()[scores_pdf[label_col]].sum()
            - num_cases * (num_cases + 1) / 2
        )
        / num_cases
        / (len(scores_pdf) - num_cases)
    )


@pytest.mark.parametrize(
    ("job", "name", "outcome", "least_area"),
    [
        (aki_risk_model, "first_day_risk", "later_aki", 0.75),
        (aki_early_warning, "early_warning", "aki_in_12h", 0.82),
    ],
)
def test_risk_models_discriminate_and_are_calibrated_on_held_out_stays(
    spark, tmp_path, job, name, outcome, least_area
):
    held_out_pdf = (
        job(spark, get_data_dir("sf0.1"), str(tmp_path)).where("held_out").toPandas()
    )
    assert compute_roc_auc(held_out_pdf, outcome) >= least_area
    assert held_out_pdf.risk.mean() == pytest.approx(
        held_out_pdf[outcome].mean(), abs=0.04
    )
    reported_metrics = (
        TableStore(spark, str(tmp_path))
        .read(f"{name}_evaluation")
        .where("held_out")
        .first()
    )
    assert reported_metrics.auc == pytest.approx(compute_roc_auc(held_out_pdf, outcome))


@pytest.mark.parametrize(
    ("job", "rows", "valid"),
    [
        (aki_risk_model, "first_day_outcomes", "risk BETWEEN 0 AND 1"),
        (aki_early_warning, "six_hourly_outcomes", "risk BETWEEN 0 AND 1"),
        (
            next_creatinine_forecast,
            "consecutive_results",
            "forecast BETWEEN 0.1 AND 25",
        ),
        (
            creatinine_trajectory_clusters,
            "creatinine_trajectories",
            "cluster_no BETWEEN 0 AND 3",
        ),
        (
            weight_imputation,
            "weights_to_impute",
            "predicted_weight BETWEEN 20 AND 350 AND weight_used BETWEEN 20 AND 350",
        ),
        (
            unit_standardized_incidence,
            "unit_incidence",
            "expected_stays BETWEEN 0 AND stays AND abs(z_score) < 3",
        ),
        (
            matched_drug_effect,
            "exposed_stays",
            "pairs BETWEEN distinct_partners AND exposed_stays",
        ),
    ],
)
def test_models_match_reference_rows_on_edge_case_tables(
    spark, awkward_folder, job, rows, valid
):
    result_df = job(spark, awkward_folder)
    assert_matches_reference_rows(result_df, rows, awkward_folder)
    assert 0 < result_df.count() == result_df.where(valid).count()


def test_saved_model_reproduces_scores_and_ignores_data_after_first_day(
    spark, tmp_path, awkward_folder, folder_of
):
    store = TableStore(spark, str(tmp_path))
    scored_df = FIRST_DAY_RISK.train(Layers.open(spark, awkward_folder), store)
    assert_rows_equal(
        FIRST_DAY_RISK.score(Layers.open(spark, awkward_folder), store),
        scored_df.select("stay_id", "risk"),
    )

    stay_ids = ("calm", "stormy")
    folder = folder_of(
        encounters=[
            encounter("calm", "calm", at(0), at(30)),
            encounter("stormy", "stormy", at(0), at(90)),
            encounter("back", "stormy", at(170), at(171)),
        ],
        chartevents=[
            reading(HEART_RATE, at(hour), 60 + 2 * hour, stay, stay)
            for stay in stay_ids
            for hour in (1, 24)
        ]
        + [reading(HEART_RATE, at(24, 1), 200, "stormy", "stormy")],
        labevents=[reading(CREATININE, at(5), 1.0, who=stay) for stay in stay_ids]
        + [reading(CREATININE, at(24, 1), 9.0, who="stormy")],
        outputevents=[reading(URINE, at(25), 0, "stormy")],
        conditions=[condition("stormy", "icd9", "585", at(0, 1))],
    )
    risks = dict(FIRST_DAY_RISK.score(Layers.open(spark, folder), store).collect())
    assert risks["calm"] == risks["stormy"]


def test_held_out_labels_do_not_leak_into_single_class_model(spark, folder_of):
    def score_stays(held_out_creatinine: float) -> list:
        start_hours = {"early": 0, "other": 0, "later": 20_000}
        labs = [
            reading(CREATININE, at(start + 1), 1.0, who=stay)
            for stay, start in start_hours.items()
        ]
        folder = folder_of(
            encounters=[
                encounter(stay, stay, at(start), at(start + 48))
                for stay, start in start_hours.items()
            ],
            labevents=[
                *labs,
                reading(CREATININE, at(20_030), held_out_creatinine, who="later"),
            ],
        )
        return aki_risk_model(spark, folder).orderBy("stay_id").collect()

    no_aki_scores = score_stays(1.0)
    aki_scores = score_stays(5.0)
    assert [(row.held_out, row.later_aki) for row in aki_scores] == [
        (False, False),
        (True, True),
        (False, False),
    ]
    assert [row.risk for row in no_aki_scores] == pytest.approx(
        [row.risk for row in aki_scores]
    )
    assert all(0 <= row.risk < 0.5 for row in aki_scores)


def test_forecast_beats_persistence_baseline(spark):
    held_out_pdf = (
        next_creatinine_forecast(spark, get_data_dir("sf0.1"))
        .where("held_out")
        .toPandas()
    )
    log_mse = (
        np.log(
            held_out_pdf[["forecast", "current_value"]].div(
                held_out_pdf.next_value, axis=0
            )
        )
        ** 2
    ).mean()
    assert log_mse.forecast <= 0.92 * log_mse.current_value


def test_clusters_are_compact_converged_and_ordered_by_day3_ratio(spark):
    stays_pdf = creatinine_trajectory_clusters(spark, get_data_dir("sf0.1")).toPandas()
    stays_pdf = stays_pdf.sort_values(["ratio_day3", "stay_id"])
    points = stays_pdf[list(TRAJECTORY_DAYS)]
    centroids = points.groupby(stays_pdf.cluster_no).mean()
    assert (
        list(centroids.index) == [0, 1, 2, 3]
        and centroids.ratio_day3.is_monotonic_increasing
    )

    nearest_cluster = (
        ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2)
        .sum(axis=2)
        .argmin(axis=1)
    )
    assert (nearest_cluster == stays_pdf.cluster_no).mean() >= 0.99

    def compute_inertia(labels) -> float:
        return (
            ((points - points.groupby(labels).transform("mean")) ** 2).to_numpy().sum()
        )

    assert compute_inertia(stays_pdf.cluster_no) <= 0.8 * compute_inertia(
        np.arange(len(stays_pdf)) * 4 // len(stays_pdf)
    )


@pytest.mark.parametrize("expected", [[(1.0, 0)], [(3.0, 1), (1.0, 0), (3.0, 1)]])
def test_fewer_distinct_points_than_clusters(spark, expected):
    points_df = spark.createDataFrame([row[:1] for row in expected], "value double")
    assert_rows_equal(with_cluster(points_df, ("value",), clusters=4), expected)


def test_predicted_weights_explain_part_of_the_variance(spark):
    observed_pdf = (
        weight_imputation(spark, get_data_dir("sf0.1")).where("NOT imputed").toPandas()
    )
    assert (
        (observed_pdf.predicted_weight - observed_pdf.admission_weight) ** 2
    ).mean() <= 0.9 * observed_pdf.admission_weight.var()


@pytest.mark.parametrize(("weight", "predicted"), [(70, 70.0), (351, None)])
def test_imputation_uses_single_valid_weight_or_returns_null(
    spark, folder_of, weight, predicted
):
    stays = [encounter(stay, None, None, None) for stay in ("s1", "s2")]
    result_df = weight_imputation(
        spark,
        folder_of(encounters=stays, chartevents=[reading(WEIGHT, None, weight, "s1")]),
    )
    assert_rows_equal(
        result_df.select("predicted_weight", "weight_used"),
        [(predicted, predicted)] * 2,
    )


def test_imputed_weight_finds_missed_onset_and_drops_onset_caused_by_decimal_error(
    spark, folder_of
):
    urine_volumes = {"weighed": 10, "unweighed": 10, "slipped": 600}
    folder = folder_of(
        encounters=[encounter(stay, None, at(0), at(48)) for stay in urine_volumes],
        chartevents=[
            reading(WEIGHT, None, 80, "weighed"),
            reading(WEIGHT, None, 800, "slipped"),
        ],
        outputevents=[
            reading(URINE, at(8), volume, stay)
            for stay, volume in urine_volumes.items()
        ],
    )
    expected = [
        ("unweighed", None, 80.0, None, at(8), "gained"),
        ("slipped", 800.0, 80.0, at(8), None, "lost"),
    ]
    assert_rows_equal(onsets_with_imputed_weight(spark, folder), expected)


def test_standardized_incidence_adjusts_for_case_mix(spark, folder_of):
    """In both units, AKI incidence is 80% for patients with chronic kidney disease and 20% for the rest."""
    group_sizes = {
        ("renal", True): 40,
        ("renal", False): 10,
        ("general", True): 10,
        ("general", False): 40,
    }
    stays = [
        (
            f"{unit}{has_ckd}{i}",
            make_reference("Location", unit),
            has_ckd,
            (i % 5 > 0) == has_ckd,
        )
        for (unit, has_ckd), size in group_sizes.items()
        for i in range(size)
    ]
    folder = folder_of(
        encounters=[
            encounter(stay, stay, at(0), at(48), location=unit)
            for stay, unit, _, _ in stays
        ],
        conditions=[
            condition(stay, "icd9", "585", at(0))
            for stay, _, has_ckd, _ in stays
            if has_ckd
        ],
        labevents=[
            reading(CREATININE, at(hour), 1 + hour * has_aki, who=stay)
            for stay, _, _, has_aki in stays
            for hour in (0, 1)
        ],
    )
    units = {
        row.care_unit: row
        for row in unit_standardized_incidence(spark, folder).collect()
    }
    assert (units["renal"].aki_stays, units["general"].aki_stays) == (34, 16)
    assert [row.standardized_ratio for row in units.values()] == pytest.approx(
        [1, 1], abs=0.02
    )


def test_adjusted_odds_minimise_the_penalised_loss(spark, awkward_folder):
    for folder in (awkward_folder, get_data_dir("sf0.01")):
        stays_pdf = run_reference_sql("labelled_stays", folder).dropna(subset=["age"])
        stays_pdf = stays_pdf.assign(
            intercept=1,
            age_decades=(stays_pdf.age - 60) / 10,
            male=stays_pdf.gender == "M",
        )
        odds_pdf = adjusted_aki_odds(spark, folder).toPandas()
        design_matrix = stays_pdf[odds_pdf.term].to_numpy(float)
        coefficients = np.log(odds_pdf.odds_ratio.to_numpy())
        residual = (
            1 / (1 + np.exp(-design_matrix @ coefficients))
            - stays_pdf.onset_time.notna().to_numpy()
        )
        gradient = (
            design_matrix.T @ residual
            + coefficients * (odds_pdf.term != "intercept").to_numpy()
        )
        assert gradient == pytest.approx(np.zeros(9), abs=1e-9)
        assert set(odds_pdf.stays) == {len(stays_pdf)}


def test_matching_recovers_true_effect_and_removes_confounding_by_indication(spark):
    """Each ward is an independent replicate, so bias and confidence interval coverage can be measured."""
    rng = np.random.default_rng(1)
    num_wards = 200
    num_stays = 200_000
    risk = rng.uniform(0.05, 0.7, num_stays)
    exposure_masks = {
        "bystander": rng.random(num_stays) < risk,
        "harmful": rng.random(num_stays) < risk / 2,
    }
    has_aki = rng.random(num_stays) < risk + 0.2 * exposure_masks["harmful"]
    assert (
        has_aki[exposure_masks["bystander"]].mean()
        - has_aki[~exposure_masks["bystander"]].mean()
        > 0.1
    )

    stays_pdf = pd.DataFrame(
        {
            "stay_id": range(num_stays),
            "ward": np.arange(num_stays) % num_wards,
            "risk": risk,
            "later_aki": has_aki,
        }
    )
    exposures_pdf = pd.concat(
        stays_pdf[mask].assign(drug_code=drug + stays_pdf.ward.astype(str))
        for drug, mask in exposure_masks.items()
    )
    units_df, treated_df = (
        spark.createDataFrame(pa.Table.from_pandas(pdf, preserve_index=False))
        for pdf in (stays_pdf, exposures_pdf[["stay_id", "drug_code"]])
    )
    pairs_df = match_nearest_untreated(
        units_df, treated_df, "stay_id", "drug_code", "risk", ["ward"]
    )
    effects_pdf = estimate_matched_effects(pairs_df).toPandas()
    for drug, true_effect in {"bystander": 0, "harmful": 0.2}.items():
        estimates_pdf = effects_pdf[effects_pdf.drug_code.str.startswith(drug)]
        assert len(estimates_pdf) == num_wards
        assert estimates_pdf.risk_difference.mean() == pytest.approx(
            true_effect, abs=0.012
        )
        assert (
            0.9
            <= (
                (estimates_pdf.ci_low < true_effect)
                & (true_effect < estimates_pdf.ci_high)
            ).mean()
            <= 0.99
        )

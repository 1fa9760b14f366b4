"""Test models against NumPy reference implementations, holdout data and injected root causes."""

from __future__ import annotations

import random
from datetime import timedelta
from itertools import product

import numpy as np
import pytest

from millwright import Plant
from millwright.functions.times import DAY, HOUR, MINUTE
from millwright.models import queries
from millwright.models.queries import CUTOFF
from millwright.plans.terms import (
    ABSOLUTE_ZERO_C,
    LINE,
    READING_KEY,
    SENSORS,
    is_breakdown,
)
from tests.comparing import assert_same_rows
from tests.samples import event, reading, values, write_plant_export


@pytest.fixture(params=["medium_plant", "awkward_plant"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def patterned_plant(tmp_path_factory):
    """Synthetic data with low weekend output, pre-breakdown vibration and duration-based costs."""
    rng = random.Random(1)
    readings, events = [], []
    for line, baseline in {"press": 2.0, "lathe": 6.0, "": 4.0}.items():
        breakdowns = range(-500 + int(baseline), 168, 31)
        for hour in range(-21 * 24, 7 * 24):
            time = CUTOFF + hour * HOUR
            pre_breakdown = any(0 < start - hour <= 4 for start in breakdowns)
            vibration = rng.choices(
                [rng.gauss(baseline + pre_breakdown, 0.2), None, np.nan], [30, 1, 1]
            )[0]
            output = rng.randrange(90, 110) // (3 if time.weekday() > 4 else 1)
            overrides = {
                "line_id": line,
                "produced_qty": output,
                "vibration_mm_s": vibration,
            }
            readings.append(reading(time.isoformat(), **overrides))
            if hour in breakdowns:
                hours = rng.randrange(6)
                bounds = (time.isoformat(), (time + hours * HOUR).isoformat())
                cost = rng.choices([80 + 120 * hours + rng.random(), None], [9, 1])[0]
                event_type = rng.choice(["Repair", None, f"Special {hour}"])
                overrides = {
                    "line_id": line,
                    "cost_eur": cost,
                    "maintenance_type": event_type,
                }
                events.append(
                    event(f"{line}{hour}", *bounds, reason="Breakdown", **overrides)
                )
    times = {"retired": CUTOFF - 400 * DAY, "young": CUTOFF - HOUR, "new": CUTOFF}
    readings += [
        reading(time.isoformat(), line_id=line) for line, time in times.items()
    ]
    folder = tmp_path_factory.mktemp("patterned")
    return write_plant_export(
        folder, production_readings=readings * 2, maintenance_events=events
    )


@pytest.fixture(params=["medium_plant", "patterned_plant"])
def learnable(request):
    return request.getfixturevalue(request.param)


def collect_records(df):
    return df.toArrow().to_pylist()


def column(rows, *names):
    return np.array(
        [[row[name] for name in names] for row in rows], dtype=float
    ).squeeze()


def get_row_key(row, key_columns=READING_KEY):
    return tuple(row[name] for name in key_columns)


def has_sound_sensors(row):
    return (
        np.isfinite(column([row], *SENSORS)).all()
        and row["temperature_c"] >= ABSOLUTE_ZERO_C
    )


def test_adjusted_scrap_rates_match_ten_backfitting_iterations(spark, folder):
    readings = Plant(spark, folder).readings("produced_qty", "scrap_qty", "operator_id")
    rows = [
        row
        for row in collect_records(readings)
        if None not in (row["operator_id"], row["product_id"])
        if 0 < row["produced_qty"] >= row["scrap_qty"]
    ]
    rates = column(rows, "scrap_qty") / column(rows, "produced_qty")
    other_effect, expected = 0, {}
    for factor in ["product", "operator"] * 10:
        ids, group_index = np.unique(
            [row[f"{factor}_id"] for row in rows], return_inverse=True
        )
        counts = np.bincount(group_index)
        effects = np.bincount(group_index, rates - rates.mean() - other_effect) / (
            counts + 10
        )
        other_effect = effects[group_index]
        for group_id, count, effect in zip(ids, counts, effects):
            expected[factor, group_id, count] = rates.mean() + effect
    actual = values(queries.adjusted_scrap_rates(spark, folder))
    assert {row[:3]: row[3] for row in actual} == pytest.approx(expected, rel=1e-9)


def test_anomaly_scores_match_squared_mahalanobis_distance_from_line_history(
    spark, folder
):
    readings = (
        Plant(spark, folder)
        .readings("produced_qty", *SENSORS)
        .filter("produced_qty > 0")
    )
    splits_by_line = {}
    for row in filter(has_sound_sensors, collect_records(readings)):
        splits_by_line.setdefault(get_row_key(row, LINE), ([], []))[
            row["timestamp_ts"] >= CUTOFF
        ].append(row)
    expected = {}
    for train, holdout in splits_by_line.values():
        scores = [np.nan] * len(holdout)
        if len(train) >= 30 and holdout:
            train_features = column(train, *SENSORS)
            offsets = np.atleast_2d(column(holdout, *SENSORS)) - train_features.mean(
                axis=0
            )
            scores = (offsets @ np.linalg.inv(np.cov(train_features.T)) * offsets).sum(
                axis=1
            )
        expected.update(
            {
                (*get_row_key(row), len(train)): score
                for row, score in zip(holdout, scores)
            }
        )
    actual = values(queries.sensor_anomaly_scores(spark, folder))
    assert {row[:-1] for row in actual} == expected.keys() and len(actual) == len(
        expected
    )
    for *key, score in actual:
        expected_score = expected[tuple(key)]
        assert score == (
            None
            if np.isnan(expected_score)
            else pytest.approx(expected_score, rel=1e-7)
        )


def expected_breakdown_labels(plant):
    starts_by_line = {}
    for row in collect_records(plant.events("reason_norm").filter(is_breakdown())):
        starts_by_line.setdefault(get_row_key(row, LINE), []).append(row["start_ts"])
    return {
        get_row_key(row): any(
            timedelta(0) < start - row["timestamp_ts"] <= 4 * HOUR
            for start in starts_by_line.get(get_row_key(row, LINE), [])
        )
        for row in collect_records(
            plant.readings("produced_qty").filter("produced_qty > 0")
        )
    }


def assert_labelled_probabilities(scored, labels):
    holdout_labels = {key: label for key, label in labels.items() if key[0] >= CUTOFF}
    assert len(scored) == len(holdout_labels)
    assert {get_row_key(row): row["label"] for row in scored} == holdout_labels
    assert all(0 <= row["risk"] <= 1 for row in scored)


def test_breakdown_risk_beats_base_rate_on_holdout(spark, learnable):
    labels = expected_breakdown_labels(Plant(spark, learnable))
    scored = collect_records(queries.breakdown_risk_model(spark, learnable))
    assert_labelled_probabilities(scored, labels)
    y_true = column(scored, "label")
    risk = column(scored, "risk")
    roc_auc = (1 + np.sign(risk[y_true == 1, None] - risk[y_true == 0]).mean()) / 2
    base_rate = np.mean([label for key, label in labels.items() if key[0] < CUTOFF])
    assert roc_auc >= 0.75
    assert np.mean((risk - y_true) ** 2) < np.mean((base_rate - y_true) ** 2)


def test_breakdown_risk_is_a_probability_with_invalid_sensor_values(
    spark, awkward_plant
):
    scored = collect_records(queries.breakdown_risk_model(spark, awkward_plant))
    assert_labelled_probabilities(
        scored, expected_breakdown_labels(Plant(spark, awkward_plant))
    )


def test_cost_model_beats_median_baseline_on_holdout(spark, learnable):
    events_with_cost = collect_records(
        Plant(spark, learnable).events("cost_eur").filter("cost_eur > 0")
    )
    median = np.median(
        [row["cost_eur"] for row in events_with_cost if row["start_ts"] < CUTOFF]
    )
    scored = collect_records(
        queries.maintenance_cost_model(spark, learnable).filter("cost_eur > 0")
    )
    cost = column(scored, "cost_eur")
    predicted = column(scored, "expected_cost_eur")
    assert np.abs(predicted - cost).mean() <= 0.7 * np.abs(median - cost).mean()


def test_cost_model_predicts_finite_cost_for_every_holdout_event(spark, awkward_plant):
    events = values(Plant(spark, awkward_plant).events(), "event_id", "start_ts")
    scored = values(queries.maintenance_cost_model(spark, awkward_plant))
    assert [row[0] for row in scored] == [
        event_id for event_id, start in events if start >= CUTOFF
    ]
    assert all(0 <= predicted < np.inf for _, _, predicted in scored)


def test_forecast_beats_per_line_daily_mean(spark, learnable):
    daily_output_by_line = {}
    for row in collect_records(Plant(spark, learnable).readings("produced_qty")):
        output = daily_output_by_line.setdefault(get_row_key(row, LINE), {})
        day = row["timestamp_ts"].date()
        output[day] = output.get(day, 0) + row["produced_qty"]
    histories = {
        line: [qty for day, qty in output.items() if day < CUTOFF.date()]
        for line, output in daily_output_by_line.items()
    }
    forecasts = collect_records(queries.line_output_forecast(spark, learnable))
    assert len(forecasts) == 7 * sum(map(bool, histories.values()))
    forecast_error = baseline_error = 0
    for row in forecasts:
        line, actual = get_row_key(row, LINE), row["actual_qty"]
        assert row["history_days"] == len(histories[line])
        assert actual == daily_output_by_line[line].get(row["work_date"], 0)
        assert 0 <= row["forecast_qty"] < np.inf
        if row["history_days"] >= 14:
            forecast_error += abs(row["forecast_qty"] - actual)
            baseline_error += abs(np.mean(histories[line]) - actual)
    assert 0 < forecast_error <= 0.95 * baseline_error


def compute_regime_distances(spark, folder):
    """Return each valid reading's regime and its squared distance to every regime centroid."""
    rows = list(
        filter(
            has_sound_sensors, collect_records(Plant(spark, folder).readings(*SENSORS))
        )
    )
    regime_by_key = {
        row[:-1]: row[-1] for row in values(queries.operating_regimes(spark, folder))
    }
    assert len(regime_by_key) == len(rows)
    regimes = np.array([regime_by_key[get_row_key(row)] for row in rows])
    sensors = column(rows, *SENSORS)
    assert set(regimes) == {0, 1, 2, 3}
    points = (sensors - sensors.mean(axis=0)) / sensors.std(axis=0)
    centroids = np.array(
        [points[regimes == regime].mean(axis=0) for regime in range(4)]
    )
    return regimes, ((points[:, None] - centroids) ** 2).sum(axis=2)


def test_regimes_are_compact_and_assign_readings_to_nearest_centroid(spark, folder):
    regimes, distances = compute_regime_distances(spark, folder)
    assert np.mean(distances.argmin(axis=1) == regimes) >= 0.99
    assert np.choose(regimes, distances.T).mean() <= 0.35 * len(SENSORS)


@pytest.mark.parametrize(
    ("model", "prediction"),
    [
        (queries.breakdown_risk_model, "risk"),
        (queries.maintenance_cost_model, "expected_cost_eur"),
        (queries.line_output_forecast, "forecast_qty"),
    ],
)
def test_post_cutoff_data_does_not_leak_into_predictions(
    spark, tmp_path_factory, model, prediction
):
    def write_export_with_holdout(holdout_reason, holdout_amount):
        readings, events = [], []
        for hour in range(-60, 12):
            time = (CUTOFF + hour * HOUR).isoformat()
            amount = holdout_amount if hour >= 0 else 100 + hour
            readings.append(
                reading(time, produced_qty=amount, vibration_mm_s=float(hour % 7))
            )
            if hour % 6 == 0:
                reason = holdout_reason if hour >= 0 else "Belt breakdown"
                events.append(
                    event(str(hour), time, time, reason=reason, cost_eur=float(amount))
                )
        folder = tmp_path_factory.mktemp("future")
        return write_plant_export(
            folder, production_readings=readings, maintenance_events=events
        )

    baseline_df = model(spark, write_export_with_holdout("Routine Visit", 1)).select(
        prediction
    )
    perturbed_df = model(
        spark, write_export_with_holdout("Unplanned Stop", 9000)
    ).select(prediction)
    assert not baseline_df.isEmpty()
    assert_same_rows(baseline_df, perturbed_df)


def test_detects_only_injected_scrap_causes(spark, tmp_path):
    rng = random.Random(1)
    rows = []
    for i in range(3000):
        product_id = rng.choice(["hinge", "latch", "pin", None])
        operator_id = f"op-{rng.randrange(5)}"
        shift = rng.choice(["Morning", "Night"])
        extra_scrap = 10 * (product_id == "latch") + 6 * (
            operator_id == "op-2" and shift == "Night"
        )
        rows.append(
            reading(
                (CUTOFF + i * MINUTE).isoformat(),
                product_id=product_id,
                operator_id=operator_id,
                shift=shift,
                scrap_qty=rng.randrange(20, 24) + extra_scrap,
                vibration_mm_s=rng.choice([rng.gauss(2.5, 0.3), None]),
            )
        )
    causes = queries.scrap_root_causes(
        spark, write_plant_export(tmp_path, production_readings=rows)
    )
    assert values(causes, "position", "cause") == [
        (1, "product_id = latch"),
        (2, "operator_id = op-2 & shift = night"),
    ]
    latch_scrap = [row["scrap_qty"] for row in rows if row["product_id"] == "latch"]
    top_cause = causes.filter("position = 1")
    assert values(top_cause, "reading_count", "scrap_qty") == [
        (len(latch_scrap), sum(latch_scrap))
    ]


def get_ranked_causes(spark, folder, reading_overrides):
    rows = [
        reading((CUTOFF + i * MINUTE).isoformat(), **overrides)
        for i, overrides in enumerate(reading_overrides)
    ]
    causes = queries.scrap_root_causes(
        spark, write_plant_export(folder, production_readings=rows)
    )
    return values(causes, "position", "cause")


def test_ranks_many_causes_without_truncation(spark, tmp_path):
    reading_overrides = [
        {"product_id": f"p{i}", "scrap_qty": 20 + i % 40 if i < 150 else 1}
        for i, _ in product(range(500), range(20))
    ]
    actual = get_ranked_causes(spark, tmp_path, reading_overrides)
    assert [position for position, _ in actual] == list(range(1, 151))
    assert {cause for _, cause in actual} == {f"product_id = p{i}" for i in range(150)}


def test_detects_four_factor_cause(spark, tmp_path):
    factors = ("product_id", "operator_id", "shift", "vibration_mm_s")
    cases = product(
        ["latch", "pin"], ["op-1", "op-2"], ["Night", "Morning"], [9.0, *[2.0] * 4]
    )
    reading_overrides = [
        {
            **dict(zip(factors, case)),
            "scrap_qty": 60 if case == ("latch", "op-1", "Night", 9) else 10,
        }
        for case in list(cases) * 30
    ]
    cause = "product_id = latch & operator_id = op-1 & shift = night & vibration_mm_s = high"
    assert get_ranked_causes(spark, tmp_path, reading_overrides)[0] == (1, cause)


def test_trial_ranks_interaction_first_and_attributes_single_factors_to_it(
    spark, tmp_path
):
    settings = list(product([50.0, 70.0], [5.0, 7.0])) * 100
    rows = [
        reading(
            (CUTOFF + i * MINUTE).isoformat(),
            temperature_c=temperature,
            pressure_bar=pressure,
            scrap_qty=40 if (temperature, pressure) == (70, 5) else 10,
        )
        for i, (temperature, pressure) in enumerate(settings)
    ]
    causes = queries.trial_scrap_causes(
        spark, write_plant_export(tmp_path, trial_readings=rows)
    )
    interaction = "temperature_c = high & pressure_bar = low"
    assert values(causes, "position", "cause", "trace_of") == [
        (1, interaction, None),
        (2, "pressure_bar = low", interaction),
        (3, "temperature_c = high", interaction),
    ]


def test_cost_model_fits_per_type_fixed_cost_at_high_cardinality(spark, tmp_path):
    def make_event(type_id, day):
        start = CUTOFF + day * DAY
        bounds = (start.isoformat(), (start + day % 3 * HOUR).isoformat())
        cost = 1000.0 + 10 * type_id + 90 * (day % 3)
        return event(
            f"{type_id}/{day}",
            *bounds,
            maintenance_type=f"Type {type_id}",
            cost_eur=cost,
        )

    rows = [make_event(type_id, day) for type_id in range(100) for day in range(-60, 3)]
    scored = queries.maintenance_cost_model(
        spark, write_plant_export(tmp_path, maintenance_events=rows)
    )
    _, costs, predicted = zip(*values(scored))
    assert len(costs) == 300 and predicted == pytest.approx(costs, rel=0.01)


def test_forecast_gives_older_history_lower_nonzero_weight(spark, tmp_path):
    peak_week_by_line = {"never": None, "long ago": 30, "lately": 2}
    rows = [
        reading(
            (CUTOFF - 7 * week * DAY).isoformat(), line_id=line, produced_qty=quantity
        )
        for line, peak_week in peak_week_by_line.items()
        for week in range(1, 40)
        for quantity in [900 if week == peak_week else 100]
    ]
    forecasts = queries.line_output_forecast(
        spark, write_plant_export(tmp_path, production_readings=rows)
    )
    totals = dict(values(forecasts.groupBy("line_id").sum("forecast_qty")))
    assert totals["never"] == pytest.approx(100)
    assert totals["never"] + 1 < totals["long ago"] < totals["lately"]


@pytest.mark.parametrize(
    "model",
    [
        queries.adjusted_scrap_rates,
        queries.breakdown_risk_model,
        queries.line_output_forecast,
        queries.maintenance_cost_model,
        queries.operating_regimes,
        queries.scrap_root_causes,
        queries.sensor_anomaly_scores,
    ],
    ids=lambda model: model.__name__,
)
def test_empty_input_returns_no_rows(spark, empty_plant, model):
    assert model(spark, empty_plant).isEmpty()


def test_cost_model_predicts_null_without_training_data(spark, tmp_path):
    holdout_event = event("later", CUTOFF.isoformat(), CUTOFF.isoformat())
    folder = write_plant_export(tmp_path, maintenance_events=[holdout_event])
    assert values(queries.maintenance_cost_model(spark, folder)) == [
        ("later", 200.0, None)
    ]

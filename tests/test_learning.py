"""Tests for the forecast and classifier: holdout accuracy and absence of data leakage."""

import math
from datetime import date, timedelta
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from casetally.models import corrupt_points, forecast
from casetally.sources.tables import read_table, read_tables
from tests.support import rows, table, write_data_folder, write_files


def simulate_outbreak(num_places=110, num_days=200):
    """Generate case waves with corrupt counts, valid revisions, gaps, nulls, duplicates and noisy review labels."""
    rng, reports, reviews = Random(0), [], []
    for place_id in range(num_places):
        cases = 500
        scale = rng.uniform(5, 200)
        phase = rng.uniform(0, 7)
        for offset in range(num_days):
            point = {
                "place_id": place_id,
                "report_date": date(2020, 9, 1) + timedelta(offset),
            }
            is_revised = rng.random() < 0.005
            is_corrupt = rng.random() < 0.01
            cases += round(
                scale * rng.uniform(0.7, 1.3) * math.exp(math.sin(phase + offset / 25))
            )
            cases -= cases // 30 if is_revised else 0
            count = (
                rng.choice([0, -cases, cases // 10, 2 * cases, 10 * cases])
                if is_corrupt
                else cases
            )
            reports += [point | {"confirmed": count}] * rng.choice([0, 1, 1, 1, 1, 2])
            if is_corrupt or is_revised or rng.random() < 0.03:
                label = rng.choice([is_corrupt] * 97 + [not is_corrupt, None, None])
                reviews.append(point | {"review_id": len(reviews), "corrupt": label})
        reports += [point, point | {"place_id": None, "confirmed": 1}]
    return {"global_reports": reports, "point_reviews": reviews}


@pytest.fixture(scope="module", params=["simulated", "sample"])
def data_dir(request, spark, sample_dir, tmp_path_factory):
    if request.param == "sample":
        return sample_dir
    return write_data_folder(tmp_path_factory.mktemp("simulated"), simulate_outbreak())


def test_forecast_beats_naive_baseline_without_leaking_future_data(spark, data_dir):
    reports_df = read_table(spark, data_dir, "global_reports")
    key_cols = ["place_id", "target_date"]
    result = (
        forecast.forecast_cases(reports_df).toPandas().set_index(key_cols).sort_index()
    )
    assert (np.isfinite(result.forecast) & (result.forecast >= 0)).all()
    assert (result.forecast - result.actual).abs().median() <= 0.5 * (
        result.last_known - result.actual
    ).abs().median()

    is_holdout = F.col("report_date") > forecast.LAST_TRAINING_DAY
    altered_df = reports_df.withColumn(
        "confirmed", F.when(is_holdout, 1).otherwise(F.col("confirmed"))
    ).repartition(5)
    assert (
        forecast.forecast_cases(altered_df)
        .toPandas()
        .set_index(key_cols)
        .sort_index()
        .forecast.equals(result.forecast)
    )


def test_forecast_requires_at_least_one_recent_report(spark):
    cutoff_date = date(2021, 2, 28)
    points = [(1, -offset, 1000 - 10 * offset) for offset in range(30)] + [
        (1, 2, 1017),
        (1, 2, 1019),
        (1, 3, None),
    ]
    points += [(2, -13, -5), (3, -14, 70), (3, 1, 71), (None, 0, 9)]
    reports = [
        {
            "place_id": place_id,
            "report_date": cutoff_date + timedelta(offset),
            "confirmed": cases,
        }
        for place_id, offset, cases in points
    ]
    result = rows(
        forecast.forecast_cases(table(spark, "global_reports", reports), cutoff_date)
    )
    actuals = {2: 1019}
    expected_linear = [
        (
            1,
            cutoff_date + timedelta(horizon),
            1000,
            1000 + 10 * horizon,
            actuals.get(horizon),
        )
        for horizon in range(1, 15)
    ]
    assert result == expected_linear + [
        (2, cutoff_date + timedelta(horizon), -5, 0, None) for horizon in range(1, 15)
    ]


@pytest.fixture(scope="module")
def scored(spark, data_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("classifier")
    reports_df, reviews_df = read_tables(
        spark, data_dir, "global_reports", "point_reviews"
    )
    return output_dir, rows(
        corrupt_points.train_and_score_points(reports_df, reviews_df, str(output_dir))
    )


def test_classifier_meets_holdout_auc_threshold(scored):
    corrupt_scores, valid_scores = (
        np.array([row[3] for row in scored[1] if row[2] is label])
        for label in (True, False)
    )
    assert min(len(corrupt_scores), len(valid_scores)) >= 30
    assert (np.sign(corrupt_scores[:, None] - valid_scores).mean() + 1) / 2 >= 0.9


def test_holdout_labels_do_not_affect_scores(spark, data_dir, scored, tmp_path):
    reports_df, reviews_df = read_tables(
        spark, data_dir, "global_reports", "point_reviews"
    )
    is_holdout = F.col("report_date") >= corrupt_points.FIRST_SCORED_DAY
    flipped_df = reviews_df.withColumn(
        "corrupt", F.col("corrupt") != is_holdout
    ).repartition(4)
    rescored_df = corrupt_points.train_and_score_points(
        reports_df.repartition(5), flipped_df, str(tmp_path)
    )
    assert [row[3] for row in rows(rescored_df)] == [row[3] for row in scored[1]]


def test_saved_model_reproduces_scores(spark, data_dir, scored):
    reports_df = read_table(spark, data_dir, "global_reports")
    rescored_df = corrupt_points.score_with_saved_model(
        reports_df, str(scored[0] / "model")
    )
    holdout_df = rescored_df.filter(
        F.col("report_date") >= corrupt_points.FIRST_SCORED_DAY
    )
    assert [row[2] for row in rows(holdout_df)] == [row[3] for row in scored[1]]


def test_single_class_training_labels_give_constant_score(spark, tmp_path):
    dates = [date(2020, 11, 30), date(2020, 12, 1), date(2020, 12, 2)]
    reports_df = table(
        spark,
        "global_reports",
        [
            {"place_id": 1, "report_date": report_date, "confirmed": 5}
            for report_date in dates
        ],
    )
    labels = enumerate(zip(dates, [False, True, None]))
    reviews = [
        {
            "review_id": review_id,
            "place_id": 1,
            "report_date": report_date,
            "corrupt": is_corrupt,
        }
        for review_id, (report_date, is_corrupt) in labels
    ]
    scores_df = corrupt_points.train_and_score_points(
        reports_df, table(spark, "point_reviews", reviews), str(tmp_path)
    )
    assert rows(scores_df) == [(1, dates[1], True, 0.5), (1, dates[2], None, 0.5)]


def test_rerun_overwrites_model_but_not_unrelated_files(
    spark, data_dir, scored, tmp_path
):
    tables = read_tables(spark, data_dir, "global_reports", "point_reviews")
    assert (
        rows(corrupt_points.train_and_score_points(*tables, str(scored[0])))
        == scored[1]
    )
    write_files(tmp_path, {"model/thesis.txt": ["precious"]})
    with pytest.raises(FileExistsError, match="thesis.txt"):
        corrupt_points.train_and_score_points(*tables, str(tmp_path))


def test_forecast_learns_large_surge_once_min_precedents_is_met(spark):
    # Place 1 jumped from 1 to 50 new cases a day. Place 2 has the same daily growth that place 1 had two weeks ago.
    cutoff_date = forecast.LAST_TRAINING_DAY
    count_fns = {
        1: lambda offset: 9000 + offset + 49 * max(offset + 14, 0),
        2: lambda offset: 9000 + offset,
    }
    reports = [
        {
            "place_id": place_id,
            "report_date": cutoff_date + timedelta(offset),
            "confirmed": count_fns[place_id](offset),
        }
        for place_id, start_offset in ((1, -27), (2, -13))
        for offset in range(start_offset, 1)
    ]
    for min_precedents, expected_increase in ((1, 14 * 50), (2, 14)):
        config = forecast.ForecastConfig(min_precedents=min_precedents)
        forecast_df = forecast.forecast_cases(
            table(spark, "global_reports", reports), model=config
        )
        assert rows(forecast_df, "place_id", "forecast")[-1] == (
            2,
            9000 + expected_increase,
        )

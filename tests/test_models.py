import itertools
from statistics import mean

import pytest

from ditchbook import sql
from ditchbook.plans.models import (
    TRAINING_CUTOFF,
    learn_parcel_matcher,
    predict_schedule_change,
)
from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_rows,
    collect_row_counts,
    day,
    collect_rows,
    schedule,
    sql_rows,
)


@pytest.mark.parametrize(("scale", "accuracy"), [(0.01, 0.85), (0.1, 0.9)])
def test_matcher_meets_accuracy_threshold_on_holdout_set(
    spark, supplied, scale, accuracy
):
    labels = dict(
        sql_rows(supplied(scale), "SELECT review_id, is_match FROM parcel_reviews")
    )
    scored = collect_rows(learn_parcel_matcher(spark, supplied(scale)))
    is_correct = [
        row[4] == labels[row[0]] for row in scored if labels[row[0]] is not None
    ]
    assert mean(is_correct) >= accuracy


def test_matcher_scores_all_holdout_reviews_without_label_leakage(spark, data):
    inputs = generate_edge_case_tables(seed=3)
    reviews = inputs["parcel_reviews"]
    holdout = [row for row in reviews if row[3] is None or row[4] >= TRAINING_CUTOFF]
    scored = collect_rows(learn_parcel_matcher(spark, data(**inputs)))
    assert sorted(row[:3] for row in scored) == [row[:3] for row in holdout]
    assert all(
        0 <= score <= 1 and prediction == (score >= 0.5)
        for *_, score, prediction in scored
    )
    assert len({row[1:] for row in scored}) == len({row[1:3] for row in scored})

    masked = [(*row[:3], None, row[4]) if row in holdout else row for row in reviews]
    assert_rows(
        learn_parcel_matcher(spark, data(**inputs | {"parcel_reviews": masked})), scored
    )


@pytest.mark.parametrize("verdicts", [[], [True] * 5])
def test_matcher_handles_empty_or_single_class_training_set(spark, data, verdicts):
    reviews = [
        (key, "1", 1, label, day(0)) for key, label in enumerate([None, *verdicts])
    ]
    [(*_, score, _)] = collect_rows(
        learn_parcel_matcher(spark, data(parcel_reviews=reviews))
    )
    assert 0.5 < score < 1 if verdicts else score == 0.5


@pytest.mark.parametrize(("scale", "chance"), [(0.01, 0.62), (0.1, 0.72)])
def test_schedule_change_model_meets_auc_threshold(spark, supplied, scale, chance):
    scored = collect_rows(predict_schedule_change(spark, supplied(scale)))
    changed, unchanged = (
        [row[4] for row in scored if row[3] == label] for label in (True, False)
    )
    u_statistic = sum(
        (a > b) + (a == b) / 2 for a, b in itertools.product(changed, unchanged)
    )
    assert u_statistic / len(changed) / len(unchanged) >= chance


def test_schedule_change_model_scores_all_holdout_rows_deterministically(
    spark, awkward
):
    expected = sql_rows(
        awkward,
        f"""SELECT seq, request_key, fetched_at, joined_count + left_count + respelled_count > 0
            FROM ({sql.build_statement("schedule_churn")}) WHERE fetched_at >= '{TRAINING_CUTOFF}'""",
    )
    scored_df = predict_schedule_change(spark, awkward)
    in_range_df = scored_df.filter("change_probability BETWEEN 0 AND 1")
    assert_rows(in_range_df.drop("change_probability"), expected)
    assert collect_row_counts(
        predict_schedule_change(spark, awkward)
    ) == collect_row_counts(scored_df)


def test_schedule_change_score_has_no_leakage_from_current_or_future_responses(
    spark, data
):
    history = [
        row
        for row in generate_edge_case_tables(seed=3)["schedule_responses"]
        if row[4] < day(36)
    ]

    def predict_probability(*responses):
        scored_df = predict_schedule_change(
            spark, data(schedule_responses=[*history, *responses])
        )
        [(probability,)] = collect_rows(
            scored_df.filter("seq = 1").select("change_probability")
        )
        return probability

    large_schedule = schedule(7, *[(member_id, "new") for member_id in range(50)])
    assert predict_probability((1, "7", 404, None, day(37))) == predict_probability(
        (1, "7", 200, large_schedule, day(37)), (2, "7", 404, None, day(37))
    )

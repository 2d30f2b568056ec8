"""Holdout validation on the last week computes shared intermediate results only once."""

from wardgrid.operators.groups import Groups
from wardgrid.plans.safety.validation import predict_holdout


def test_training_and_scoring_share_history_group_counts(spark, town, monkeypatch):
    original_of, calls = Groups.of, []
    monkeypatch.setattr(
        Groups, "of", lambda df, keys: calls.append(keys) or original_of(df, keys)
    )
    predictions_df = predict_holdout(spark, town, boosting_rounds=1)
    assert calls == [["grid_id"]]
    assert not predictions_df.filter(
        "prediction IS NOT NULL AND baseline IS NOT NULL"
    ).isEmpty()

"""Out-of-time validation of the safety models.

The random splits used in training share cells and weeks between the train and test sets, which
inflates scores. Here each district's last week is held out of both the features and the training.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardgrid.functions.codes import district_code_of
from wardgrid.functions.columns import explode_rows
from wardgrid.functions.times import as_date, format_day
from wardgrid.operators.joins import join_lookup, prepare_hash_join
from wardgrid.operators.staging import stage
from wardgrid.plans.safety.features import (
    SLOT_KEYS,
    TARGETS,
    split_history,
    add_history_features,
)
from wardgrid.plans.safety.models import (
    BOOSTING_ROUNDS,
    compare_families,
    label_of,
    predict_targets,
)
from wardgrid.session import run_concurrently
from wardgrid.sources.reading import DataSource, Sources, read
from wardgrid.sources.tables import LABELLED_HOURS

HELD_OUT_DAYS = 7


def predict_holdout(
    spark: SparkSession, data: DataSource, boosting_rounds: int = BOOSTING_ROUNDS
) -> DataFrame:
    """Return the label, model prediction and baseline for each holdout row and target.

    The baseline is the cell's mean label over the training period, falling back to the district's.
    The prediction is null if the row matches no history or its district has too few rows to train
    a model.
    """
    labelled_df = read(spark, data, LABELLED_HOURS).withColumn(
        "gu_cd", district_code_of()
    )
    cutoff_day = format_day(F.date_sub(F.max(as_date("stdr_de")), HELD_OUT_DAYS)).alias(
        "past_de"
    )
    with_cutoff_df = join_lookup(
        labelled_df, labelled_df.groupBy("gu_cd").agg(cutoff_day), ["gu_cd"]
    )
    train_df = with_cutoff_df.filter("stdr_de <= past_de")
    holdout_df = with_cutoff_df.filter("stdr_de > past_de")
    train_sources = Sources.of(data).with_frames(labelled_hours=train_df)
    history_split = split_history(spark, train_sources)
    (models, _), features_df = run_concurrently(
        spark,
        lambda: compare_families(spark, train_sources, boosting_rounds, history_split),
        lambda: add_history_features(
            history_split, holdout_df.select(*SLOT_KEYS).distinct()
        ),
    )
    match_levels = explode_rows(
        {"target": target.name, "match_level": F.col(f"{target.name}.match_level")}
        for target in TARGETS
    )
    labels = explode_rows(
        {"target": target.name, "label": label_of(target)} for target in TARGETS
    )
    train_labels_df = train_df.select("gu_cd", "grid_id", labels)
    cell_keys = ["grid_id", "target"]
    prediction_keys = [*SLOT_KEYS, "target"]
    label_aggs = F.sum("label").alias("total"), F.count("label").alias("n")
    label_totals_df, predictions_df = run_concurrently(
        spark,
        lambda: stage(train_labels_df.groupBy("gu_cd", *cell_keys).agg(*label_aggs)),
        lambda: stage(
            predict_targets(features_df, models).select(*prediction_keys, "prediction")
        ),
    )
    mean_label = F.try_divide(F.sum("total"), F.sum("n"))
    cell_means_df = label_totals_df.groupBy(*cell_keys).agg(
        mean_label.alias("cell_mean")
    )
    district_means_df = label_totals_df.groupBy("gu_cd", "target").agg(
        mean_label.alias("district_mean")
    )
    estimates_df = (
        join_lookup(
            features_df.select(*SLOT_KEYS, match_levels),
            district_means_df,
            ["gu_cd", "target"],
            "left",
        )
        .join(prepare_hash_join(cell_means_df, cell_keys), cell_keys, "left")
        .join(
            prepare_hash_join(predictions_df, prediction_keys), prediction_keys, "left"
        )
        .withColumn("baseline", F.coalesce("cell_mean", "district_mean"))
        .select(*SLOT_KEYS, "target", "baseline", "match_level", "prediction")
    )
    return join_lookup(
        holdout_df.select(*SLOT_KEYS, "stdr_de", labels), estimates_df, prediction_keys
    ).select(
        *("gu_cd", "target", "stdr_de", "stdr_tm", "grid_id"),
        *("label", "baseline", "match_level", "prediction"),
    )


def compute_prediction_errors(predictions_df: DataFrame) -> DataFrame:
    """Compute model and baseline RMSE per district and target, over rows with a prediction."""
    rmse_aggs = (
        F.sqrt(F.avg((F.col(estimate_col) - F.col("label")) ** 2)).alias(
            f"{estimate_col}_rmse"
        )
        for estimate_col in ("prediction", "baseline")
    )
    scored_df = predictions_df.filter("prediction IS NOT NULL")
    return scored_df.groupBy("gu_cd", "target").agg(
        F.count("*").alias("row_cnt"), *rmse_aggs
    )

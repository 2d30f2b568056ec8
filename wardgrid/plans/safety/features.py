"""Feature engineering for the safety models, based on the labelled cell-hours.

Each labelled row is first enriched with aggregates over its cell. Each district's date range is
then split at its midpoint. Training uses labels from the later half and features from the earlier
half; scoring uses features from the later half. Features fall back to the most specific history
available: same cell, hour and weekday; same cell and hour; same cell and weekday; same cell; and
finally the neighbourhood.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardgrid.functions.codes import district_code_of
from wardgrid.functions.periods import SCORING_DAY, parse_day
from wardgrid.functions.times import as_date, format_day, explode_hours
from wardgrid.operators.fallback import FeatureSet, compute_fallback_means
from wardgrid.operators.groups import Groups, add_group_aggregates
from wardgrid.operators.joins import join_lookup, measure
from wardgrid.operators.parts import Aggregate
from wardgrid.session import run_concurrently
from wardgrid.sources.reading import DataSource, read, read_cells
from wardgrid.sources.tables import LABELLED_HOURS


@dataclass(frozen=True)
class Target(FeatureSet):
    """A prediction target of the safety models. `label` is the name of its label column."""

    name: str
    label: str


HAZARD = Target(
    name="hazard",
    label="hazard_score",
    features=(
        "tm_hazard_mean",
        "day_hazard_mean",
        "hd_hazard_mean",
        "apt_hazard_mean",
        "grid_hazard_mean",
    ),
    probe="apt_hazard_mean",
)
WEAK = Target(
    name="weak",
    label="weak_score",
    features=("tm_weak_mean", "day_weak_mean", "grid_weak_mean", "grid_weak_max"),
    probe="grid_weak_mean",
)
TARGETS = (HAZARD, WEAK)

# Location and time keys for feature lookups.
SLOT_KEYS = ("gu_cd", "admd_cd", "grid_id", "stdr_tm", "day_nm")
# Keys used to match a row to history, in addition to its cell, for match levels 1 to 4.
MATCH_LEVELS = (("stdr_tm", "day_nm"), ("stdr_tm",), ("day_nm",), ())
# Fill value for features that are null in the matched history.
MISSING_VALUE = -1.0
_HAZARD_MEAN = Aggregate("avg", HAZARD.label)
_WEAK_MEAN = Aggregate("avg", WEAK.label)
# Aggregates added to each labelled row, keyed by their grouping columns within the cell.
CELL_STATISTICS = {
    ("hd_val",): {"hd_hazard_mean": _HAZARD_MEAN},
    ("atp_val",): {"apt_hazard_mean": _HAZARD_MEAN},
    ("day_nm",): {"day_hazard_mean": _HAZARD_MEAN, "day_weak_mean": _WEAK_MEAN},
    ("stdr_tm",): {"tm_hazard_mean": _HAZARD_MEAN, "tm_weak_mean": _WEAK_MEAN},
    (): {
        "grid_hazard_mean": _HAZARD_MEAN,
        "grid_weak_mean": _WEAK_MEAN,
        "grid_weak_max": Aggregate("max", WEAK.label),
    },
}


class HistorySplit(NamedTuple):
    """Labelled rows flagged with `is_later`, and their per-cell group sizes."""

    rows: DataFrame
    cells: Groups

    def later(self) -> DataFrame:
        """Return the later half's rows, with cell aggregates computed over both halves."""
        df = self.rows.drop("stdr_de", "split_de")
        return add_group_aggregates(df, self.cells, CELL_STATISTICS).filter("is_later")


def cell_history_features(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return labelled rows with per-cell label aggregates: overall, by hour, weekday and weather."""
    labelled_df = read(spark, data, LABELLED_HOURS)
    features_df = add_group_aggregates(
        labelled_df, Groups.of(labelled_df, ["grid_id"]), CELL_STATISTICS
    )
    return features_df.select(
        "stdr_de", "stdr_tm", "grid_id", *HAZARD.features, *WEAK.features
    )


def hazard_training_features(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return the later half's hazard labels with features from the earlier half."""
    return _build_training_features(spark, data, HAZARD)


def weak_training_features(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return the later half's exposure labels with features from the earlier half."""
    return _build_training_features(spark, data, WEAK)


def hazard_scoring_features(
    spark: SparkSession, data: DataSource, run_day: str = SCORING_DAY
) -> DataFrame:
    """Return the hazard model's features for every cell and hour of the run day."""
    return _build_scoring_features(spark, data, run_day, HAZARD)


def weak_scoring_features(
    spark: SparkSession, data: DataSource, run_day: str = SCORING_DAY
) -> DataFrame:
    """Return the exposure model's features for every cell and hour of the run day."""
    return _build_scoring_features(spark, data, run_day, WEAK)


def build_training_rows(
    history_split: HistorySplit, targets: Sequence[Target] = TARGETS
) -> DataFrame:
    """Return the later half with each target's label and feature struct (null if unmatched)."""
    df, cell_groups = history_split
    df = df.withColumn("is_history", ~F.col("is_later"))
    return _compute_fallback_features(
        df, cell_groups, targets, ["stdr_de", *(target.label for target in targets)]
    )


def build_scoring_rows(
    spark: SparkSession,
    data: DataSource,
    run_day: str,
    targets: Sequence[Target] = TARGETS,
) -> DataFrame:
    """Return each cell-hour of `run_day` with a feature struct per target (null if unmatched)."""
    slots_df = read_cells(spark, data).select(
        *("grid_id", "admd_cd", "gu_cd"),
        explode_hours().alias("stdr_tm"),
        F.lit(parse_day(run_day).weekday()).alias("day_nm"),
    )
    return add_history_features(split_history(spark, data), slots_df, targets)


def add_history_features(
    history_split: HistorySplit,
    slots_df: DataFrame,
    targets: Sequence[Target] = TARGETS,
) -> DataFrame:
    """Add each target's features, computed from the later half, to distinct `SLOT_KEYS` rows."""
    labelled_df, cell_groups = history_split
    # The earlier half gets a null `is_history`: it is neither matched against nor returned, but
    # still contributes to the cell aggregates.
    history_df = labelled_df.withColumn("is_history", F.when(F.col("is_later"), True))
    query_df = slots_df.withColumn("is_history", F.lit(False))
    return _compute_fallback_features(
        history_df.unionByName(query_df, allowMissingColumns=True), cell_groups, targets
    )


def feature_values(target: Target) -> list[Column]:
    """Return the columns of a target's feature struct, with nulls replaced by `MISSING_VALUE`."""
    return [
        F.coalesce(f"{target.name}.{name}", F.lit(MISSING_VALUE)).alias(name)
        for name in target.features
    ]


def _build_training_features(
    spark: SparkSession, data: DataSource, target: Target
) -> DataFrame:
    training_df = build_training_rows(split_history(spark, data), [target])
    return _flatten_features(
        training_df, target, ["gu_cd", "stdr_de", "stdr_tm", "grid_id", target.label]
    )


def _build_scoring_features(
    spark: SparkSession, data: DataSource, run_day: str, target: Target
) -> DataFrame:
    scoring_df = build_scoring_rows(spark, data, run_day, [target])
    return _flatten_features(
        scoring_df, target, ["grid_id", "stdr_tm", "admd_cd", "gu_cd"]
    )


def _flatten_features(df: DataFrame, target: Target, columns: list[str]) -> DataFrame:
    matched_df = df.filter(F.isnotnull(target.name))
    return matched_df.select(
        *columns, f"{target.name}.match_level", *feature_values(target)
    )


def split_history(spark: SparkSession, data: DataSource) -> HistorySplit:
    """Split the labelled rows at the midpoint of each district's date range."""
    labelled_df = read(spark, data, LABELLED_HOURS).withColumn(
        "gu_cd", district_code_of()
    )
    min_date = F.min(as_date("stdr_de"))
    max_date = F.max(as_date("stdr_de"))
    midpoint = F.date_add(
        min_date, F.floor(F.datediff(max_date, min_date) / 2).cast("int")
    )
    cell_groups, midpoints = run_concurrently(
        spark,
        lambda: Groups.of(labelled_df, ["grid_id"]),
        lambda: measure(
            labelled_df.groupBy("gu_cd").agg(format_day(midpoint).alias("split_de"))
        ),
    )
    split_df = join_lookup(labelled_df, midpoints, ["gu_cd"]).withColumn(
        "is_later", F.col("stdr_de") >= F.col("split_de")
    )
    return HistorySplit(split_df, cell_groups)


def _compute_fallback_features(
    df: DataFrame,
    cell_groups: Groups,
    targets: Sequence[Target],
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    input_cols = [
        *(key for keys in CELL_STATISTICS for key in keys),
        HAZARD.label,
        WEAK.label,
    ]
    return compute_fallback_means(
        df.select(
            *dict.fromkeys([*SLOT_KEYS, *passthrough_cols, *input_cols, "is_history"])
        ),
        cell_groups,
        levels=[("gu_cd", *keys) for keys in MATCH_LEVELS],
        area="admd_cd",
        feature_sets={target.name: target for target in targets},
        statistics=CELL_STATISTICS,
        carried=[*SLOT_KEYS, *passthrough_cols],
    )

"""Historical mean lookups with hierarchical fallback from fine to coarse grouping keys."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardgrid.functions.columns import alias_columns
from wardgrid.operators.groups import Groups, join_group_aggregates
from wardgrid.operators.joins import join_lookup
from wardgrid.operators.parts import (
    Aggregate,
    Aggregates,
    aggregated,
    argsort_by_keys,
    factorize_keys,
)
from wardgrid.operators.staging import stage
from wardgrid.session import MAX_GROUP_ROWS

# Partial aggregates used to compute area-level means, and their SQL types.
TOTAL_TYPES = {"sum": "double", "count": "bigint"}


@dataclass(frozen=True)
class FeatureSet:
    """Features that are all taken from the first level at which `probe` is not null."""

    features: tuple[str, ...]
    probe: str

    def at(self, level: int) -> Column:
        """Return a struct of the level number and its means, or null if the level has no match."""
        means = (F.col(f"{name}_{level}").alias(name) for name in self.features)
        has_match = F.isnotnull(f"{self.probe}_{level}")
        return F.when(has_match, F.struct(F.lit(level).alias("match_level"), *means))

    def finest(
        self,
        history: pa.Table,
        levels: Sequence[tuple[pa.Array, pa.Array]],
        target_mask: pa.Array,
    ) -> pa.Array:
        """Return the `at` struct of the finest matching level for each row in `target_mask`.

        `levels` holds the group ids and sort indices of each level.
        """
        means = {name: [] for name in self.features}
        for group_ids, sort_indices in levels:
            sorted_history = history.select(list(means)).take(sort_indices)
            sorted_ids = group_ids.take(sort_indices)
            target_ids = group_ids.filter(target_mask)
            for name in means:
                means[name].append(
                    Aggregate("avg", name)
                    .by_part(sorted_history, sorted_ids)
                    .take(target_ids)
                )
        probe_means = enumerate(means[self.probe])
        level_idx = pc.coalesce(
            *(pc.if_else(mean.is_valid(), i, None) for i, mean in probe_means)
        )
        fields = [
            pc.add(level_idx, 1).cast(pa.int32()),
            *(pc.choose(level_idx, *means[n]) for n in means),
        ]
        return pa.StructArray.from_arrays(
            fields, ["match_level", *means], mask=level_idx.is_null()
        )


def compute_fallback_means(
    df: DataFrame,
    groups: Groups,
    levels: Sequence[tuple[str, ...]],
    area: str,
    feature_sets: Mapping[str, FeatureSet],
    statistics: Aggregates | None = None,
    carried: Sequence[str] | None = None,
) -> DataFrame:
    """Return the rows where `is_history` is false, with feature means from those where it is true.

    `levels` lists the subgroup keys to match on within a group, from fine to coarse; the final
    fallback is the whole `area`. Each feature set becomes a struct of its means and their 1-based
    `match_level`. The struct is null if even the area has no history.

    Features can be `statistics` over all rows of a group, which are computed in the same pass.
    `carried` lists the passthrough columns and must include `area`. It defaults to all columns
    except `is_history` and the features.
    """
    keys, statistics = groups.keys, statistics or {}
    features = [
        name for feature_set in feature_sets.values() for name in feature_set.features
    ]
    carried = list(carried or df.drop("is_history", *features).columns)
    agg_specs = [(name, func) for name in features for func in TOTAL_TYPES]
    area_level = len(levels) + 1

    def match_regular_groups(table: pa.Table) -> pa.Table:
        table = aggregated(table, keys, statistics)
        is_history = table["is_history"].combine_chunks()
        values = {
            n: pc.if_else(is_history, table[n].cast(pa.float64()), None)
            for n in features
        }
        history = pa.table(values)
        target_mask = pc.invert(is_history)
        sort_indices, groupings = argsort_by_keys(table, ()), {}
        for subkeys in sorted(levels, key=len):
            if subkeys:
                sort_indices = sort_indices.take(
                    argsort_by_keys(
                        table.select(list(subkeys)).take(sort_indices), subkeys
                    )
                )
            groupings[subkeys] = factorize_keys(table, [*keys, *subkeys]), sort_indices
        groupings = [groupings[subkeys] for subkeys in levels]
        targets = table.select(carried).filter(target_mask)
        for name, feature_set in feature_sets.items():
            targets = targets.append_column(
                name, feature_set.finest(history, groupings, target_mask)
            )
        by_area = history.append_column(area, table[area]).group_by(
            area, use_threads=False
        )
        partials = by_area.aggregate(agg_specs)
        area_totals = pa.table(
            {
                area: partials[area],
                "_totals": partials.drop_columns(area).to_struct_array(),
            }
        )
        return pa.concat_tables([targets, area_totals], promote_options="default")

    def match_hot_groups(hot_df: DataFrame) -> DataFrame:
        hot_df = (
            stage(join_group_aggregates(hot_df, keys, statistics))
            if statistics
            else hot_df
        )
        hot_df = hot_df.withColumns(
            {name: F.when(F.col("is_history"), F.col(name)) for name in features}
        )
        level_aggregates = {
            subkeys: {f"{name}_{level}": Aggregate("avg", name) for name in features}
            for level, subkeys in enumerate(levels, 1)
        }
        finest_matches = {
            n: F.coalesce(*map(s.at, range(1, area_level)))
            for n, s in feature_sets.items()
        }
        targets = join_group_aggregates(hot_df, keys, level_aggregates).filter(
            "NOT is_history"
        )
        partials = (
            F.expr(f"{func}(double({name})) AS {name}_{func}")
            for name, func in agg_specs
        )
        area_totals = hot_df.groupBy(area).agg(F.struct(*partials).alias("_totals"))
        return targets.select(*carried, *alias_columns(finest_matches)).unionByName(
            area_totals, True
        )

    struct_fields = {
        name: [
            "match_level:int",
            *(f"{feature}:double" for feature in feature_set.features),
        ]
        for name, feature_set in feature_sets.items()
    } | {"_totals": [f"{name}_{func}:{TOTAL_TYPES[func]}" for name, func in agg_specs]}
    null_structs = {
        name: F.lit(None).cast(f"struct<{','.join(fields)}>")
        for name, fields in struct_fields.items()
    }
    regular_df, hot_df = groups.split(df, MAX_GROUP_ROWS.of(df.sparkSession))
    matched = groups.map_whole(
        regular_df,
        match_regular_groups,
        df.select(*carried, *alias_columns(null_structs)).schema,
    )
    if hot_df is not None:
        matched = matched.unionByName(match_hot_groups(hot_df))
    matched = stage(matched, "rows matched with history")
    mean_exprs = {
        f"{name}_{area_level}": F.try_divide(
            *(F.sum(f"_totals.{name}_{func}") for func in TOTAL_TYPES)
        )
        for name in features
    }
    area_means = (
        matched.filter("_totals IS NOT NULL")
        .groupBy(area)
        .agg(*alias_columns(mean_exprs))
    )
    fallback_exprs = {
        name: F.coalesce(name, feature_set.at(area_level))
        for name, feature_set in feature_sets.items()
    }
    return (
        join_lookup(
            matched.filter("_totals IS NULL").drop("_totals"),
            area_means,
            [area],
            "left",
        )
        .withColumns(fallback_exprs)
        .drop(*mean_exprs)
    )


def compute_level_means(
    history: DataFrame,
    levels: Sequence[Sequence[str]],
    feature_sets: Mapping[str, FeatureSet],
) -> DataFrame:
    """Compute feature means with one grouping set per level. Keys not in a level are null.

    The `means` column has one struct per feature set, as in `compute_fallback_means`.
    """
    keys = list(dict.fromkeys(key for level in levels for key in level))
    grouping_ids = [
        sum(1 << bit for bit, key in enumerate(keys[::-1]) if key not in level_keys)
        for level_keys in levels
    ]
    level = F.array_position(F.lit(grouping_ids), F.grouping_id().cast("int")).cast(
        "int"
    )
    mean_exprs = (
        F.avg(name).alias(name)
        for feature_set in feature_sets.values()
        for name in feature_set.features
    )
    structs = {
        name: F.when(
            F.isnotnull(feature_set.probe),
            F.struct("match_level", *feature_set.features),
        )
        for name, feature_set in feature_sets.items()
    }
    return (
        history.groupingSets(list(map(list, levels)), *keys)
        .agg(level.alias("match_level"), *mean_exprs)
        .select(*keys, "match_level", F.struct(*alias_columns(structs)).alias("means"))
    )

"""Mix sources to target weights using Pareto order sampling (Rosén, 1997)."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardgrid.llm.frames import save, unwrap_row, text_or_empty, wrap_row
from wardgrid.operators.joins import Lookup, join_lookup, measure
from wardgrid.operators.ranking import add_row_numbers

# A mapping from source name to weight, or a sequence of weights assigned round-robin.
Weights = Mapping[str | None, float] | Sequence[float]
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_copies: int = 3,
    size_exponent: float = 0.5,
    seed: int = 0,
) -> DataFrame:
    """Add each document's `size` in words, its source's `source_size` and `target`, and `copies`.

    The word budget, `share` of the corpus, is split among the sources by weight. Each target is
    capped at `max_copies` times its source's size, and the excess is redistributed to the other
    sources. A sequence of weights is assigned round-robin to the sources in code point order, with
    the null source last. A source missing from a mapping has weight 0.

    Every document first gets a guaranteed number of copies: its source's target divided by the
    source's size, rounded down. One extra copy goes to a sample whose word count is fixed at the
    remainder of the target. A document's inclusion probability grows with its size to the power
    `size_exponent`: 0 samples uniformly, and 1 samples in proportion to size. Each source ends up
    within half a document of its target.

    Documents without words get only the guaranteed copies. Sampling depends only on `doc_id`,
    `text` and `seed`, so it is deterministic, and duplicate rows tie and are included or excluded
    together.
    """
    word_count = F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("bigint")
    sample_hash = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), "doc_id", text_or_empty()), 12
    )
    wrapped_df = wrap_row(
        docs,
        source=F.struct(
            F.isnull("source").alias("unknown"), text_or_empty("source").alias("name")
        ),
        size=word_count,
        draw=(sample_hash + 0.5) / 2.0**52,
    )
    # Use integer weights so that their sums do not depend on row order.
    sampling_weight = F.ceil(F.pow("size", size_exponent) * 1024).cast("decimal(18, 0)")
    wrapped_df = wrapped_df.withColumn("appeal", sampling_weight)
    doc_stats = save(wrapped_df.drop("row"))
    sources = measure(
        _allocate_targets(
            _aggregate_source_totals(doc_stats), weights, share, max_copies
        )
    )
    cutoffs = _compute_rank_cutoffs(
        _with_pareto_rank(doc_stats, sources).filter("size > 0 AND rest > 0")
    )
    plan_df = _with_pareto_rank(
        wrapped_df, measure(sources.rows.join(cutoffs, "source", "left"))
    )
    is_sampled = F.coalesce(
        (F.col("size") > 0) & (F.col("rank") <= F.col("cut")), F.lit(False)
    )
    return unwrap_row(
        plan_df,
        size=F.col("size"),
        source_size=F.col("source_size"),
        target=F.col("target"),
        copies=(F.col("certain") + is_sampled.cast("int")).cast("int"),
    )


def mix_sources(docs: DataFrame, weights: Weights, **options: float) -> DataFrame:
    """Return each row of `docs` repeated by the number of `copies` that `plan_mix` assigns it."""
    input_cols = {name: F.col(name) for name in ("doc_id", "text", "source")}
    plan_df = plan_mix(wrap_row(docs, **input_cols), weights, **options)
    return unwrap_row(
        plan_df.select("row", F.explode(F.array_repeat(F.lit(0), "copies")))
    )


def _aggregate_source_totals(doc_stats: DataFrame) -> DataFrame:
    return doc_stats.groupBy("source").agg(
        F.count("*").alias("documents"),
        F.sum("size").alias("source_size"),
        F.sum(F.col("appeal") * F.col("size")).cast("double").alias("total_appeal"),
    )


def _allocate_targets(
    totals: DataFrame, weights: Weights, share: float, max_copies: int
) -> DataFrame:
    """Add each source's `target`, guaranteed copies (`certain`) and remaining words (`rest`).

    Uses water-filling: each target is the source's weight times a common scale, up to its cap.
    The scale is raised until no additional source is capped. This takes only a few aggregations
    and never collects the sources to the driver.
    """
    sources = add_row_numbers(totals, ["source"], "turn").withColumns(
        {"weight": _source_weight(weights), "cap": F.col("source_size") * max_copies}
    )
    scale, prev_capped_count = 0.0, -1
    while True:
        is_capped = (F.col("weight") > 0) & (F.col("cap") <= F.col("weight") * scale)
        stats = sources.agg(
            F.sum("source_size").alias("words"),
            F.count_if(is_capped).alias("capped"),
            F.sum(F.when(is_capped, F.col("cap")).otherwise(0)).alias("placed"),
            F.sum(F.when(~is_capped, F.col("weight").cast("decimal(28, 12)"))).alias(
                "open_weight"
            ),
        ).first()
        if stats.capped <= prev_capped_count or not stats.open_weight:
            break
        scale = (share * stats.words - stats.placed) / float(stats.open_weight)
        prev_capped_count = stats.capped
    return (
        sources.withColumn(
            "target", F.least(F.col("cap").cast("double"), F.col("weight") * scale)
        )
        .withColumn(
            "certain",
            F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)),
        )
        .withColumn("rest", F.col("target") - F.col("certain") * F.col("source_size"))
        .drop("turn", "weight", "cap")
    )


def _source_weight(weights: Weights) -> Column:
    is_mapping = isinstance(weights, Mapping)
    values = [float(weight) for weight in (weights.values() if is_mapping else weights)]
    if not values or min(values) < 0:
        raise ValueError(f"Expected one or more weights of at least 0, not {weights}")
    if not is_mapping:
        return F.get(F.lit(values), ((F.col("turn") - 1) % len(values)).cast("int"))
    keys = F.array(
        *(F.struct(F.lit(name is None), F.lit(name or "")) for name in weights)
    )
    keys = keys.cast("array<struct<unknown boolean, name string>>")
    return F.get(
        F.lit([0.0, *values]), F.array_position(keys, F.col("source")).cast("int")
    )


def _with_pareto_rank(df: DataFrame, sources: Lookup) -> DataFrame:
    """Add the Pareto `rank`: random odds divided by inclusion odds, mapped into [0, 1].

    Inclusion probabilities are scaled so that the expected word count equals the source's `rest`.
    A probability of 1 gives rank 0.
    """
    uniform_draw = F.col("draw")
    scale = F.try_divide("rest", "total_appeal")
    inclusion_prob = F.least(F.lit(1.0), F.col("appeal").cast("double") * scale)
    numerator = uniform_draw * (1 - inclusion_prob)
    rank = F.try_divide(numerator, numerator + (1 - uniform_draw) * inclusion_prob)
    return join_lookup(df, sources, ["source"]).withColumn("rank", rank)


def _compute_rank_cutoffs(ranked_df: DataFrame) -> DataFrame:
    """Return the rank per source at which the cumulative word count is closest to `rest`.

    To avoid sorting all n documents of a source in one task, a histogram of √n bins locates the
    bin where the cumulative count reaches `rest`, and only that bin's documents are sorted.
    """

    def sum_preceding_words(order_col: str) -> Column:
        return F.sum("words").over(
            Window.partitionBy("source").orderBy(order_col)
        ) - F.col("words")

    binned_df = ranked_df.withColumn(
        "bin", F.floor(F.col("rank") * F.sqrt("documents"))
    )
    bin_window = Window.partitionBy("source").orderBy("bin")
    cutoff_bins = (
        binned_df.groupBy("source", "rest", "bin")
        .agg(F.sum("size").alias("words"), F.max("rank").alias("highest"))
        .withColumns(
            {
                "taken": sum_preceding_words("bin"),
                "below": F.lag("highest").over(bin_window),
            }
        )
        .filter("taken < rest AND rest <= taken + words")
        .select("source", "bin", "taken", "below")
    )
    reduces_error = F.col("taken") + sum_preceding_words("rank") + F.col(
        "words"
    ) / 2 <= F.col("rest")
    return (
        join_lookup(binned_df, measure(cutoff_bins), ["source", "bin"])
        .groupBy("source", "rest", "taken", "below", "rank")
        .agg(F.sum("size").alias("words"))
        .withColumn(
            "cut", F.when(reduces_error, F.col("rank")).otherwise(F.col("below"))
        )
        .groupBy("source")
        .agg(F.max("cut").alias("cut"))
    )

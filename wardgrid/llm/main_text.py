"""Main text extraction from web pages using a decision tree over blocks (Kohlschütter et al., 2010).

Features are the word count and link density of a block and its neighbours: adjacent blocks, blocks
in the same container, and blocks between it and the container with the most non-link words. The
tree is trained with Spark ML and applied as a column expression, so pages are never exploded into
blocks or shuffled.
"""

import random
import re
import tomllib
from collections.abc import Iterator
from importlib.resources import files

import pyarrow as pa
from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardgrid.llm.frames import (
    unwrap_row,
    use_small_arrow_batches,
    text_or_empty,
    wrap_row,
)
from wardgrid.llm.html_blocks import extract_block_features
from wardgrid.operators.staging import stage

# Prefix that marks each main text block in a labelled page.
MAIN_BLOCK_MARKER = "¶"


def extract_main_text(
    pages: DataFrame, tree: DecisionTreeClassificationModel | None = None
) -> DataFrame:
    """Add a `text` column with the main blocks of the full `html`, joined in order by blank lines.

    Character references are decoded, and whitespace within a block is collapsed to single spaces.
    A page that is null, empty or has no main block yields an empty string. Duplicate rows get the
    same result. If `tree` is not given, one is trained on the output of `generate_example_pages`.

    Count-based features cannot detect a boilerplate notice placed among the article's paragraphs,
    and may misclassify a long comment or sidebar as the main text when the article is short.
    """
    tree = tree or train_block_tree(
        extract_labelled_blocks(generate_example_pages(pages.sparkSession))
    )
    rules = tree.toDebugString.splitlines()[1:]
    main_blocks = F.expr(f"filter(blocks, block -> {_tree_to_sql(iter(rules))})")
    return unwrap_row(
        wrap_row(pages, blocks=_blocks(pages)),
        text=F.array_join(main_blocks.text, "\n\n"),
    )


def generate_example_pages(
    spark: SparkSession, count: int = 2000, seed: int = 3
) -> DataFrame:
    """Generate synthetic labelled pages in common layouts, as a DataFrame with an `html` column."""
    layouts_toml = (
        files("wardgrid.llm").joinpath("page_layouts.toml").read_text(encoding="utf-8")
    )
    templates = tomllib.loads(layouts_toml)
    rng = random.Random(seed)
    pages = pa.table(
        {"html": [_render_template("page", templates, rng) for _ in range(count)]}
    )
    return spark.createDataFrame(pages).coalesce(1)


def _render_template(
    name: str, templates: dict[str, list[str]], rng: random.Random
) -> str:
    """Render a template with random sub-templates and log-uniform repeat and word counts."""

    def repeat(text: str, min_count: str, max_count: str) -> str:
        low, high = int(min_count) + 1, int(max_count) + 2
        return text * (int(low * (high / low) ** rng.random()) - 1)

    html = rng.choice(templates[name])
    html = re.sub(r"\[(.*?)\](\d+)-(\d+)", lambda match: repeat(*match.groups()), html)
    html = re.sub(
        r"\{(\d+)-(\d+)\}", lambda match: repeat("word ", *match.groups()), html
    )
    return re.sub(
        r"\$(\w+)", lambda match: _render_template(match[1], templates, rng), html
    )


def extract_labelled_blocks(pages: DataFrame) -> DataFrame:
    """Return `text`, `features` and `label` for each block of pages with marked main blocks."""
    blocks = pages.select(_blocks(pages).alias("blocks")).select(F.inline("blocks"))
    return blocks.withColumn(
        "label", F.col("text").startswith(MAIN_BLOCK_MARKER).cast("double")
    )


def train_block_tree(
    blocks: DataFrame, max_depth: int = 14
) -> DecisionTreeClassificationModel:
    """Train the main text vs. boilerplate classifier. Each leaf covers at least 0.02% of blocks."""
    classifier = DecisionTreeClassifier(
        maxDepth=max_depth,
        maxBins=128,
        minWeightFractionPerNode=0.0002,
        impurity="entropy",
        seed=0,
    )
    return classifier.fit(
        stage(blocks.select("label", array_to_vector("features").alias("features")))
    )


def _blocks(pages: DataFrame) -> Column:
    arrow_type = pa.list_(
        pa.struct({"text": pa.string(), "features": pa.list_(pa.float64())})
    )

    @F.arrow_udf("array<struct<text string, features array<double>>>")
    def segment_udf(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [extract_block_features(html) for html in html_batch.to_pylist()],
            arrow_type,
        )

    use_small_arrow_batches(pages.sparkSession)
    return segment_udf(text_or_empty("html"))


def _tree_to_sql(rules: Iterator[str]) -> str:
    """Convert the next subtree in a model's `toDebugString` lines to a SQL predicate on `block`."""
    rule = next(rules).strip()
    if leaf := re.fullmatch(r"Predict: (.+)", rule):
        return str(float(leaf[1]) == 1)
    feature, threshold = re.fullmatch(r"If \(feature (\d+) <= (.+)\)", rule).groups()
    left_sql = _tree_to_sql(rules)
    next(rules)
    return f"if(block.features[{feature}] <= {threshold}D, {left_sql}, {_tree_to_sql(rules)})"

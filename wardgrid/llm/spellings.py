"""Group spelling variants with an asymmetric q-chunk and q-gram join (Qin et al., 2011).

For two words at edit distance 1, the shorter one (either, if equally long) is split into two
disjoint chunks. The edit leaves one chunk intact, so that chunk is also a positional q-gram of the
other word, shifted by at most one position. Chunks are joined to these q-grams, and candidate pairs
are verified on the remainders of the words.

Common prefixes and suffixes skew the join. When a chunk has too many words on both sides, its pairs
are not generated. The remainders must also be at edit distance 1, so they are split recursively
until no block is oversized. This loses no pairs and keeps the work linear in the vocabulary size.
"""

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardgrid.functions.columns import explode_rows
from wardgrid.llm.frames import save
from wardgrid.operators.joins import join_lookup
from wardgrid.operators.staging import observe
from wardgrid.session import ConfigLimit, task_count

# ASCII letters and the upper quarter of Latin-1.
LETTERS = r"A-Za-zÀ-ÿ"
# Maximum number of candidate pairs verified per chunk. A chunk with more is split further.
MAX_CHUNK_PAIRS = ConfigLimit("spark.wardgrid.chunkPairs", 4096)
# Words share a block if they match on the chunks split off so far and on the length of the shorter
# word's remainder.
BLOCKING_KEYS = ["head", "tail", "size"]


def word_occurrences(
    docs: DataFrame, min_length: int = 1, letters: str = LETTERS
) -> DataFrame:
    """Return a `doc_id` and `word` row for each maximal run of at least `min_length` letters.

    Only A-Z are lowercased. Null or empty text yields no words, duplicate rows yield duplicate
    words, and other columns are ignored.
    """
    runs = F.regexp_extract_all("text", F.lit(f"[{letters}]{{{min_length},}}"), 0)
    run = F.col("run")
    word = F.when(F.octet_length(run) == F.length(run), F.lower(run)).otherwise(
        F.translate(run, ascii_uppercase, ascii_lowercase)
    )
    return docs.select("doc_id", F.explode(runs).alias("run")).select(
        "doc_id", word.alias("word")
    )


def group_spellings(
    occurrences: DataFrame,
    min_length: int = 5,
    min_count: int = 3,
    dominance: float = 2,
) -> DataFrame:
    """Map each distinct `word` that meets `min_length` and `min_count` to its canonical spelling.

    `n` is the word's row count and `n_near` the number of words at edit distance 1. `form` is the
    most frequent of these neighbours (ties broken by code point order), provided that its count
    `form_n` is at least `dominance` times `n`; otherwise both are null. `root` is the word reached
    by following `form` transitively.

    Null words and other columns are ignored. Empty input returns an empty result.
    """
    if dominance <= 1:
        raise ValueError(
            f"A form must be commoner than its variant, not {dominance} times it"
        )
    word_counts = (
        occurrences.filter(F.length("word") >= min_length).groupBy("word").count()
    )
    words = save(word_counts.filter(F.col("count") >= min_count).toDF("word", "n"))
    pairs = find_one_edit_pairs(words)
    symmetric_pairs = explode_rows(
        {"word": F.col(word_col), "near": F.col(near_col), "near_n": F.col(count_col)}
        for word_col, near_col, count_col in (
            ("word", "other", "other_n"),
            ("other", "word", "n"),
        )
    )
    most_frequent = F.min(F.struct((-F.col("near_n")).alias("rarity"), "near")).alias(
        "best"
    )
    neighbour_stats = (
        pairs.select(symmetric_pairs)
        .groupBy("word")
        .agg(F.count("*").alias("n_near"), most_frequent)
    )
    is_dominant = -F.col("best.rarity") >= dominance * F.col("n")
    word_forms = save(
        words.join(neighbour_stats.hint("merge"), "word", "left").select(
            "word",
            F.when(is_dominant, F.col("best.near")).alias("form"),
            "n",
            F.zeroifnull("n_near").alias("n_near"),
            F.when(is_dominant, -F.col("best.rarity")).alias("form_n"),
        )
    )
    return word_forms.join(
        _resolve_roots(word_forms).hint("merge"), "word", "left"
    ).select(
        "word",
        "form",
        F.coalesce("root", "word").alias("root"),
        "n",
        "n_near",
        "form_n",
    )


def find_one_edit_pairs(words: DataFrame) -> DataFrame:
    """Return the distinct word pairs that differ by one inserted, deleted or replaced code point.

    `words` has one `word` and `n` row per distinct word. The result has `word`, `n`, `other` and
    `other_n`, with the shorter word first, or the lexicographically smaller one for equal lengths.
    """
    spark = words.sparkSession
    # `excess` is how many code points longer a word is than the candidates it is matched against.
    pending = words.select(
        F.lit("").alias("head"),
        F.col("word").alias("rest"),
        F.lit("").alias("tail"),
        "n",
        F.explode(F.lit([0, 1])).alias("excess"),
    ).withColumn("size", F.length("rest") - F.col("excess"))
    pending, pair_dfs = pending.filter("size >= 0"), []
    while True:
        chunked = _split_chunks(pending)
        blocks, metrics = observe(
            _match_chunks(chunked, MAX_CHUNK_PAIRS.of(spark)),
            save,
            crowded=F.count_if("crowded"),
        )
        candidates = save(chunked.join(blocks.hint("merge"), BLOCKING_KEYS))
        pair_dfs.append(save(_verified(candidates.filter("NOT crowded"))))
        if not metrics["crowded"]:
            return reduce(DataFrame.union, pair_dfs).distinct()
        pending = candidates.filter("crowded")


def _split_chunks(words: DataFrame) -> DataFrame:
    """Move a q-gram from each word's `rest` to its `head` or `tail`, one row per possible match.

    A matching word's remainder has `size` code points, so its chunk positions and lengths are known.
    Of all positional q-grams of a chunk's length, only the one at the intact chunk's shift is kept:
    0 before the edit and `excess` after it. When `excess` is 0, these are the word's own chunks.
    """
    half = F.floor(F.col("size") / 2).cast("int")
    chunks = explode_rows(
        [
            {"first": True, "start": 0, "q": half, "shift": 0},
            {
                "first": False,
                "start": half,
                "q": F.col("size") - half,
                "shift": F.col("excess"),
            },
        ]
    )
    grams = (
        words.select("head", "rest", "tail", "size", "n", "excess", chunks)
        .withColumn(
            "position", F.explode(F.sequence(F.lit(0), F.expr("size + excess - q")))
        )
        .filter("position - start = shift")
        .withColumn("gram", F.expr("substr(rest, position + 1, q)"))
    )
    return grams.select(
        F.expr("if(first, head || gram, head)").alias("head"),
        F.expr("if(first, substr(rest, q + 1), left(rest, position))").alias("rest"),
        F.expr("if(first, tail, gram || tail)").alias("tail"),
        F.expr("size - q").alias("size"),
        *("n", "excess"),
    )


def _match_chunks(chunked: DataFrame, max_pairs: int) -> DataFrame:
    """Return blocks where a chunk matches another word's q-gram; oversized ones are `crowded`.

    A remainder of one code point cannot be split, but such blocks are bounded by the alphabet size.
    """
    chunk_count = F.count_if(F.col("excess") == 0)
    gram_count = F.count("*")
    is_oversized = (F.col("chunks") * F.col("grams") > max_pairs) & (F.col("size") > 1)
    return (
        chunked.groupBy(*BLOCKING_KEYS)
        .agg(chunk_count.cast("double").alias("chunks"), gram_count.alias("grams"))
        .filter("chunks > 0 AND grams > 1")
        .select(*BLOCKING_KEYS, is_oversized.alias("crowded"))
    )


def _verified(met: DataFrame) -> DataFrame:
    """Return the chunk and q-gram pairs whose remainders, and thus words, are at edit distance 1."""

    def rebuild_word(side: str) -> Column:
        return F.concat("head", f"{side}.rest", "tail")

    partitioned = met.repartition(task_count(met.sparkSession), *BLOCKING_KEYS)
    chunks = partitioned.filter("excess = 0").alias("a")
    grams = partitioned.alias("b").hint("merge")
    return (
        chunks.join(grams, BLOCKING_KEYS)
        .filter(
            "(b.excess = 1 OR a.rest < b.rest) AND levenshtein(a.rest, b.rest, 1) = 1"
        )
        .select(rebuild_word("a"), "a.n", rebuild_word("b"), "b.n")
        .toDF("word", "n", "other", "other_n")
    )


def _resolve_roots(word_forms: DataFrame) -> DataFrame:
    """Find the `root` of each word with a form by pointer jumping, doubling the hops each pass."""
    roots = word_forms.filter("form IS NOT NULL").select(
        "word", F.col("form").alias("root")
    )
    while True:
        joined = join_lookup(roots, roots.toDF("root", "further"), ["root"], "left")
        roots, metrics = observe(
            joined,
            lambda df: save(
                df.select("word", F.coalesce("further", "root").alias("root"))
            ),
            moved=F.count("further"),
        )
        if not metrics["moved"]:
            return roots

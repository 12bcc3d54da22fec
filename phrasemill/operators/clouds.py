"""Build word-cloud tables of ranked words with normalised frequencies, ready for rendering."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    min_by,
    octet_length,
    try_divide,
)

from phrasemill.errors import EmptyCorpusError
from phrasemill.operators import counting
from phrasemill.operators.collocations import (
    MIN_SCORE,
    TopWordPairs,
    PairStatistics,
    count_entries_per_text,
)
from phrasemill.operators.lookup import Lookup
from phrasemill.operators.ranking import top_k_per_group
from phrasemill.operators.wordlists import Stopwords
from phrasemill.operators.words import WordRules, with_cloud_words
from phrasemill.session import task_count
from phrasemill.sources.scratch import materialize

MAX_WORDS = 200

# Target input size per task when building one cloud per text.
TEXT_BYTES_PER_TASK = 1 << 20

# Size of the initial set of candidate words, as a multiple of max_words.
_LEADING_WORDS_FACTOR = 4


@dataclass(frozen=True)
class CloudOptions:
    """Word-cloud counting options. ``chain_texts`` concatenates all texts so that pairs can span text boundaries."""

    rules: WordRules = WordRules()
    max_words: int = MAX_WORDS
    merge_plurals: bool = True
    collocations: bool = True
    min_score: float = MIN_SCORE
    chain_texts: bool = False


def word_cloud(
    texts: DataFrame,
    text_col: str,
    order_cols: Sequence[str],
    stopwords: Stopwords,
    group_cols: Sequence[str] = (),
    options: CloudOptions = CloudOptions(),
) -> DataFrame:
    """Build a cloud per group: lowercase ``term``, canonical spelling ``word``, ``n``, ``place`` and ``frequency``.

    ``order_cols`` is a unique key that defines the text order, which is used to break ties between spellings.
    """
    total_bytes_df = texts.agg(F.sum(octet_length(text_col)))
    texts = with_cloud_words(texts, text_col, stopwords, options.rules)
    select_top = partial(
        heaviest,
        word_col="term",
        weight_col="n",
        group_cols=group_cols,
        max_words=options.max_words,
    )
    if not options.collocations:
        cloud = select_top(
            count_words(texts, order_cols, group_cols, options.merge_plurals)
        )
    elif set(order_cols) <= set(group_cols):
        n_tasks = task_count(
            texts.sparkSession, total_bytes_df.first()[0], TEXT_BYTES_PER_TASK
        )
        cloud = select_top(
            count_entries_per_text(
                texts, group_cols, options.merge_plurals, options.min_score, n_tasks
            )
        )
    else:
        cloud = _build_cloud_with_pairs(texts, order_cols, group_cols, options)
    return cloud.select(*group_cols, "term", "word", "n", "place", "frequency")


def _build_cloud_with_pairs(
    texts: DataFrame,
    order_cols: Sequence[str],
    group_cols: Sequence[str],
    options: CloudOptions,
) -> DataFrame:
    """Build each cloud from its top words' pairs, falling back to all pairs if its cutoff is below their counts."""

    def select_top(pair_stats: PairStatistics) -> DataFrame:
        return heaviest(
            pair_stats.entries(options.min_score),
            "term",
            "n",
            group_cols,
            options.max_words,
        )

    corpus_args = order_cols, group_cols, options.merge_plurals, options.chain_texts
    top_pairs = TopWordPairs(
        texts,
        *corpus_args,
        options.min_score,
        _LEADING_WORDS_FACTOR * options.max_words,
    )
    cloud = top_pairs.with_spellings(select_top(top_pairs))
    if top_pairs.bars is None:
        return cloud
    last_entries = cloud.filter(col("place") == options.max_words).select(
        *group_cols, "n"
    )
    cutoffs = top_pairs.bars.unionByName(
        last_entries, allowMissingColumns=True
    ).groupBy(*group_cols)
    fallback_groups = Lookup(
        cutoffs.agg(expr("max(bar) > coalesce(max(n), 1) AS is_short")).filter(
            "is_short"
        ),
        group_cols,
    )
    if fallback_groups.table.isEmpty():
        return cloud
    all_pairs = PairStatistics.of_texts(
        fallback_groups.attach(texts, how="semi") if group_cols else texts, *corpus_args
    )
    recomputed = all_pairs.with_spellings(select_top(all_pairs))
    return (
        fallback_groups.attach(cloud, how="anti").unionByName(recomputed)
        if group_cols
        else recomputed
    )


def count_words(
    texts: DataFrame,
    order_cols: Sequence[str],
    group_cols: Sequence[str] = (),
    merge_plurals: bool = True,
) -> DataFrame:
    """Return the merged counts and canonical spellings of the unigrams in ``words``, per group."""
    occurrences = counting.occurrences(
        texts, list(dict.fromkeys([*group_cols, *order_cols]))
    )
    return counting.merge_spellings(
        counting.count_occurrences(occurrences, [*group_cols, "word"], order_cols),
        group_cols,
        merge_plurals,
    )


def heaviest(
    entries: DataFrame,
    word_col: str,
    weight_col: str,
    group_cols: Sequence[str] = (),
    max_words: int = MAX_WORDS,
) -> DataFrame:
    """Return each group's top entries by weight, with ``place`` (rank) and ``frequency`` (weight / maximum weight)."""
    top_entries = top_k_per_group(
        entries, [desc(weight_col), word_col], max_words, group_cols
    )
    max_weight = F.max(weight_col).over(Window.partitionBy(*group_cols))
    return top_entries.withColumn("frequency", try_divide(weight_col, max_weight))


def get_top_entries(
    pair_stats: PairStatistics, max_words: int = MAX_WORDS
) -> DataFrame:
    """Return the top entries of an ungrouped corpus (see ``heaviest``), using only pairs that contain a frequent word.

    An entry's count never exceeds that of its words, so words rarer than the cloud's last entry can be pruned. If too
    few entries reach the count threshold, it is lowered and the cloud is recomputed.
    """
    top_counts = (
        pair_stats.words()
        .select("n")
        .orderBy(desc("n"))
        .take(_LEADING_WORDS_FACTOR * max_words)
    )
    min_count = (
        top_counts[-1].n if len(top_counts) == _LEADING_WORDS_FACTOR * max_words else 0
    )
    while True:
        cloud = materialize(
            heaviest(
                pair_stats.entries(min_count=min_count),
                "term",
                "n",
                max_words=max_words,
            ),
            "cloud",
        )
        if min_count <= 1 or cloud.filter(col("n") >= min_count).count() == max_words:
            return cloud
        min_count //= _LEADING_WORDS_FACTOR


def require_words(cloud: DataFrame) -> DataFrame:
    """Materialize and return ``cloud``, raising ``EmptyCorpusError`` if there are no words to render."""
    cloud = materialize(cloud, "cloud")
    if cloud.isEmpty():
        raise EmptyCorpusError(
            "No word remains after stopwords and numbers are dropped, so there is no cloud."
        )
    return cloud


def build_clouds_from_weights(
    weights: DataFrame, group_cols: Sequence[str] = (), max_words: int = MAX_WORDS
) -> DataFrame:
    """Build clouds from ``word`` and ``weight`` rows, dropping invalid rows and keeping each word's maximum weight."""
    # NaN sorts above infinity in Spark, so the upper bound also filters out NaN.
    valid_weights = weights.filter(
        "word IS NOT NULL AND weight >= 0 AND weight < double('infinity')"
    )
    deduplicated = valid_weights.groupBy(*group_cols, "word").agg(
        F.max("weight").alias("weight")
    )
    return heaviest(deduplicated, "word", "weight", group_cols, max_words)


def find_groups_without_cloud(
    source: DataFrame, clouds: DataFrame, group_col: str
) -> DataFrame:
    """Return the distinct ``group_col`` values in ``source`` that have no cloud. Assumes ``group_col`` is non-null."""
    return (
        source.select(group_col)
        .distinct()
        .join(clouds.filter("place = 1"), group_col, "left_anti")
    )


def with_group_colors(
    cloud: DataFrame, word_groups: DataFrame, default: str = "grey"
) -> DataFrame:
    """Add the ``color`` of the first group (``group_no``, ``color``, ``words``) that contains each ``word``."""
    group_words = word_groups.select(
        "group_no", "color", explode("words").alias("word")
    )
    color_lookup = Lookup(
        group_words.groupBy("word").agg(min_by("color", "group_no").alias("color")),
        ["word"],
    )
    return color_lookup.attach(cloud, how="left", color="color").fillna(
        default, "color"
    )

"""Detect collocations (bigrams that occur more often than chance) and count them in place of their words."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    isnull,
    lag,
    length,
    lit,
    lower,
    struct,
    when,
)

from phrasemill.functions.scores import (
    log_likelihood_ratio_upper_bound,
    log_likelihood_ratio,
)
from phrasemill.operators import counting
from phrasemill.operators.lookup import Lookup, with_group_total
from phrasemill.operators.ranking import top_k_per_group
from phrasemill.sources.scratch import materialize

# A pair is a collocation if its log-likelihood ratio exceeds this threshold.
MIN_SCORE = 30.0

# Pairs with fewer occurrences than this can be pruned without looking up the count of their rarer word.
_FEW_PAIRS = 8


class PairStatistics:
    """Unigram and bigram counts, treating each group as a separate corpus.

    ``counts`` is a materialized table of ``previous``, ``word`` and ``n``. It counts every token exactly once, so it
    also provides the unigram counts. Resolving spellings additionally requires ``occurrences`` and ``order_cols``.
    """

    def __init__(
        self,
        counts: DataFrame,
        group_cols: Sequence[str] = (),
        merge_plurals: bool = True,
        occurrences: DataFrame | None = None,
        order_cols: Sequence[str] = (),
    ):
        self.tallies = counts
        self.groups = list(group_cols)
        self.merge_plurals = merge_plurals
        self.occurrences = occurrences
        self.order_cols = order_cols

    @classmethod
    def of_texts(
        cls,
        texts: DataFrame,
        order_cols: Sequence[str] = (),
        group_cols: Sequence[str] = (),
        merge_plurals: bool = True,
        chain_texts: bool = False,
    ) -> PairStatistics:
        """Count the ``words`` in ``texts``. Spelling resolution and chaining require ``order_cols``, a unique sort key.

        With ``chain_texts``, the texts are treated as one sequence, so pairs can span text boundaries.
        """
        occurrences = _occurrences(texts, order_cols, group_cols, chain_texts)
        counts = counting.count_occurrences(
            occurrences, [*group_cols, "previous", "word"]
        )
        return cls(
            materialize(counts, "tallies"),
            group_cols,
            merge_plurals,
            occurrences,
            order_cols,
        )

    @cached_property
    def _forms(self) -> Lookup:
        terms = counting.merge_term_counts(
            self.tallies, self.groups, self.merge_plurals
        )
        return Lookup(
            counting.explode_lowercase_forms(terms),
            [*self.groups, "lower_form"],
            uses="n",
        )

    def words(self) -> DataFrame:
        """Return the merged unigram counts as ``term`` and ``n``."""
        return self._forms.table.filter("lower_form = term").select(
            *self.groups, "term", "n"
        )

    def scored_pairs(self, min_count: int = 0) -> DataFrame:
        """Return the merged pairs with the term and count of each word and the log-likelihood ``score``.

        Pairs whose words both occur fewer than ``min_count`` times are dropped before the shuffle.
        """
        counts = self.tallies
        if min_count > 1:
            frequent_forms = Lookup(
                self._forms.table.filter(col("n") >= min_count),
                self._forms.keys,
                uses="n",
            )
            for word_col in ("previous", "word"):
                lowercased = counts.withColumn("form", lower(word_col))
                counts = frequent_forms.attach(
                    lowercased, [*self.groups, "form"], "left", **{f"n_{word_col}": "n"}
                )
            counts = counts.filter("coalesce(n_previous, n_word) IS NOT NULL")
        spellings = counting.to_bigrams(counts).withColumn(
            "split", length(lower("previous"))
        )
        pairs = counting.merge_term_counts(
            spellings, [*self.groups, "split"], self.merge_plurals
        )
        pairs = pairs.selectExpr(
            "*",
            "left(term, split) AS first_form",
            "substring(term, split + 2) AS second_form",
        )
        pairs = self._worth_scoring(pairs)
        pairs = self._forms.attach(
            pairs, [*self.groups, "first_form"], first_term="term", n_first="n"
        )
        pairs = self._forms.attach(
            pairs, [*self.groups, "second_form"], second_term="term", n_second="n"
        )
        pairs = with_group_total(
            pairs, self.words(), self.groups, "n_total", F.sum("n")
        )
        return pairs.withColumn("score", _collocation_score()).drop(
            "split", "first_form", "second_form", "n_total"
        )

    def entries(self, min_score: float = MIN_SCORE, min_count: int = 0) -> DataFrame:
        """Return collocation counts and word counts net of collocations: ``term``, ``is_pair``, ``n``, ``n_before``.

        A word can belong to two overlapping collocations, so its count can fall to zero or below, in which case it is
        dropped. Results are only guaranteed to be complete and exact for entries with ``n >= min_count``.
        """
        delta_expr = expr(
            "stack(3, term, true, n, first_term, false, -n, second_term, false, -n) AS (term, is_pair, n)"
        )
        deltas = (
            self.scored_pairs(min_count)
            .filter(col("score") > min_score)
            .select(*self.groups, delta_expr)
        )
        counts_and_deltas = (
            self.words().withColumn("is_pair", lit(False)).unionByName(deltas)
        )
        totals = counts_and_deltas.groupBy(*self.groups, "term", "is_pair").agg(
            F.sum("n").alias("n"), F.max("n").alias("n_before")
        )
        return totals.filter("n > 0")

    def with_spellings(self, entries: DataFrame) -> DataFrame:
        """Add the canonical spelling ``word`` to ``entries``, which must have ``term`` and ``is_pair`` columns.

        Ties are broken by first occurrence. That requires a sort, so it is left out of the main aggregation, and
        a group's texts are rescanned only if one of its requested terms has a tie.
        """
        key_cols = [*self.groups, "is_pair"]
        aliases = {f"_{name}": name for name in entries.columns if name not in key_cols}
        entry_lookup = Lookup(
            counting.with_base_form(entries, "term", self.merge_plurals),
            [*key_cols, "base"],
        )

        def stack_ngrams(df: DataFrame) -> DataFrame:
            ngram_expr = expr(
                "stack(2, false, word, true, previous || ' ' || word) AS (is_pair, word)"
            )
            return df.select(*df.drop("previous", "word").columns, ngram_expr).filter(
                "word IS NOT NULL"
            )

        matched = entry_lookup.attach(
            counting.with_base_form(
                stack_ngrams(self.tallies), "word", self.merge_plurals
            ),
            **aliases,
        )
        spellings = materialize(
            matched.groupBy(*key_cols, *aliases, "word").agg(F.sum("n").alias("n")),
            "spellings",
        )
        ties = Lookup(
            counting.find_tied_spellings(spellings, key_cols, self.merge_plurals),
            [*key_cols, "word"],
        )
        if ties.table.isEmpty():
            spellings = spellings.withColumn("first_seen", lit(0))
        else:
            occurrences = self.occurrences
            if self.groups:
                occurrences = Lookup(
                    ties.table.select(*self.groups).distinct(), self.groups
                ).attach(occurrences, how="semi")
            first_occurrences = counting.count_occurrences(
                ties.attach(stack_ngrams(occurrences)), ties.keys, self.order_cols
            )
            spellings = Lookup(first_occurrences, ties.keys).attach(
                spellings, how="left", first_seen="first_seen"
            )
        canonical = counting.merge_spellings(
            spellings, [*key_cols, *aliases], self.merge_plurals
        )
        return (
            canonical.select(*key_cols, *aliases, "word")
            .withColumnsRenamed(aliases)
            .select(*entries.columns, "word")
        )

    def _worth_scoring(self, pairs: DataFrame) -> DataFrame:
        return pairs


class TopWordPairs(PairStatistics):
    """Counts for the ``entries`` (at ``min_score``) that are as frequent as each group's ``top_k`` words.

    An entry's count never exceeds that of its words. So if the vocabulary is too large to broadcast, pairs without a
    top word are skipped, and ``bars`` holds each group's threshold ``bar``: the minimum count at which its entries are
    complete and exact. Otherwise ``bars`` is None and all entries are complete and exact.
    """

    def __init__(
        self,
        texts: DataFrame,
        order_cols: Sequence[str],
        group_cols: Sequence[str],
        merge_plurals: bool,
        chain_texts: bool,
        min_score: float,
        top_k: int,
    ):
        if not chain_texts:
            texts = materialize(
                texts.select(*dict.fromkeys([*group_cols, *order_cols]), "words"),
                "words",
            )
        occurrences = _occurrences(texts, order_cols, group_cols, chain_texts)
        unigrams = (
            occurrences
            if chain_texts
            else texts.select(*group_cols, explode("words").alias("word"))
        )
        super().__init__(
            counting.count_occurrences(unigrams, [*group_cols, "word"]),
            group_cols,
            merge_plurals,
            occurrences,
            order_cols,
        )
        self._min_score = min_score
        self._leading = None
        self.bars = None
        if not self._forms.is_small:
            self._choose_leading(top_k)
            occurrences = self._with_min_pairs(occurrences, "previous", "word")
            occurrences = occurrences.withColumn(
                "previous",
                when(coalesce("min_0", "min_1").isNotNull(), col("previous")),
            )
        self.tallies = materialize(
            counting.count_occurrences(occurrences, [*group_cols, "previous", "word"]),
            "tallies",
        )

    def _choose_leading(self, top_k: int) -> None:
        top_words = top_k_per_group(
            self.words(), [desc("n"), "term"], top_k, self.groups
        )
        threshold = when(count("*") == top_k, F.min("n")).otherwise(1).alias("bar")
        self.bars = materialize(top_words.groupBy(*self.groups).agg(threshold), "bars")
        words = with_group_total(
            self.words(), self.bars, self.groups, "bar", F.sum("bar")
        ).filter("n >= bar")
        words = with_group_total(
            words, self.words(), self.groups, "n_total", F.sum("n")
        )
        candidates = words.withColumn(
            "n_pair", expr(f"explode(sequence(1, {_FEW_PAIRS}))")
        )
        # The rarer word's count is bounded below by the pair count and above by the threshold.
        n_pair = col("n_pair")
        key_cols = [*self.groups, "base"]
        max_score = log_likelihood_ratio_upper_bound(
            n_pair, col("n"), col("bar"), col("n_total")
        )
        min_pairs = F.min(
            when(max_score > self._min_score, n_pair).otherwise(_FEW_PAIRS)
        ).alias("min_pairs")
        top_word_stats = (
            counting.with_base_form(candidates, "term", self.merge_plurals)
            .groupBy(*key_cols, "n", "n_total")
            .agg(min_pairs)
        )
        self._leading = Lookup(top_word_stats, key_cols, uses="n")

    def _with_min_pairs(
        self, rows: DataFrame, *word_cols: str, also: Sequence[str] = ()
    ) -> DataFrame:
        """Add ``min_0`` and ``min_1``: the minimum pair count for a top word to form a collocation with a rarer word.

        The top-word columns listed in ``also`` are added with the same suffixes.
        """
        for i, word_col in enumerate(word_cols):
            with_base = counting.with_base_form(rows, word_col, self.merge_plurals)
            aliases = {f"min_{i}": "min_pairs"} | {f"{name}_{i}": name for name in also}
            rows = self._leading.attach(with_base, how="left", **aliases).drop(
                "base", "has_s"
            )
        return rows

    def _worth_scoring(self, pairs: DataFrame) -> DataFrame:
        if not self._leading:
            return pairs
        # Both counts are already known for a pair of top words, so score it before joining the full vocabulary.
        enriched = self._with_min_pairs(
            pairs, "first_form", "second_form", also=["n", "n_total"]
        )
        score = log_likelihood_ratio(col("n"), col("n_0"), col("n_1"), col("n_total_0"))
        is_candidate = when(expr("min_0 + min_1 IS NOT NULL"), score > self._min_score)
        return enriched.filter(
            is_candidate.otherwise(expr("n >= coalesce(min_0, min_1)"))
        ).select(*pairs.columns)


def count_entries_per_text(
    texts: DataFrame,
    key_cols: Sequence[str],
    merge_plurals: bool = True,
    min_score: float = MIN_SCORE,
    n_partitions: int | None = None,
) -> DataFrame:
    """Return ``term``, ``word`` and ``n`` entries, treating each text (unique by ``key_cols``) as a separate corpus.

    Each text is a single row, so it fits in one task. Whole texts are shuffled once, and windows replace the joins in
    ``PairStatistics`` to avoid further shuffles. Sorting the words takes about 100 times the memory of the texts, which
    Spark cannot infer from the shuffle size, so set ``n_partitions`` for large tables.
    """
    texts = (
        texts.repartition(n_partitions, *key_cols)
        if n_partitions
        else texts.repartition(*key_cols)
    )
    occurrences = counting.with_base_form(
        counting.occurrences(texts, key_cols), "word", merge_plurals
    )
    text_window = Window.partitionBy(*key_cols)
    occurrences = occurrences.withColumn(
        "n_second", count("*").over(Window.partitionBy(*key_cols, "base"))
    )
    pair = struct(
        lag("base").over(text_window.orderBy("position")).alias("first_base"),
        col("base").alias("second_base"),
        lag("n_second").over(text_window.orderBy("position")).alias("n_first"),
        "n_second",
        count("*").over(text_window).alias("n_total"),
    )
    ngram_expr = expr(
        "stack(2, NULL, word, pair, previous || ' ' || word) AS (pair, word)"
    )
    spellings = (
        occurrences.withColumn("pair", pair)
        .select(*key_cols, "position", ngram_expr)
        .filter("word IS NOT NULL")
    )
    counts = counting.count_occurrences(
        spellings, [*key_cols, "pair", "word"], key_cols
    )
    terms = counting.merge_spellings(
        counts, [*key_cols, "pair"], merge_plurals, is_partitioned=True
    )

    entries = terms.select("*", "pair.*").filter(
        isnull("pair") | (_collocation_score() > min_score)
    )
    delta_expr = expr(
        "stack(3, base, n, struct(term, word), first_base, -n, NULL, second_base, -n, NULL)"
    )
    deltas = counting.with_base_form(entries, "term", merge_plurals).select(
        *key_cols, delta_expr.alias("base", "n", "entry")
    )
    totals = deltas.dropna(subset="base").groupBy(*key_cols, "base")
    totals = totals.agg(F.sum("n").alias("n"), F.max("entry").alias("entry"))
    return totals.filter("n > 0").select(*key_cols, "entry.*", "n")


def with_text_counts(pairs: DataFrame, texts: DataFrame, id_col: str) -> DataFrame:
    """Add document frequency ``n_texts`` to merged pairs: how many texts contain any variant in their ``words``."""
    pair_lookup = Lookup(counting.with_base_form(pairs, "term"), ["base"])
    bigrams = counting.with_base_form(
        counting.to_bigrams(counting.occurrences(texts, [id_col]))
    ).select(id_col, "base")
    text_counts = (
        pair_lookup.attach(bigrams)
        .groupBy("base")
        .agg(count_distinct(id_col).alias("n_texts"))
    )
    return pair_lookup.table.join(text_counts, "base").select(*pairs.columns, "n_texts")


def _occurrences(
    texts: DataFrame,
    order_cols: Sequence[str],
    group_cols: Sequence[str],
    chain_texts: bool,
) -> DataFrame:
    if not chain_texts:
        return counting.occurrences(
            texts, list(dict.fromkeys([*group_cols, *order_cols]))
        )
    if group_cols:
        raise ValueError("Texts can only be chained in a corpus without groups.")
    return counting.chained_occurrences(texts, order_cols)


def _collocation_score() -> Column:
    return log_likelihood_ratio(
        col("n"), col("n_first"), col("n_second"), col("n_total")
    )

"""Weighted source mixing with a low-discrepancy schedule, using only built-in Spark functions.

The mix is a sequence of slots, each holding one block of words. The unit interval is divided among the sources by their
target shares, and slot ``i`` is assigned to the source whose range contains the fractional part of ``i`` times the
golden ratio. These points are so evenly distributed that any contiguous range of slots, not just the whole mix, matches
each source's share to within a few blocks.

Each source's documents are randomly reordered for every epoch, concatenated and split into blocks, and its ``n``-th
slot gets its ``n``-th block. Scheduling shuffles only document sizes, not texts.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    least,
    left,
    lit,
    monotonically_increasing_id,
    regexp_count,
    sequence,
    struct,
    try_divide,
    when,
)

from phrasemill.llm.corpus import DOC_KEY, WHITESPACE_WORD_PATTERN, Corpus
from phrasemill.llm.spans import find_spans
from phrasemill.llm.totals import hashed_position, with_exclusive_running_total
from phrasemill.operators.lookup import Lookup
from phrasemill.operators.ranking import with_global_row_number
from phrasemill.sources.scratch import materialize

GOLDEN_FRACTION = (math.sqrt(5) - 1) / 2

_SLOTS_PER_TASK = 1_000_000
_PIECE_COLUMNS = (*DOC_KEY, "row_no", "size", "epoch", "first_word", "n_words")


@dataclass(frozen=True)
class MixSettings:
    """Source mixing settings.

    ``total_words`` is the target size of the mix and defaults to the corpus size. No word is sampled more than
    ``max_epochs`` times.
    """

    total_words: int | None = None
    max_epochs: int = 3
    block_words: int = 128
    seed: int = 0


class SourceMixer:
    """Deterministic mixing schedule for ``docs``, given ``weights``, a table of ``source`` and ``weight``.

    The word budget is allocated to sources by weight. A source too small to fill its allocation is capped at
    ``max_epochs`` times its size, and the shortfall is redistributed to the others by weight. Null is treated as a
    regular source, sources without a positive weight contribute nothing, and multiple weights for a source are summed.
    Null and blank texts have size 0 and are never sampled. Duplicate rows count as separate documents.

    ``pieces`` holds the resulting mix: each row assigns ``n_words`` words of a document, starting at ``first_word``, to
    a ``slot`` for a given ``epoch``.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: DataFrame,
        settings: MixSettings = MixSettings(),
        id_col: str = "doc_id",
        text_col: str = "text",
        source_col: str = "source",
    ):
        self._corpus = corpus = Corpus(docs, id_col, text_col, source_col)
        self._text_col = text_col
        word_count = regexp_count(corpus.text, lit(WHITESPACE_WORD_PATTERN)).cast(
            "long"
        )
        doc_sizes = corpus.rows.select(
            *DOC_KEY, corpus[source_col].alias("source"), word_count.alias("size")
        )
        self._sizes = materialize(
            doc_sizes.withColumn("row_no", monotonically_increasing_id()), "sizes"
        )

        targets = _compute_source_targets(self._sizes, weights, settings)
        slots = materialize(_build_schedule(targets, settings), "slots")
        slot_counts = Lookup(slots.groupBy("source").count(), ["source"])
        self._sources = Lookup(
            slot_counts.attach(targets, how="left", n_slots="count"),
            ["source"],
            uses="n_docs",
        )
        enriched_sizes = self._sources.attach(
            self._sizes, source_size="source_size", n_slots="n_slots"
        )
        block_slots = slots.select(struct("source", "rank").alias("block"), "slot")
        self.pieces = (
            _build_blocks(enriched_sizes, settings)
            .join(block_slots, "block")
            .select("slot", "block.source", *_PIECE_COLUMNS)
        )

    def report(self) -> DataFrame:
        """Return sampling statistics, one row per document.

        The columns are ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``taken`` (words sampled).
        """
        sampled_counts = self.pieces.groupBy("row_no").agg(
            F.sum("n_words").alias("taken")
        )
        doc_stats = self._sources.attach(
            self._sizes, source_size="source_size", target="target"
        )
        doc_stats = doc_stats.join(sampled_counts, "row_no", "left").fillna(0, "taken")
        return doc_stats.select(
            "doc_id", "source", "size", "source_size", "target", "taken"
        )

    def documents(self) -> DataFrame:
        """Return one row per sampled document and ``epoch``, with its first ``slot`` and words sampled (``taken``).

        If a source's last block ends partway through a document, the text is truncated at that point.
        """
        corpus = self._corpus
        samples = self.pieces.groupBy(*DOC_KEY, "row_no", "epoch", "size")
        samples = samples.agg(
            F.min("slot").alias("slot"), F.sum("n_words").alias("taken")
        ).drop("row_no")
        last_word = find_spans(corpus.text, WHITESPACE_WORD_PATTERN, "word")[
            col("taken").cast("int") - 1
        ]
        text = when(
            col("taken") < col("size"), left(corpus.text, last_word["end"])
        ).otherwise(corpus.text)
        output_cols = {self._text_col: text} | {
            name: col(name) for name in ("epoch", "slot", "taken")
        }
        # Do not broadcast: nearly every document is sampled, so this table scales with the corpus.
        sample_lookup = Lookup(samples, DOC_KEY, may_broadcast=False)
        sampled_docs = sample_lookup.attach(
            corpus.distinct_rows(),
            epoch="epoch",
            slot="slot",
            taken="taken",
            size="size",
        )
        return corpus.result(sampled_docs, **output_cols)


def assign_cyclic_weights(
    docs: DataFrame, weight_cycle: Sequence[float], source_col: str = "source"
) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``weight_cycle``, round-robin in code point order with nulls last."""
    sources = with_global_row_number(
        docs.select(col(source_col).alias("source")).distinct(),
        [asc_nulls_last("source")],
    )
    weights = array(*(lit(float(weight)) for weight in weight_cycle))
    return sources.select(
        "source",
        weights[((col("place") - 1) % len(weight_cycle)).cast("int")].alias("weight"),
    )


def golden_ratio_point(slot: Column) -> Column:
    """Return the fractional part of ``slot`` times the golden ratio.

    The product is computed in two steps to preserve precision for large slot numbers.
    """
    step = 1 << 20
    return (
        floor(slot / step) * (step * GOLDEN_FRACTION % 1)
        + slot % step * GOLDEN_FRACTION
    ) % 1


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, settings: MixSettings
) -> DataFrame:
    """Compute each source's ``target`` by raising the words per unit of weight until no more sources hit their cap."""
    weights = Lookup(
        weights.filter("weight > 0")
        .groupBy("source")
        .agg(F.sum("weight").alias("weight")),
        ["source"],
    )
    sources = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), count("*").alias("n_docs")
    )
    sources = materialize(
        weights.attach(sources, how="left", weight="weight"), "sources"
    )
    total_words = (
        F.sum("source_size")
        if settings.total_words is None
        else lit(settings.total_words)
    )
    weight = coalesce(col("weight").cast("double"), lit(0.0))
    max_words = settings.max_epochs * col("source_size")

    rate, prev_n_exhausted = 0.0, None
    while True:
        is_exhausted = max_words <= rate * weight
        remaining_words = total_words - F.sum(
            when(is_exhausted, max_words).otherwise(0)
        )
        remaining_per_weight = try_divide(
            remaining_words, F.sum(when(~is_exhausted, weight))
        )
        n_exhausted, next_rate = sources.agg(
            count_if(is_exhausted), remaining_per_weight
        ).first()
        if n_exhausted == prev_n_exhausted or next_rate is None:
            return sources.withColumn(
                "target", least(max_words.cast("double"), rate * weight)
            )
        rate = max(rate, next_rate)
        prev_n_exhausted = n_exhausted


def _build_schedule(targets: DataFrame, settings: MixSettings) -> DataFrame:
    """Return every ``slot`` with its assigned ``source`` and its ``rank`` among that source's slots.

    Points and source ranges are binned into a grid with as many cells as sources, turning the range join into an
    equi-join.
    """
    quotas = targets.select(
        "source", F.round("target").cast("long").alias("quota")
    ).filter("quota > 0")
    n_sources, total_words = quotas.agg(
        count("*"), coalesce(F.sum("quota"), lit(0))
    ).first()
    n_slots = math.ceil(total_words / settings.block_words)
    cell_width = max(total_words // max(n_sources, 1), 1)

    def get_cell(point: Column) -> Column:
        return floor(point / cell_width)

    low = col("low")
    high = col("low") + col("quota") - 1
    source_ranges = with_exclusive_running_total(
        quotas, "low", col("quota"), hashed_position("source"), ["source"]
    )
    grid = source_ranges.withColumn(
        "cell", explode(sequence(get_cell(low), get_cell(high)))
    )
    grid = Lookup(
        grid.withColumn("uses", lit(n_slots // max(n_sources, 1))),
        ["cell"],
        uses="uses",
    )

    spark = targets.sparkSession
    n_partitions = max(
        spark.sparkContext.defaultParallelism, n_slots // _SLOTS_PER_TASK
    )
    point = floor(golden_ratio_point(col("slot")) * total_words)
    points = (
        spark.range(0, n_slots, 1, n_partitions)
        .toDF("slot")
        .withColumns({"point": point, "cell": get_cell(point)})
    )
    assigned_slots = grid.attach(
        points, source="source", low="low", quota="quota"
    ).filter(col("point").between(low, high))
    relative_position = col("slot") / max(n_slots, 1)
    return with_exclusive_running_total(
        assigned_slots.select("slot", "source"),
        "rank",
        lit(1),
        relative_position,
        ["slot"],
        ["source"],
    )


def _build_blocks(doc_sizes: DataFrame, settings: MixSettings) -> DataFrame:
    """Split documents at ``block`` boundaries, producing enough blocks to fill each source's slots."""
    block_words = settings.block_words
    start = col("start")
    end = col("start") + col("size")
    required_words = block_words * col("n_slots")
    n_epochs = least(
        ceil(required_words / col("source_size")), lit(settings.max_epochs)
    ).cast("int")
    doc_epochs = doc_sizes.filter("size > 0 AND n_slots > 0").withColumn(
        "epoch", explode(sequence(lit(0), n_epochs - 1))
    )
    sort_key = hashed_position(*DOC_KEY, "epoch", lit(settings.seed))
    doc_offsets = with_exclusive_running_total(
        doc_epochs,
        "start",
        col("size"),
        sort_key,
        [*DOC_KEY, "row_no"],
        ["source", "epoch"],
    )
    doc_offsets = doc_offsets.withColumn(
        "start", start + col("epoch") * col("source_size")
    ).filter(start < required_words)

    doc_blocks = doc_offsets.withColumn(
        "rank",
        explode(sequence(floor(start / block_words), floor((end - 1) / block_words))),
    )
    piece_start = greatest(start, block_words * col("rank"))
    piece_end = least(end, block_words * (col("rank") + 1))
    pieces = doc_blocks.withColumns(
        {"first_word": piece_start - start, "n_words": piece_end - piece_start}
    )
    return pieces.select(struct("source", "rank").alias("block"), *_PIECE_COLUMNS)

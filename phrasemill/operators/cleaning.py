"""Filter incomplete records, deduplicate headlines, report on dropped rows, and compare cleaned tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    least,
    struct,
    unix_micros,
    when,
)

from phrasemill.functions.dates import utc_day
from phrasemill.functions.text import is_blank, replace_in_order
from phrasemill.sources.scratch import materialize

RULES_PER_PASS = 5_000


def first_missing_field() -> Column:
    """Return a headline's first missing field (``id``, ``text`` or ``date``), or null if it is complete."""
    return (
        when(is_blank(col("headline_id")), "id")
        .when(is_blank(col("headline_text")), "text")
        .when(isnull("publish_date"), "date")
    )


def drop_incomplete(headlines: DataFrame) -> DataFrame:
    """Drop headlines with a missing id, text or date. The null checks are pushed down to the scan."""
    return headlines.filter(
        isnotnull("publish_date")
        & ~is_blank(col("headline_id"))
        & ~is_blank(col("headline_text"))
    )


def dedup_sort_key(headlines: DataFrame) -> Column:
    """Return a struct sort key for deduplication, where the record to keep sorts first.

    Records are ordered by ``received_at`` descending, if that column exists, then by text and date ascending.
    """
    if "received_at" not in headlines.columns:
        return struct("headline_text", "publish_date")
    return struct(
        (-unix_micros("received_at")).alias("age"),
        "headline_text",
        "publish_date",
        "received_at",
    )


def latest_per_id(headlines: DataFrame) -> DataFrame:
    """Deduplicate by ``headline_id``. Unlike a window, the aggregation reduces duplicates before the shuffle."""
    value_cols = [
        name
        for name in ("publish_date", "headline_text", "received_at")
        if name in headlines.columns
    ]
    latest = headlines.groupBy("headline_id").agg(
        F.min(dedup_sort_key(headlines)).alias("best")
    )
    return latest.select("headline_id", *[f"best.{name}" for name in value_cols])


def clean(headlines: DataFrame) -> DataFrame:
    """Drop incomplete headlines and deduplicate by id, leaving values unchanged."""
    return latest_per_id(drop_incomplete(headlines))


def build_cleaning_report(headlines: DataFrame) -> DataFrame:
    """Count retained rows and dropped rows by reason, per UTC day received."""
    flagged = headlines.select(
        "headline_id",
        utc_day(col("received_at")).alias("received_day"),
        first_missing_field().alias("missing"),
    )
    received_counts = flagged.groupBy("received_day").agg(
        count("*").alias("n_rows"),
        *[
            count_if(col("missing") == field).alias(f"n_no_{field}")
            for field in ("id", "text", "date")
        ],
    )
    latest_days = (
        flagged.filter("missing IS NULL")
        .groupBy("headline_id")
        .agg(F.max("received_day").alias("received_day"))
    )
    retained_counts = latest_days.groupBy("received_day").agg(
        count("*").alias("n_kept")
    )
    report = received_counts.join(retained_counts, "received_day", "left").fillna(
        0, "n_kept"
    )
    return report.withColumn(
        "n_duplicate", expr("n_rows - n_no_id - n_no_text - n_no_date - n_kept")
    )


def count_daily_changes(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Count the headlines added, removed or edited between two cleaned tables, per publication date."""
    before = old_df.selectExpr(
        "headline_id", "publish_date AS old_date", "headline_text AS old_text"
    )
    after = new_df.selectExpr(
        "headline_id", "publish_date AS new_date", "headline_text AS new_text"
    )
    # Join on the id alone to reuse the partitioning from cleaning. A headline whose date changed yields two rows.
    daily_rows = before.join(after, "headline_id", "full").selectExpr("""stack(2,
            old_date, old_text, if(new_date = old_date, new_text, NULL),
            nullif(new_date, old_date), NULL, new_text
        ) AS (publish_date, old_text, new_text)""")
    daily_counts = (
        daily_rows.dropna(subset="publish_date")
        .groupBy("publish_date")
        .agg(
            count("old_text").alias("n_old"),
            count("new_text").alias("n_new"),
            count_if(isnull("old_text")).alias("n_added"),
            count_if(isnull("new_text")).alias("n_removed"),
            count_if(expr("old_text <> new_text")).alias("n_edited"),
        )
    )
    return daily_counts.withColumn(
        "changed", expr("n_added + n_removed + n_edited > 0")
    )


def merge_deliveries(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert one cleaned table into another by id, keeping the latest record and adding its ``outcome``.

    ``outcome`` is ``inserted``, ``kept`` (not in ``incoming``), ``updated`` or ``resent`` (received again, no change).
    """
    before = existing.select("headline_id", dedup_sort_key(existing).alias("old"))
    after = incoming.select("headline_id", dedup_sort_key(incoming).alias("new"))
    outcome = (
        when(isnull("old"), "inserted")
        .when(isnull("new"), "kept")
        .when(
            expr(
                "best.headline_text <> old.headline_text OR best.publish_date <> old.publish_date"
            ),
            "updated",
        )
        .otherwise("resent")
    )
    merged = before.join(after, "headline_id", "full").withColumn(
        "best", least("old", "new")
    )
    return merged.select(
        "headline_id",
        "best.publish_date",
        "best.headline_text",
        "best.received_at",
        outcome.alias("outcome"),
    )


def apply_replacements(texts: DataFrame, text_col: str, rules: DataFrame) -> DataFrame:
    """Apply a table of literal replacements (``rule_no``, ``old_text``, ``new_text``) to ``text_col``, in order.

    Rules are embedded in the query plan in batches of up to ``RULES_PER_PASS``, so larger tables take multiple passes.
    """
    remaining_rules = rules.filter("old_text <> ''")
    while True:
        batch = remaining_rules.orderBy("rule_no").take(RULES_PER_PASS)
        replaced = replace_in_order(
            col(text_col), [(rule.old_text, rule.new_text) for rule in batch]
        )
        texts = texts.withColumn(text_col, replaced)
        if len(batch) < RULES_PER_PASS:
            return texts
        texts = materialize(texts, "replaced")
        remaining_rules = remaining_rules.filter(col("rule_no") > batch[-1].rule_no)

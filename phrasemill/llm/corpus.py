"""A wrapper for input documents that adds a join key and isolates their columns from intermediate columns."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    min_by,
    struct,
    translate,
    xxhash64,
)

from phrasemill.llm.sieve import split_by_bloom_filter
from phrasemill.operators.lookup import Lookup
from phrasemill.sources.tables import require_column

# Ids may be null or duplicated, so the document key combines the id with a hash of the columns the operator reads.
DOC_KEY = ("doc_id", "content")

# Words delimited by ASCII whitespace, and words delimited by any non-alphanumeric ASCII character. The latter lists its
# delimiters individually, because Java matches such a list with a single lookup but tests ranges sequentially.
WHITESPACE_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
ALNUM_WORD_PATTERN = (
    "[^"
    + "".join(rf"\x{code:02x}" for code in range(128) if not chr(code).isalnum())
    + "]+"
)


class Corpus:
    """Keyed documents. ``rows`` holds ``DOC_KEY`` and the columns of ``docs``, aliased to avoid name collisions.

    ``extra_cols`` names additional columns that an operator's results depend on. ``text`` is never null.
    """

    def __init__(self, docs: DataFrame, id_col: str, text_col: str, *extra_cols: str):
        for name in (id_col, text_col, *extra_cols):
            require_column(docs, name, "table")
        self.spark = docs.sparkSession
        self._columns = docs.columns
        self._slots = [f"column_{i}" for i in range(len(docs.columns))]
        self.text = coalesce(self[text_col], lit(""))
        hash_inputs = [
            expr
            for name in (text_col, *extra_cols)
            for expr in (self[name].isNull(), self[name])
        ]
        # A salted join hashes all scalar columns. Wrapping each column in a struct lets Spark prune it when unused.
        wrapped = docs.toDF(*self._slots).select(
            *(
                struct(internal_name).alias(internal_name)
                for internal_name in self._slots
            )
        )
        self.rows = wrapped.select(
            "*", self[id_col].alias("doc_id"), xxhash64(*hash_inputs).alias("content")
        )

    def __getitem__(self, name: str) -> Column:
        """Return an input column by its original name, for use on ``rows`` or a DataFrame derived from it."""
        internal_name = self._slots[self._columns.index(name)]
        return col(internal_name)[internal_name]

    def attach(
        self,
        annotations_df: DataFrame,
        how: str = "left",
        rows: DataFrame | None = None,
        sifted: bool = True,
    ) -> DataFrame:
        """Join ``rows`` (default: all rows) with ``annotations_df`` on ``DOC_KEY``.

        Texts are not shuffled if ``annotations_df`` is small. Otherwise a Bloom filter limits the shuffle to rows that
        may match. Retaining the other rows requires a second scan, so pass ``sifted=False`` to skip the filter when
        rows cost more to recompute than to shuffle.
        """
        rows = self.rows if rows is None else rows
        lookup = Lookup(annotations_df, DOC_KEY)
        value_cols = {
            name: name
            for name in annotations_df.columns
            if name not in DOC_KEY and how in ("inner", "left")
        }
        if lookup.is_small or not sifted:
            return lookup.attach(rows, how=how, **value_cols)
        candidates, unmatched = split_by_bloom_filter(rows, lookup.table, DOC_KEY)
        joined = lookup.attach(candidates, how=how, **value_cols)
        return (
            joined.unionByName(unmatched, allowMissingColumns=True)
            if how in ("left", "anti")
            else joined
        )

    def distinct_rows(self) -> DataFrame:
        """Deduplicate ``rows`` by ``DOC_KEY`` deterministically. Only rows with duplicate keys are regrouped."""
        # Fast path for the common case: unique ids can be detected without reading the text column.
        if self.rows.groupBy("doc_id").count().filter("count > 1").isEmpty():
            return self.rows
        duplicate_keys = Lookup(
            self.rows.groupBy(*DOC_KEY).count().filter("count > 1"),
            DOC_KEY,
            uses="count",
        )
        row = struct(*self._slots)
        canonical_row = min_by(row, xxhash64(row.cast("string"))).alias("row")
        deduplicated = (
            duplicate_keys.attach(self.rows, how="semi")
            .groupBy(*DOC_KEY)
            .agg(canonical_row)
            .select("row.*", *DOC_KEY)
        )
        return duplicate_keys.attach(self.rows, how="anti").unionByName(deduplicated)

    def result(self, rows: DataFrame, /, **new_cols: Column) -> DataFrame:
        """Restore the input columns and append ``new_cols``, replacing in place any input column of the same name."""
        columns = {name.lower(): self[name].alias(name) for name in self._columns}
        columns |= {name.lower(): value.alias(name) for name, value in new_cols.items()}
        return rows.select(*columns.values())


def document_sort_key(*tiebreak_cols: str) -> Column:
    """Return a struct that sorts by id (nulls last), then content hash, then ``tiebreak_cols`` within a document."""
    return struct(col("doc_id").isNull().alias("no_id"), *DOC_KEY, *tiebreak_cols)


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z in ``text``, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)

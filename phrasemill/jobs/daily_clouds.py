"""An incremental store of one word cloud per publication date. Only dates whose data changed are recomputed.

::

    <folder>/run-00000002/clouds/    word clouds of the dates computed in this run, with their fingerprints
    <folder>/run-00000002/days/      manifest of every current date, its fingerprint and the run containing its cloud

Each run is committed atomically, so an interrupted run leaves the store unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from phrasemill.operators.clouds import word_cloud
from phrasemill.operators.fingerprint import compute_group_fingerprints
from phrasemill.operators.lookup import Lookup
from phrasemill.operators.wordlists import Stopwords
from phrasemill.session import task_count
from phrasemill.sources.outputs import NumberedFolders, read_results, write_once
from phrasemill.sources.scratch import scratch_scope, materialize_to_parquet

HEADLINES_PER_TASK = 250_000


class DailyCloudStore:
    """Daily word clouds stored under ``folder``. All runs must use the same ``stopwords``."""

    def __init__(self, spark: SparkSession, folder: str, stopwords: Stopwords):
        self.spark, self.stopwords = spark, stopwords
        self.runs = NumberedFolders(spark, folder, "run")

    def refresh(self, headlines: DataFrame) -> None:
        """Sync the store with a materialized table of all cleaned headlines, dropping dates missing from that table."""
        n_previous_runs = self.runs.latest() + 1
        current_run = lit(n_previous_runs + 1)
        days = compute_group_fingerprints(
            headlines, "publish_date", ["headline_id", "headline_text"]
        )
        if n_previous_runs:
            with_previous_run = days.join(
                self._read("days", [n_previous_runs]),
                ["publish_date", "fingerprint"],
                "left",
            )
            days = with_previous_run.withColumn(
                "computed_in", coalesce("computed_in", current_run)
            )
        else:
            days = days.withColumn("computed_in", current_run)

        def write_run(run_dir: str) -> None:
            changed_days = materialize_to_parquet(days, f"{run_dir}/days").filter(
                col("computed_in") == current_run
            )
            changed_days = Lookup(changed_days, ["publish_date"])
            # Range partitioning gives each task few dates, so word counts are partially aggregated before the shuffle.
            # A date with many headlines is split across several tasks.
            n_tasks = task_count(self.spark, headlines.count(), HEADLINES_PER_TASK)
            texts = changed_days.attach(headlines, how="semi").repartitionByRange(
                n_tasks, "publish_date", "headline_id"
            )
            clouds = word_cloud(
                texts,
                "headline_text",
                ["headline_id"],
                self.stopwords,
                ["publish_date"],
            )
            with_metadata = changed_days.attach(
                clouds, fingerprint="fingerprint", computed_in="computed_in"
            )
            with_metadata.write.parquet(f"{run_dir}/clouds")

        with scratch_scope(self.spark):
            write_once(self.spark, self.runs.path(n_previous_runs), write_run)

    def read(self) -> DataFrame:
        """Return the current word cloud for each ``publish_date``, with its 1-based run number in ``computed_in``."""
        n_runs = self.runs.latest() + 1
        days = self._read("days", [n_runs] if n_runs else [])
        active_runs = {
            n_runs,
            *(
                row.computed_in
                for row in days.select("computed_in").distinct().collect()
            ),
        }
        current_clouds = self._read("clouds", sorted(active_runs)).join(
            days, days.columns, "semi"
        )
        return current_clouds.select(
            "publish_date", "term", "word", "n", "place", "frequency", "computed_in"
        )

    def _read(self, table: str, runs: list[int]) -> DataFrame:
        return read_results(
            self.spark,
            self.runs.folder,
            [f"{self.runs.path(run - 1)}/{table}" for run in runs],
        )

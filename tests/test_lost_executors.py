"""Tests that results are unchanged when shuffle output is lost mid-job, as happens on executor failure."""

import threading
from contextlib import contextmanager

import pytest

from phrasemill.plans import phrases
from tests.support import assert_same_rows, collect_rows


@contextmanager
def losing_every_shuffle_once(spark):
    """Unregister each new shuffle's map output soon after it appears. Yield the set of affected shuffle IDs."""
    tracker = spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()
    stop_event = threading.Event()
    lost_shuffle_ids = set()
    first_id = spark.sparkContext._jsc.sc().newShuffleId()

    def unregister_map_outputs():
        while not stop_event.wait(0.005):
            latest_id = max(lost_shuffle_ids, default=first_id)
            for shuffle_id in (
                set(range(max(first_id, latest_id - 4), latest_id + 12))
                - lost_shuffle_ids
            ):
                if tracker.getNumAvailableOutputs(shuffle_id):
                    tracker.unregisterAllMapAndMergeOutput(shuffle_id)
                    lost_shuffle_ids.add(shuffle_id)

    fault_injector = threading.Thread(target=unregister_map_outputs)
    fault_injector.start()
    try:
        yield lost_shuffle_ids
    finally:
        stop_event.set()
        fault_injector.join()


@pytest.mark.parametrize("query", [phrases.top_bigrams])
def test_lost_shuffles_are_recomputed_to_the_same_result(
    spark, odd_tables, request, query
):
    expected = collect_rows(query(spark, odd_tables))
    request.getfixturevalue("no_broadcasts")
    with losing_every_shuffle_once(spark) as lost_shuffle_ids:
        actual = collect_rows(query(spark, odd_tables))
    assert len(lost_shuffle_ids) >= 5
    assert_same_rows(actual, expected)

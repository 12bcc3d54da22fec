"""Tests for file I/O: plain feed directories, CSV round trips and the scratch directory."""

import gzip
import random
from types import SimpleNamespace

import pytest
from phrasemill.session import get_checkpoint_dir
from phrasemill.sources import filesystem, scratch

HEADER = "publish_date,headline_text,headline_id"


def test_scratch_scope_deletes_only_its_own_tables(spark):
    unscoped_df = scratch.materialize(spark.range(3), "outside")
    with scratch.scratch_scope(spark):
        scoped_files = scratch.materialize(unscoped_df, "inside").inputFiles()
        assert all(filesystem.exists(spark, file) for file in scoped_files)
    assert unscoped_df.count() == 3 and not any(
        filesystem.exists(spark, file) for file in scoped_files
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_checkpoint_dir_is_required_on_cluster(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        sparkContext=spark_context, conf={"spark.checkpoint.dir": "hdfs:///c/"}
    )
    assert get_checkpoint_dir(configured_session) == "hdfs:///c"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))

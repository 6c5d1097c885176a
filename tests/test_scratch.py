from contextlib import ExitStack

import pytest

from tallystar.sources import files
from tallystar.sources.scratch import releasing_shuffles, working_tables

SHUFFLE_CLEANUP_CONFIG_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def test_overlapping_shuffle_cleanup_contexts_restore_session_config(spark, configure):
    configure({SHUFFLE_CLEANUP_CONFIG_KEY: "false"})
    with ExitStack() as stack:
        with releasing_shuffles(spark):
            stack.enter_context(releasing_shuffles(spark))
        assert spark.conf.get(SHUFFLE_CLEANUP_CONFIG_KEY) == "true"
    assert spark.conf.get(SHUFFLE_CLEANUP_CONFIG_KEY) == "false"


def test_failed_job_deletes_temp_tables_and_restores_session_config(spark, configure):
    configure({SHUFFLE_CLEANUP_CONFIG_KEY: "false"})
    with pytest.raises(Exception, match="is not true"), working_tables(
        spark
    ) as materialize:
        written_files = materialize(spark.range(3)).inputFiles()
        materialize(spark.range(3).where("assert_true(id < 0) IS NULL"))
    assert written_files and not any(
        files.exists(spark, path) for path in written_files
    )
    assert spark.conf.get(SHUFFLE_CLEANUP_CONFIG_KEY) == "false"

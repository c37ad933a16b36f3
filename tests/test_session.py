"""Tests that concurrent steps behave as if they ran in the calling thread."""

from pathlib import Path

import pytest

from periodburn.session import run_concurrently
from periodburn.sources.folders import materialize, scratch_space
from periodburn.sources.inputs import PREMIUM_INPUTS, Sources
from periodburn.sources.tables import SchemaMismatchError


def test_concurrent_steps_materialize_in_callers_scratch_space(spark):
    with scratch_space(spark) as path:
        dfs = run_concurrently(
            spark,
            lambda: materialize(spark.range(1)),
            lambda: materialize(spark.range(2)),
        )
        assert [df.count() for df in dfs] == [1, 2]
        assert all(
            Path(path).name in file_path for df in dfs for file_path in df.inputFiles()
        )


def test_open_reuses_already_opened_inputs(spark, small_dir):
    sources = Sources.in_folder(spark, small_dir)
    proposals_df = sources.proposals
    sources.open(*PREMIUM_INPUTS)
    assert sources.proposals is proposals_df


def test_open_raises_on_missing_column(spark, small_dir):
    sources = Sources.in_folder(spark, small_dir, contract_links=spark.range(1))
    with pytest.raises(SchemaMismatchError, match="contract_id is missing"):
        sources.open(*PREMIUM_INPUTS)

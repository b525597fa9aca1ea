from functools import partial
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from cardhouse.runtime.scratch import materialize, get_scratch_root, tidied_up
from cardhouse.runtime.session import run_concurrently


def get_input_folder(df):
    return Path(urlparse(df.inputFiles()[0]).path).parent


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    assert get_input_folder(materialize(spark.range(3))).parent == Path(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_cluster_requires_shared_checkpoint_dir():
    cluster = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(cluster)


def test_cleanup_removes_only_dirs_created_by_context_and_its_threads(spark):
    existing_dir = get_input_folder(materialize(spark.range(3)))
    with tidied_up(spark):
        materialize_range = partial(materialize, spark.range(3))
        new_dirs = [
            get_input_folder(df)
            for df in (
                materialize_range(),
                *run_concurrently(spark, materialize_range, materialize_range),
            )
        ]
        assert all(folder.exists() for folder in new_dirs)

    assert existing_dir.exists()
    assert not any(folder.exists() for folder in new_dirs)

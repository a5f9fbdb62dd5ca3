from pathlib import Path
from types import SimpleNamespace

import pytest

from slotwise.storage import (
    cached,
    checkpoint,
    validate_no_overlap,
    get_shared_folder,
    new_work_folder,
)


def session_without_shared_folder(master: str) -> SimpleNamespace:
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=lambda folder: None,
    )
    return SimpleNamespace(conf={}, sparkContext=context)


@pytest.mark.parametrize(
    "output", ["/data/in", "/data/in/", "/data", "/", "file:///data/other/../in"]
)
def test_rejects_output_path_that_equals_or_contains_input(spark, output):
    with pytest.raises(ValueError, match="equals or contains"):
        validate_no_overlap(spark, output, "/data/in")


@pytest.mark.parametrize("output", ["/data/i", "/data/input", "/data/out"])
def test_accepts_sibling_output_path(spark, output):
    validate_no_overlap(spark, output, "/data/in")


def test_work_folders_are_unique_and_under_shared_folder(spark):
    folders = {new_work_folder(spark, "job") for _ in range(3)}
    assert len(folders) == 3
    assert all(folder.startswith(get_shared_folder(spark)) for folder in folders)


def test_shared_folder_falls_back_to_local_disk_only_in_local_mode():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(session_without_shared_folder("yarn"))
    assert Path(get_shared_folder(session_without_shared_folder("local[2]"))).is_dir()


def test_checkpoint_survives_source_overwrite(spark, tmp_path):
    spark.range(5).write.parquet(str(tmp_path / "numbers"))
    checkpointed_df = checkpoint(spark.read.parquet(str(tmp_path / "numbers")))
    spark.range(1).write.mode("overwrite").parquet(str(tmp_path / "numbers"))
    assert checkpointed_df.count() == 5


def test_nested_cached_block_does_not_unpersist_outer_cache(spark):
    with cached(spark.range(7)) as df:
        with cached(df):
            pass
        assert df.storageLevel.useDisk
    assert not df.storageLevel.useDisk

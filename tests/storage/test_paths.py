from pathlib import Path
from types import SimpleNamespace
from urllib.parse import unquote, urlparse

import pytest

from coldtally.storage.paths import publish, replacing
from coldtally.storage.scratch import pin, shared_folder, unpin


def test_publish_backs_up_previous_output(spark, folder):
    publish(spark.range(3), folder / "table")
    assert publish(spark.range(5), folder / "table").count() == 5
    [backup_name] = (folder / "_previous").names()
    assert spark.read.parquet((folder / "_previous" / backup_name).path).count() == 3


def test_failed_write_preserves_previous_output_and_removes_staging_dir(spark, folder):
    publish(spark.range(3), folder / "table")
    with pytest.raises(ZeroDivisionError), replacing(folder / "table") as staging_dir:
        spark.range(9).write.parquet(staging_dir.path)
        raise ZeroDivisionError
    assert folder.names() == ["table"]
    assert spark.read.parquet((folder / "table").path).count() == 3


def test_create_text_does_not_overwrite_existing_file(folder):
    (folder / "note").create_text("primeira versão")
    with pytest.raises(FileExistsError):
        (folder / "note").create_text("second")
    assert (
        Path(folder, "note").read_text(encoding="utf-8")
        == (folder / "note").read_text()
    )


def test_pin_writes_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(checkpoint_dir in file for file in pin(spark.range(3)).inputFiles())


def test_unpin_deletes_only_pinned_tables(spark, folder):
    dfs = pin(spark.range(3)), pin(spark.range(3)), folder.store(spark.range(3))
    files = [Path(unquote(urlparse(df.inputFiles()[0]).path)) for df in dfs]
    unpin(dfs[0], dfs[1].select("id"), dfs[2])
    assert [file.exists() for file in files] == [False, True, True]


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))

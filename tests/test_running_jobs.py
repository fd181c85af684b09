"""Test the command-line interface and job output locations."""

from types import SimpleNamespace
from unittest.mock import Mock

import pytest
from kinsift.plans.dialogue import dialogue_mllib_signatures
from kinsift.storage import resolve_output_folder, save_table, get_shared_folder
from tests.support import rows


def test_default_output_folder_is_unique_and_under_checkpoint_dir(spark):
    assert resolve_output_folder(spark, None).startswith(
        spark.conf.get("spark.checkpoint.dir") + "/"
    )
    assert resolve_output_folder(spark, None) != resolve_output_folder(spark, None)


def test_cluster_requires_configured_checkpoint_dir():
    spark_context = Mock(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
    assert (
        get_shared_folder(
            SimpleNamespace(
                conf={"spark.checkpoint.dir": "/shared"}, sparkContext=spark_context
            )
        )
        == "/shared"
    )
    spark_context.setCheckpointDir.assert_called_once_with("/shared")


def test_save_table_only_overwrites_tables(spark, tmp_path):
    save_table(spark.range(3), str(tmp_path))
    assert save_table(spark.range(2), str(tmp_path)).count() == 2
    (tmp_path / "notes.txt").write_text("keep")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError):
            save_table(spark.range(1), str(path))
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_rerun_overwrites_rows_and_backs_up_previous_run_files(spark, tmp_path):
    spark.range(5).write.mode("append").parquet(str(tmp_path))
    original_files = {file.name: file.read_bytes() for file in tmp_path.iterdir()}
    for n_rows in (3, 2):
        save_table(spark.range(n_rows), str(tmp_path))
        assert spark.read.parquet(str(tmp_path)).count() == n_rows
    (backup_folder,) = tmp_path.glob("_replaced-*")
    assert {
        file.name: file.read_bytes() for file in backup_folder.iterdir()
    } == original_files


def test_overwrite_backs_up_external_files_added_to_current_run_table(spark, tmp_path):
    save_table(spark.range(3), str(tmp_path))
    (tmp_path / "_notes").write_text("keep")
    assert save_table(spark.range(2), str(tmp_path)).count() == 2
    assert [file.read_text() for file in tmp_path.glob("_replaced-*/_notes")] == [
        "keep"
    ]


def test_saving_model_backs_up_existing_folder(spark, odd_source, tmp_path):
    (tmp_path / "mllib_model").mkdir()
    (tmp_path / "mllib_model/notes.txt").write_text("keep")
    dialogue_mllib_signatures(spark, odd_source, str(tmp_path))
    assert (tmp_path / "mllib_model/metadata").is_dir()
    assert [
        file.read_text() for file in tmp_path.glob("_replaced-*/mllib_model/notes.txt")
    ] == ["keep"]

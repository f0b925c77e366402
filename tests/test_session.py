from types import SimpleNamespace

import pytest

from fleettrail import session


def test_checkpoint_writes_to_configured_directory(spark):
    files = session.checkpoint(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_does_not_fall_back_to_local_directory(master):
    fake_spark = SimpleNamespace(
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
        conf={},
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_shared_folder(fake_spark)


def test_settings_are_restored(spark):
    original_conf = spark.conf.getAll
    with session.settings(
        spark, {"spark.sql.shuffle.partitions": 99, "spark.fleettrail.maxGroupRows": 1}
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "99"
    assert spark.conf.getAll == original_conf


def test_replacing_checkpoint_deletes_only_checkpoint_files(spark, tmp_path):
    previous_df = session.checkpoint(spark.range(3))
    file, *_ = previous_df.inputFiles()
    assert (
        session.checkpoint(previous_df.filter("id > 0"), replacing=previous_df).count()
        == 2
    )
    assert not session.glob(spark, file)

    spark.range(3).write.parquet(str(tmp_path / "theirs"))
    external_df = spark.read.parquet(str(tmp_path / "theirs"))
    with pytest.raises(KeyError):
        session.checkpoint(external_df, replacing=external_df)
    assert external_df.count() == 3

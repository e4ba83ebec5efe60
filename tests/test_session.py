import pytest

from barsmith.session import scratch_root


class _Conf:
    def get(self, key, default=None):
        return default


class _Context:
    def __init__(self, master):
        self.master = master

    def getCheckpointDir(self):
        return None


class _Session:
    def __init__(self, master):
        self.conf = _Conf()
        self.sparkContext = _Context(master)


def test_cluster_without_shared_folder_refuses():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_root(_Session("spark://cluster:7077"))


def test_configured_folder_is_used(spark):
    assert scratch_root(spark) == spark.conf.get("spark.checkpoint.dir").rstrip("/")

"""The shared work folder comes from the session."""

from __future__ import annotations

from postlens.runtime import new_run_folder, work_root


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Context:
    def __init__(self):
        self.dir = None

    def getCheckpointDir(self):
        return self.dir

    def setCheckpointDir(self, path):
        self.dir = path


class _Session:
    def __init__(self, values):
        self.conf = _Conf(values)
        self.sparkContext = _Context()


def test_named_checkpoint_folder_is_used(spark):
    assert work_root(spark) == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    a, b = new_run_folder(spark, "job"), new_run_folder(spark, "job")
    assert a != b and a.startswith(work_root(spark))


def test_falls_back_to_the_warehouse_when_unset():
    session = _Session({"spark.sql.warehouse.dir": "hdfs://cluster/warehouse/"})
    assert work_root(session) == "hdfs://cluster/warehouse/postlens-work"
    assert session.sparkContext.dir == "hdfs://cluster/warehouse/postlens-work"

"""Choice of the folder that jobs write their tables to.

A stand-in session is used so the cases without ``spark.checkpoint.dir``
can be tried even where the environment sets it.
"""

from __future__ import annotations

import pytest

from adtrail.workspace import checkpoint_root, run_folder


class _Context:
    def __init__(self, master: str, folder: str | None = None):
        self.master = master
        self.folder = folder

    def getCheckpointDir(self):
        return self.folder

    def setCheckpointDir(self, folder: str) -> None:
        # Spark adds a unique subfolder below the given one.
        self.folder = f"file:{folder}/0f1e2d"


class _Conf:
    def __init__(self, values: dict[str, str]):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)

    def set(self, key, value):
        raise AssertionError("the checkpoint setting cannot change in a running session")


class _Session:
    def __init__(self, master: str, values: dict[str, str] | None = None):
        self.conf = _Conf(values or {})
        self.sparkContext = _Context(master)


def test_setting_is_used_and_given_to_the_context():
    s = _Session("yarn", {"spark.checkpoint.dir": "hdfs://shared/ck/"})
    assert checkpoint_root(s) == "hdfs://shared/ck"
    # Reliable DataFrame checkpoints go below the same shared folder.
    assert "hdfs://shared/ck" in s.sparkContext.folder


def test_local_session_without_setting_gets_one_folder_for_the_session():
    s = _Session("local[2]")
    first = checkpoint_root(s)
    assert first.startswith("file:") and s.sparkContext.folder.rstrip("/") == first
    assert checkpoint_root(s) == first
    assert run_folder(s, "report").startswith(f"{first}/adtrail/report/")
    assert run_folder(s, "report") != run_folder(s, "report")


def test_cluster_session_without_setting_fails():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_root(_Session("spark://head:7077"))

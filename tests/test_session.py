"""The checkpoint folder: a cluster must name a shared one; only a local session gets a made-up one."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from lendspark.session import ensure_checkpoint_dir


class _Context:
    def __init__(self, master: str, current: str | None = None):
        self.master = master
        self.current = current

    def getCheckpointDir(self):
        return self.current

    def setCheckpointDir(self, path: str):
        self.current = path


def _session(master: str, configured: str | None = None, current: str | None = None):
    conf = SimpleNamespace(get=lambda key, default=None: configured if key == "spark.checkpoint.dir" else default)
    return SimpleNamespace(sparkContext=_Context(master, current), conf=conf)


def test_cluster_without_setting_is_refused():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        ensure_checkpoint_dir(_session("yarn"))


def test_cluster_setting_is_used():
    assert ensure_checkpoint_dir(_session("yarn", configured="hdfs://shared/ckpt")) == "hdfs://shared/ckpt"


def test_existing_folder_wins():
    assert ensure_checkpoint_dir(_session("k8s://x", configured="s3://a", current="s3://b")) == "s3://b"


def test_local_session_gets_a_folder():
    assert ensure_checkpoint_dir(_session("local[2]"))

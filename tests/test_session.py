"""Where checkpoints go: the configured shared folder, a local fallback only in local mode."""

from __future__ import annotations

import os
import subprocess
import sys
from pathlib import Path
from types import SimpleNamespace

import pytest

from rillet.session import checkpoint_root


class _Conf:
    def __init__(self, values: dict):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)

    def set(self, key, value):
        self.values[key] = value


def _session(master: str, conf: dict, context_dir: str | None = None):
    set_dirs = []
    sc = SimpleNamespace(master=master, getCheckpointDir=lambda: context_dir, setCheckpointDir=set_dirs.append)
    return SimpleNamespace(conf=_Conf(conf), sparkContext=sc), set_dirs


def test_cluster_without_a_shared_folder_is_refused():
    spark, _ = _session("yarn", {})
    with pytest.raises(ValueError):
        checkpoint_root(spark)


def test_configured_folder_is_used_as_given():
    spark, set_dirs = _session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/checkpoints"})
    assert checkpoint_root(spark) == "hdfs:///shared/checkpoints"
    assert set_dirs == ["hdfs:///shared/checkpoints"]


def test_folder_set_on_the_context_is_kept():
    spark, set_dirs = _session("yarn", {}, context_dir="hdfs:///shared/rdd-checkpoints")
    assert checkpoint_root(spark) == "hdfs:///shared/rdd-checkpoints"
    assert set_dirs == []


def test_local_session_without_a_folder_gets_a_temporary_one(tmp_path):
    # A session of its own in a process without any configured defaults.
    code = """
from rillet.plans.stored import stored
from rillet.session import checkpoint_root, local_session
spark = local_session(1, 1)
assert spark.conf.get("spark.checkpoint.dir", None) is None
root = checkpoint_root(spark)
assert root and checkpoint_root(spark) == root
assert stored(spark.range(3), "numbers").count() == 3
print("whole")
"""
    env = os.environ | {"SPARK_CONF_DIR": str(tmp_path), "PYTHONPATH": str(Path(__file__).resolve().parent.parent), "TMPDIR": str(tmp_path)}
    done = subprocess.run([sys.executable, "-c", code], env=env, cwd=tmp_path, capture_output=True, text=True, timeout=300)
    assert done.stdout.strip().endswith("whole"), done.stderr[-2000:]

"""Shared folders: the checkpoint folder is read from the session and only
chosen by the library for a local session that has none."""

from __future__ import annotations

import os
import subprocess
import sys
import tempfile

SCRIPT = """
import sys
sys.path.insert(0, {root!r})
from downfield.session import build_session, checkpoint_dir, output_root
spark = build_session("local[2]")
path = checkpoint_dir(spark)
assert output_root(spark).startswith(path)
assert spark.range(5).checkpoint().count() == 5
print("CHECKPOINT", path)
"""


def test_local_session_without_checkpoint_setting_gets_one():
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = dict(os.environ, SPARK_CONF_DIR=tempfile.mkdtemp(prefix="empty-conf-"))
    out = subprocess.run([sys.executable, "-c", SCRIPT.format(root=root)], env=env,
                         capture_output=True, text=True, timeout=600)
    assert out.returncode == 0, out.stderr[-2000:]
    assert "CHECKPOINT" in out.stdout


def test_session_setting_is_used(spark):
    from downfield.session import checkpoint_dir
    assert checkpoint_dir(spark) == spark.conf.get("spark.checkpoint.dir")

"""The shared working folder comes from the session's checkpoint setting."""

from __future__ import annotations

import os

from bedcast.session import checkpoint_root, fresh_folder


def test_fresh_folders_live_under_the_checkpoint_root(spark):
    root = checkpoint_root(spark)
    assert root == spark.sparkContext.getCheckpointDir()
    a, b = fresh_folder(spark, "x"), fresh_folder(spark, "x")
    plain = root[len("file:"):] if root.startswith("file:") else root
    assert a != b and a.startswith(plain.rstrip("/")) and not os.path.exists(a)

"""The command-line entry point runs a job and writes its result."""

from __future__ import annotations

import os
import subprocess
import sys

import pytest

from kestrel.__main__ import resolve
from kestrel.plans import ratings

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_resolve_names_a_job():
    assert resolve("ratings.popular_items") is ratings.popular_items
    with pytest.raises(SystemExit):
        resolve("ratings.no_such_job")
    with pytest.raises(SystemExit):
        resolve("popular_items")


def test_runs_a_job_to_parquet(sf_small, scratch_dir):
    out = os.path.join(scratch_dir, "popular")
    env = dict(os.environ, PYTHONPATH=ROOT)
    done = subprocess.run([sys.executable, "-m", "kestrel", "ratings.popular_items", sf_small, "--out", out,
                           "--master", "local[2]"], env=env, capture_output=True, text=True, timeout=600)
    assert done.returncode == 0, done.stderr[-2000:]
    assert any(name.endswith(".parquet") for name in os.listdir(out))

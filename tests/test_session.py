"""Test the library's Spark session and cluster requirements."""

import subprocess
import sys
from types import SimpleNamespace

import pytest
from pyspark import cloudpickle

from reelmatch.files import HadoopPath, ExecutorFolder
from reelmatch.formats.markup import Page
from reelmatch.session import default_settings


def make_fake_cluster_session(settings):
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=settings, sparkContext=context)


def test_default_settings_respect_user_config_and_are_unset_on_exit(spark, configure):
    configure("spark.example.chosen", "mine")
    with default_settings(
        spark, {"spark.example.chosen": "a", "spark.example.open": "b"}
    ):
        assert spark.conf.get("spark.example.chosen") == "mine"
        assert spark.conf.get("spark.example.open") == "b"
    assert spark.conf.get("spark.example.open", None) is None


def test_task_code_runs_without_package_installed(tmp_path):
    script = "import pickle, sys; print(len(pickle.load(sys.stdin.buffer)('<p><p>').elements))"
    worker = subprocess.run(
        [sys.executable, "-c", script],
        input=cloudpickle.dumps(Page),
        capture_output=True,
        cwd=tmp_path,
    )
    assert worker.stdout.strip() == b"2"


def test_failed_task_leaves_no_partial_file(spark, tmp_path):
    folder = ExecutorFolder(HadoopPath(spark, str(tmp_path)).uri())
    with pytest.raises(ZeroDivisionError), folder.create("report") as sink:
        sink.write(b"half")
        raise ZeroDivisionError
    assert folder.read("report") is None and not list(tmp_path.iterdir())

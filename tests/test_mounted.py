"""Tests that direct task writes to mounted storage behave like Spark's writer on other storage."""

from pathlib import Path

import pytest
from epitide.sources.outputs import OutputFolder
from tests.results import get_file_mtimes


def test_interrupted_write_leaves_no_visible_output(spark, tmp_path):
    output = OutputFolder(spark, str(tmp_path))
    with pytest.raises(RuntimeError), output.mounted_draft("configs") as staging_dir:
        Path(staging_dir, "first.json").write_text("{}")
        raise RuntimeError("stopped for the test")
    assert not output.holds("configs") and not get_file_mtimes(tmp_path)

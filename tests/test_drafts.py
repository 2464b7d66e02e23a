"""Tests for staging files and committing them by renaming them to their target paths."""

import pytest

from spendspark import filesystem
from spendspark.sinks import drafts
from tests.building import table


def test_commit_is_idempotent_but_fails_on_missing_staged_file(spark, mounted):
    root = filesystem.qualify_path(spark, mounted.filled({"1/x": "old"}))
    with filesystem.temp_directory(spark, f"{root}/_staging") as staging_dir:
        staged_files = drafts.write_staged_files(
            table("target string, text string", [("1%2Fx", "new")]), staging_dir, "\n"
        )
        assert mounted.contents()["1/x"] == "old"
        for _ in range(2):
            drafts.commit_staged_files(staged_files, root)
    assert mounted.contents() == {"1/x": "new\n"}
    with pytest.raises(FileNotFoundError):
        drafts.commit_staged_files(staged_files, root)

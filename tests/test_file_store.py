"""Tests for file-based stores on disk. All file contents, including the corrupt ones, are synthetic."""

import json

from spendspark.file_access import arrow_schema, to_record_batches
from tests.building import day, table


def test_small_files_share_a_batch_and_large_files_do_not():
    files = [{"content": bytes(length)} for length in [2 << 20] * 2 + [10] * 500]
    batches = list(to_record_batches(files, arrow_schema("content binary")))
    assert [len(batch) for batch in batches] == [1, 1, 500]
    assert [file for batch in batches for file in batch.to_pylist()] == files

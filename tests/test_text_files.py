"""Test that all visible files, including empty ones, are read with either listing method."""

import os

import pytest
from pyarrow.fs import LocalFileSystem, SubTreeFileSystem

from accountlens.sources import text_files


@pytest.mark.parametrize("own_file_system", [False, True])
def test_batched_listing_finds_all_visible_files(
    spark, tmp_path, monkeypatch, own_file_system
):
    monkeypatch.setattr(text_files, "ENTRIES_PER_BATCH", 3)
    contents = {
        f"{parent}call {i}%.txt": "x" * (i % 2)
        for parent in ("", "Zoë/")
        for i in range(15)
    }
    for name, content in {**contents, "_staging/a.txt": "", "Zoë/.hidden": ""}.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(content)
        os.utime(tmp_path / name, (86_400, 86_400))

    subtree_fs = (
        SubTreeFileSystem(str(tmp_path), LocalFileSystem()) if own_file_system else None
    )
    rows = text_files.read_text_files(spark, tmp_path, file_system=subtree_fs).collect()
    assert sorted((row.file_path, row.content) for row in rows) == sorted(
        contents.items()
    )
    assert len({row.modified_at for row in rows}) == 1

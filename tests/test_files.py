"""Tests for atomic file publishing."""

from __future__ import annotations

from loadcurve.storage.files import Folder


def test_publish_creates_parent_directory_before_rename(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    parent_exists_at_rename = []
    real_fs = folder._fs

    class FileSystemSpy:
        def __getattr__(self, name: str):
            if name == "rename":
                parent_exists_at_rename.append((tmp_path / "lists").is_dir())
            return getattr(real_fs, name)

    folder._fs = FileSystemSpy()
    folder.publish_text("lists/1.json", "[]")
    assert (
        parent_exists_at_rename == [True] and folder.read_text("lists/1.json") == "[]"
    )

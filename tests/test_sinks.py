"""Listings of folders that the test makes."""

from __future__ import annotations

from basinflow.sources.sinks import file_manifest


def test_only_files_of_the_exact_extension_are_listed(spark, tmp_path):
    names = ["a.tif", "b.TIF", "c.tif.txt", ".tif", ".hidden.tif", "_d.tif", "e.f.tif", "tif", "g.tiff", "h."]
    for name in [*names, "sub.tif/a.tif"]:
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).touch()
    found = {r.name: r.path for r in file_manifest(spark, f"{tmp_path}/").collect()}
    assert found == {n: f"{tmp_path}/{n}" for n in ("a.tif", ".hidden.tif", "_d.tif", "e.f.tif")}
    assert [r.name for r in file_manifest(spark, str(tmp_path), ".txt").collect()] == ["c.tif.txt"]
    assert file_manifest(spark, str(tmp_path), ".png").collect() == []

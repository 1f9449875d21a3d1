"""Verify that the Python examples in the README run unmodified."""

from __future__ import annotations

import re
from pathlib import Path

import pressbox
from tests.support import brute_force


def test_readme_examples_run(spark, small_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(pressbox, "build_session", lambda master: spark)
    archive = brute_force.Archive(small_dir)
    loaded_entries = (entry for [(entry, _)] in archive.batting_loads(["2024"]))
    source_name = next(
        e.source for e in loaded_entries if archive.releases[e.tag]["version"] == "2025"
    )
    namespace = {
        "data_dir": small_dir,
        "work_dir": str(tmp_path),
        "source_name": source_name,
    }

    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    for example in re.findall(r"```python\n(.*?)```", readme, re.DOTALL):
        exec(example, namespace)
    assert namespace["rows"].count() > 0 and namespace["cited"].count() == 1

"""Test that the Python examples in the README run as written."""

from __future__ import annotations

import os
import re
from importlib.resources import files


def test_readme_examples_run(spark, tiny_dir, tmp_path):
    dirs = {"data_dir": tiny_dir, "work_dir": str(tmp_path)}
    namespace = {"spark": spark, "tokenizer_dir": os.environ["TOKENIZER_DIR"], **dirs}
    readme = files("pressbox.llm").joinpath("README.md").read_text(encoding="utf-8")
    for example in re.findall(r"```python\n(.*?)```", readme, re.DOTALL):
        exec(example, namespace)
    total = namespace["docs"].count()
    assert all(
        0 < namespace[df_name].count() < total
        for df_name in ("trimmed", "english", "civil", "good")
    )
    assert (
        spark.read.parquet(f"{tmp_path}/shards").count()
        == namespace["sequences"].count()
    )

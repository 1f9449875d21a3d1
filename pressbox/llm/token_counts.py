"""Count byte-pair encoding (BPE) tokens, applying merges with a heap and a linked list."""

from __future__ import annotations

import json
from pathlib import Path

from pyspark.sql import DataFrame

from pressbox.errors import RequestError
from pressbox.llm.frames import with_udf_fields
from pressbox.llm.tasks.byte_pairs import TokenCounter

_MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)
_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip")


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens`` for each document in a single pass without a shuffle.

    ``tokenizer_path`` points to a byte-level BPE in the tokenizers library's JSON format. It is
    read on the driver and serialized with the tasks. The token count is the number of bytes minus
    the number of merges; no token ids are generated. It matches the library's count without
    BOS/EOS tokens, so a special token that appears in the text counts as one token.

    Null or empty text has zero bytes and tokens. Rows are counted independently, regardless of
    their other columns. A word of n bytes takes O(n log n) time.
    """
    config = json.loads(Path(tokenizer_path).read_bytes())
    if not _is_plain_byte_level(config):
        raise RequestError(f"{tokenizer_path} is not a plain byte-level BPE.")
    merges = [
        tuple(merge.split(" ") if isinstance(merge, str) else merge)
        for merge in config["model"]["merges"]
    ]
    special_tokens = [token["content"] for token in config["added_tokens"]]
    return with_udf_fields(
        docs, TokenCounter(merges, special_tokens), "n_bytes long, n_tokens long"
    )


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        model["type"] == "BPE"
        and not any(map(model.get, _MODEL_OPTIONS))
        and config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            " " in token["content"] or any(map(token.get, _TOKEN_OPTIONS))
            for token in config["added_tokens"]
        )
    )

"""Fault injection helpers that fail a job immediately before or after it commits."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from pressbox.sources.folders import Folder


@contextmanager
def _inject_write_failure(place: str, after_writing: bool) -> Iterator[None]:
    original_create = Folder.create_document

    def create_or_fail(folder: Folder, name: str, document: dict) -> None:
        should_fail = f"/{place}" in "/" + "/".join(folder.child(name).split("/")[-3:])
        if after_writing or not should_fail:
            original_create(folder, name, document)
        if should_fail:
            raise InterruptedError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Folder, "create_document", create_or_fail)
        with pytest.raises(Exception, match="stopped by the test"):
            yield


def fail_before_write(place: str):
    """Inject and expect a failure just before the block writes a document at ``place``."""
    return _inject_write_failure(place, after_writing=False)


def fail_after_write(place: str):
    """Inject and expect a failure just after the block writes a document at ``place``."""
    return _inject_write_failure(place, after_writing=True)

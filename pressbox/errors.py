"""Exceptions and warnings raised by pressbox."""

from __future__ import annotations

import difflib
from collections.abc import Iterable


class PressboxError(Exception):
    """Base class for all pressbox errors."""


class RequestError(PressboxError, ValueError):
    """The request is invalid, such as an unknown name or conflicting arguments."""


class DataUnavailableError(PressboxError):
    """The request is valid, but no trusted data is available for it."""


class UnsupportedReleaseError(DataUnavailableError):
    """The release has a schema version that this client cannot read."""


class StaleDataError(PressboxError):
    """Strict mode rejected a fallback from the requested release."""


class SchemaMismatchError(PressboxError):
    """A table's columns or types differ from its declared schema."""


class ConcurrentWriteError(PressboxError):
    """Another writer changed the same store first."""


class CanaryError(PressboxError):
    """At least one end-to-end check of a source failed."""


class PressboxWarning(UserWarning):
    """Base class for all pressbox warnings."""


class StaleDataWarning(PressboxWarning):
    """Data was served from a release other than the latest or requested one."""


class SkippedDataWarning(PressboxWarning):
    """A job skipped some of its sources or files and continued."""


def require_known(
    kind: str, names: Iterable[object], valid_names: Iterable[str]
) -> None:
    """Raise ``RequestError`` for the first unknown name, suggesting the closest valid match."""
    choices = list(valid_names)
    for name in names:
        if name in choices:
            continue
        message_parts = [f"Unknown {kind}: {name!r}."]
        message_parts += [
            f"Perhaps {suggestion!r} was meant."
            for suggestion in difflib.get_close_matches(str(name), choices, n=1)
        ]
        message_parts.append(f"Choose from: {', '.join(choices) or 'nothing'}.")
        raise RequestError(" ".join(message_parts))

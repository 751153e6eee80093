"""Exceptions and validation helpers for job inputs and settings."""

from collections.abc import Mapping, Sequence


class StrandwiseError(ValueError):
    """Base class for this library's exceptions."""


class SchemaError(StrandwiseError):
    """A table is missing required columns or has incompatible column types."""


class SettingError(StrandwiseError):
    """A job setting, such as a model name, distance measure or numeric parameter, is invalid."""


class EmptyVocabularyError(StrandwiseError):
    """No sequence is long enough to produce a shingle."""


class TooFewVectorsError(StrandwiseError):
    """There are fewer distinct vectors than clusters."""


class DimensionError(StrandwiseError):
    """The vector dimension exceeds an operation's limit or does not match the model."""


def require_one_of(setting: str, value: str, choices: Sequence[str]) -> None:
    """Raise ``SettingError`` unless ``value`` exactly matches one of ``choices``."""
    if value not in choices:
        raise SettingError(
            f"unknown {setting} {value!r}; choose from {', '.join(choices)}"
        )


def require_same_settings(previous: Mapping, current: Mapping, run_dir: str) -> None:
    """Raise ``SettingError`` if the run in ``run_dir`` is resumed with different settings."""
    for name, value in current.items():
        if previous.get(name) != value:
            raise SettingError(
                f"the run in {run_dir} began with {name} {previous.get(name)}, not {value}; "
                "start a new run instead"
            )

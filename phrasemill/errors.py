"""Exceptions that callers can handle."""


class MissingSourceError(FileNotFoundError):
    """An input folder, file, column or stored result does not exist."""


class SettingsChangedError(ValueError):
    """A stored result for the same data was made with other settings or word lists."""


class InvalidPatternError(ValueError):
    """A word pattern is not a valid Java regular expression."""


class EmptyCorpusError(ValueError):
    """The corpus is empty after tokenising and filtering."""

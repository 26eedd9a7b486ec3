"""Typed errors for unusable inputs, so a scheduler can tell them apart."""


class InputError(Exception):
    """An input cannot be loaded."""


class InputMissing(InputError, FileNotFoundError):
    """The input path does not exist."""


class InputEmpty(InputError):
    """The input has no header (an empty file or folder)."""


class InputMalformed(InputError, ValueError):
    """The input lacks required columns or holds unreadable rows."""

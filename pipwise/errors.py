"""Exceptions that abort a job."""


class PipwiseError(Exception):
    """Base class for all pipwise exceptions."""


class MissingSourceError(PipwiseError, FileNotFoundError):
    """An input path doesn't exist or contains no committed output."""


class MissingColumnsError(PipwiseError, ValueError):
    """An input is missing required columns."""


class InvalidDataError(PipwiseError, ValueError):
    """An input contains invalid values that the caller chose to treat as fatal."""


class ConstantFactorError(InvalidDataError):
    """A risk factor is constant, so no sensitivity to it can be fitted."""


class ConvergenceError(PipwiseError, RuntimeError):
    """An iterative fit reached its iteration limit without converging."""


class StageFailedError(PipwiseError, RuntimeError):
    """A stage of the full analysis failed; `stage` is its name and `__cause__` is the underlying exception."""

    def __init__(self, stage: str, cause: BaseException) -> None:
        super().__init__(f"stage '{stage}' failed: {cause}")
        self.stage = stage

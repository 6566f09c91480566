"""Machine learning models for reviews and the product catalogue. All training is distributed."""


class ConvergenceError(RuntimeError):
    """Raised when a model does not converge within its iteration limit."""

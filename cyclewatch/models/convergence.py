"""The exception that iterative fits raise instead of returning an unconverged model."""


class ConvergenceError(RuntimeError):
    """Raised when a fit reaches its iteration limit without converging."""

    def __init__(self, model_name: str, max_steps: int):
        super().__init__(f"The {model_name} did not converge in {max_steps} steps")

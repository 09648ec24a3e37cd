"""Convergence criteria for iterative model fitting."""

from __future__ import annotations

from dataclasses import dataclass


class ConvergenceError(RuntimeError):
    """Raised when a fit reaches its iteration limit before converging."""


@dataclass(frozen=True)
class Solver:
    """Stopping criteria: converge on an update below ``tolerance``, or fail at ``max_steps``."""

    tolerance: float
    max_steps: int = 1000

    def require_converged(self, steps: int) -> None:
        """Raise ``ConvergenceError`` if the fit reached the iteration limit."""
        if steps >= self.max_steps:
            raise ConvergenceError(
                f"The fit did not reach {self.tolerance} in {steps} steps."
            )

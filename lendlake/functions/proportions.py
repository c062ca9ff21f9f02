"""Confidence intervals for binomial proportions."""

# The z-score for a two-sided 95% confidence interval.
_Z = 1.96


def wilson_interval(successes: str, trials: str) -> tuple[str, str]:
    """Return SQL for the Wilson score interval's lower and upper bounds; null for zero trials."""
    k = f"double({successes})"
    n = f"nullif(double({trials}), 0)"
    margin = f"{_Z} * sqrt({k} * ({n} - {k}) / {n} + {_Z**2 / 4})"
    lower, upper = (
        f"(({k} + {_Z**2 / 2} {sign} {margin}) / ({n} + {_Z**2}))" for sign in "-+"
    )
    return lower, upper

"""Rolling-window primitives over a ticker's last n bars, used to define indicators."""

from abc import ABC, abstractmethod
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column

# One value per bar: a Spark column, or an array inside a per-ticker task.
Series = Column | np.ndarray

# Tolerance per summed value, relative to the sum of squares. Smaller sums of squared deviations are rounding error.
_ROUNDING_TOLERANCE = 1e-15


class Rolling(ABC):
    """Rolling operations over one ticker's bars in date order.

    Windows count bars, not calendar days, and end at the current bar. A statistic over n bars is
    missing unless all n values are present. Division by zero also yields a missing value.
    """

    @abstractmethod
    def __getitem__(self, column: str) -> Series:
        """Return an input column cast to floating point."""

    @abstractmethod
    def position(self) -> Series:
        """Return the 1-based row number within the ticker."""

    @abstractmethod
    def back(self, x: Series, n: int) -> Series:
        """Lag `x` by n bars, or lead it if n is negative."""

    @abstractmethod
    def filled(self, x: Series, back: int = 0) -> Series:
        """Forward-fill `x`, then lag it by `back` bars."""

    @abstractmethod
    def running_sum(self, x: Series) -> Series:
        """Return the cumulative sum, ignoring missing values."""

    @abstractmethod
    def sum(self, x: Series, n: int) -> Series: ...

    @abstractmethod
    def min(self, x: Series, n: int) -> Series: ...

    @abstractmethod
    def max(self, x: Series, n: int) -> Series: ...

    @abstractmethod
    def level_deviation(self, x: Series, n: int, sample: bool = True) -> Series:
        """Return the short-window standard deviation of values, such as prices, much larger than their spread."""

    @abstractmethod
    def ratio(self, numerator: Series, divisor: Series) -> Series: ...

    @abstractmethod
    def known(self, x: Series) -> Series:
        """Return whether each value is non-null and finite."""

    @abstractmethod
    def where(
        self,
        condition: Series,
        then: Series | float,
        otherwise: Series | float | None = None,
    ) -> Series:
        """Return `then` where the condition is true, and `otherwise` where it is false or null."""

    @abstractmethod
    def abs(self, x: Series) -> Series: ...

    @abstractmethod
    def at_least(self, x: Series, floor: float) -> Series:
        """Clip `x` to a minimum of `floor`, replacing missing values with `floor`."""

    @abstractmethod
    def sqrt(self, x: Series) -> Series: ...

    @abstractmethod
    def log(self, x: Series) -> Series:
        """Return the natural logarithm, or a missing value for non-positive input."""

    def change(self, x: Series, n: int, back: int = 0) -> Series:
        """Return the relative change over the n bars ending `back` bars ago, forward-filling missing values."""
        return self.ratio(self.filled(x, back), self.filled(x, back + n)) - 1

    def coming_change(self, x: Series, n: int) -> Series:
        """Return the relative change over the next n bars."""
        level = self.filled(x)
        return self.ratio(self.back(level, -n), level) - 1

    def mean(self, x: Series, n: int) -> Series:
        return self.sum(x, n) / n

    def variance(self, x: Series, n: int) -> Series:
        """Return the sample variance of a return-like series; exactly 0 for a constant window."""
        total, sum_sq = self.sum(x, n), self.sum(x * x, n)
        centered_sum_sq = sum_sq - total * total / n
        return self.where(
            centered_sum_sq <= sum_sq * (n * _ROUNDING_TOLERANCE),
            0.0,
            centered_sum_sq / (n - 1),
        )

    def deviation(self, x: Series, n: int) -> Series:
        return self.sqrt(self.variance(x, n))

    def covariance(self, x: Series, y: Series, n: int) -> Series:
        return (self.sum(x * y, n) - self.sum(x, n) * self.sum(y, n) / n) / (n - 1)

    def correlation(self, x: Series, y: Series, n: int) -> Series:
        """Return the Pearson correlation, or a missing value if either series is constant.

        The result is clipped to [-1, 1] to guard against rounding error.
        """
        corr = self.ratio(
            self.covariance(x, y, n), self.deviation(x, n) * self.deviation(y, n)
        )
        return corr / self.at_least(self.abs(corr), 1.0)

    def slope(self, x: Series, n: int) -> Series:
        """Return the per-bar slope of the least-squares line through the last n values."""
        position = self.position()
        moment = self.sum(position * x, n) - (position - (n - 1) / 2) * self.sum(x, n)
        return moment / (n * (n * n - 1) / 12)

    def intercept(self, x: Series, n: int) -> Series:
        """Return the value of the least-squares line at the oldest bar in the window."""
        return self.mean(x, n) - self.slope(x, n) * ((n - 1) / 2)


Formulas = dict[str, Series]
Family = Callable[[Rolling], Formulas]

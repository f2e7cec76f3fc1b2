"""Default date ranges and thresholds for the jobs."""

from dataclasses import dataclass
from datetime import date, timedelta

import numpy as np


@dataclass(frozen=True)
class Period:
    """An inclusive range of calendar dates."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.end < self.start:
            raise ValueError(
                f"the period ends on {self.end}, before it starts on {self.start}"
            )

    def holds(self, column: str = "date") -> str:
        """Return a SQL predicate that checks whether `column` falls within the period."""
        return f"{column} BETWEEN DATE '{self.start}' AND DATE '{self.end}'"

    def holds_quote(self, column: str = "date") -> str:
        """Return an end-exclusive SQL predicate for quotes, since quote downloads omit the end date."""
        return f"{column} >= DATE '{self.start}' AND {column} < DATE '{self.end}'"

    @property
    def weekdays(self) -> int:
        """Number of weekdays (Monday to Friday) in the period."""
        return int(np.busday_count(self.start, self.end + timedelta(days=1)))


PRICE_HISTORY = Period(date(2005, 1, 1), date(2024, 12, 31))
# Last date covered by the quote files that landed after the price history.
LANDING_CUTOFF_DATE = date(2025, 3, 31)
MARKET_SYMBOL = "^BROAD"
# Default ticker to fetch history for.
WATCHED_TICKER = "ZUVEXA"
# A ticker is accepted if it has fewer missing weekdays than this. Holidays count as missing, so the
# limit must be adjusted together with PRICE_HISTORY.
MISSING_DAY_LIMIT = 190

QUARTERLY_FORM = "10-Q"
FILINGS_START_DATE = date(2018, 1, 1)
FUNDAMENTALS_PERIOD = Period(date(2019, 1, 1), date(2024, 12, 31))

TEST_YEAR = 2022
# Horizon, in bars, of the forward return used to evaluate a prediction.
LABEL_HORIZON = 3
# Number of historical bars in each model input sequence.
SEQUENCE_LENGTH = 15

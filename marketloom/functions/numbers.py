"""SQL expressions for numbers that may be null, malformed or non-finite.

Expressions are plain strings, so a projection of a hundred columns reaches Spark in one call. All of
them give the same result with and without ANSI mode.
"""

_DECIMAL_PATTERN = r"^[+-]?([0-9]++(\.[0-9]*+)?|\.[0-9]++)([eE][+-]?[0-9]++)?\z"
_INTEGER_PATTERN = r"^[+-]?[0-9]++\z"


def finite_or_null(x: str) -> str:
    """Replace NaN and infinite values of `x` with null. Relies on Spark ordering NaN above infinity."""
    return f"if(abs({x}) < double('inf'), {x}, NULL)"


def ratio(numerator: str, divisor: str) -> str:
    """Divide, returning null when the divisor is zero."""
    return f"try_divide({numerator}, {divisor})"


def ratio_or_zero(numerator: str, divisor: str) -> str:
    """Divide, returning zero when the divisor is zero or either operand is null."""
    return f"coalesce({ratio(numerator, divisor)}, 0D)"


def parse_decimal(text: str) -> str:
    """Parse a finite double in decimal or scientific notation, returning null for any other text."""
    return f"if({text} RLIKE r'{_DECIMAL_PATTERN}', {finite_or_null(f'try_cast({text} AS DOUBLE)')}, NULL)"


def parse_integer(text: str) -> str:
    """Parse a 64-bit integer from digits with an optional sign, returning null for any other text."""
    return f"if({text} RLIKE r'{_INTEGER_PATTERN}', try_cast({text} AS BIGINT), NULL)"

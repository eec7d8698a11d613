"""Calendar rules."""


def is_leap_year(year: str) -> str:
    """Return a Gregorian leap year predicate: divisible by 400 for century years, else by 4."""
    return f"{year} % IF({year} % 100 = 0, 400, 4) = 0"

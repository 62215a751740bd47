"""Calendar attributes and time conversions that don't depend on the session's time zone."""

from __future__ import annotations


def parse_iso_date(date_string: str) -> str:
    """Parse a yyyy-mm-dd date, or return null if invalid. A plain cast would also accept a year or a timestamp."""
    is_iso = f"length({date_string}) = 10 AND {date_string} RLIKE '^(?!0000)[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}'"
    return f"IF({is_iso}, try_cast({date_string} AS date), NULL)"


def iso_weekday(date_expr: str) -> str:
    """Return the ISO day of the week, from 1 (Monday) to 7 (Sunday)."""
    return f"(weekday({date_expr}) + 1)"


def is_weekend(date_expr: str) -> str:
    return f"{iso_weekday(date_expr)} IN (6, 7)"


def calendar_attributes(date_expr: str) -> dict[str, str]:
    """Return the date dimension's attribute expressions, keyed by column name."""
    date_parts = {
        "day": f"day({date_expr})",
        "month": f"month({date_expr})",
        "year": f"year({date_expr})",
        "quarter": f"quarter({date_expr})",
        "dayofweek": iso_weekday(date_expr),
        "dayofmonth": f"day({date_expr})",
        "dayofyear": f"dayofyear({date_expr})",
    }
    return {
        **{name: f"bigint({expr})" for name, expr in date_parts.items()},
        "dayofweekname": f"dayname({date_expr})",
        "isweekend": is_weekend(date_expr),
    }


def to_utc_timestamp_ntz(timestamp: str) -> str:
    """Convert a timestamp to a TIMESTAMP_NTZ in UTC."""
    return f"timestampadd(MICROSECOND, unix_micros({timestamp}), TIMESTAMP_NTZ '1970-01-01 00:00:00')"

"""Column expressions shared by the operators."""

from fleetwatch.functions.days import month_start, parse_ddmmyy
from fleetwatch.functions.text import first_field_ts, strip_ws, third_field_number

__all__ = ["first_field_ts", "month_start", "parse_ddmmyy", "strip_ws", "third_field_number"]

"""Column expressions shared by the jobs: money, clock, calendar arithmetic,
text comparison and the status ladders of the hotel and shop views."""

from lodgemart.functions.columns import (
    add_weeks, add_years, as_of_literal, calendar_days, concat_text, date_literal,
    month_boundaries, money, month_start, norm_label, text_key, text_length,
    year_boundaries,
)
from lodgemart.functions.status import availability_status, booking_status, order_status

__all__ = [
    "add_weeks", "add_years", "as_of_literal", "calendar_days", "concat_text",
    "date_literal", "month_boundaries", "money", "month_start", "norm_label", "text_key",
    "text_length", "year_boundaries", "availability_status", "booking_status",
    "order_status",
]

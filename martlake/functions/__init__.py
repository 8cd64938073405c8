"""Column expressions shared by the operators: dates, text and business rules."""

from martlake.functions import dates, segments, text

__all__ = ["dates", "segments", "text"]

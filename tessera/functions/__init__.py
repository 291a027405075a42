"""Column expressions shared by the jobs."""

from tessera.functions.calendar import (
    WEEKDAY_ABBREVIATIONS, date_of_text, epoch_seconds, hour_of_text, in_year_ntz,
    in_years_epoch, ntz_literal, ntz_of_instant, timestamp_of_texts, utc_date_of_epoch,
    utc_event_time, utc_year_of_epoch, weekday_abbrev, weekday_of_number, year_of_text,
)
from tessera.functions.text import WORD_PATTERN, space_token_count, split_ids, words

__all__ = [
    "WEEKDAY_ABBREVIATIONS", "date_of_text", "epoch_seconds", "hour_of_text", "in_year_ntz",
    "in_years_epoch", "ntz_literal", "ntz_of_instant", "timestamp_of_texts",
    "utc_date_of_epoch", "utc_event_time", "utc_year_of_epoch", "weekday_abbrev",
    "weekday_of_number", "year_of_text",
    "WORD_PATTERN", "space_token_count", "split_ids", "words",
]

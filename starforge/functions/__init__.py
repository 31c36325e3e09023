"""Column-level building blocks: keys, calendar attributes, label mapping and slot logic."""

from starforge.functions.classify import (
    classify_regex,
    classify_substring,
    inspection_category,
    result_to_score,
    severity_level,
)
from starforge.functions.keys import (
    calendar_attributes,
    date_key,
    hash_key_composite,
    hash_key_filled,
    hash_key_single,
)
from starforge.functions.slots import any_slot_matches, count_filled_slots

__all__ = [
    "any_slot_matches",
    "calendar_attributes",
    "classify_regex",
    "classify_substring",
    "count_filled_slots",
    "date_key",
    "hash_key_composite",
    "hash_key_filled",
    "hash_key_single",
    "inspection_category",
    "result_to_score",
    "severity_level",
]

"""Generic DataFrame operators, parameterised by keys and columns."""

from keybridge.operators.checks import CheckFailed, check_suite, count_of, figures, panel, require
from keybridge.operators.conform import Conformed, conform
from keybridge.operators.ids import assign_ids, number_within_groups
from keybridge.operators.keys import (
    match_text,
    missing_keys,
    orphans,
    shared_keys,
    text_key,
    translate_keys,
    unmatched,
    unmatched_outer,
)
from keybridge.operators.profile import (
    approx_column_profile,
    column_profile,
    distribution,
    duplicate_keys,
    max_key,
    null_profile,
    summarize,
)
from keybridge.operators.topk import top_k, top_k_per_group

__all__ = [
    "CheckFailed",
    "Conformed",
    "approx_column_profile",
    "assign_ids",
    "check_suite",
    "column_profile",
    "conform",
    "count_of",
    "distribution",
    "duplicate_keys",
    "figures",
    "match_text",
    "max_key",
    "missing_keys",
    "null_profile",
    "number_within_groups",
    "orphans",
    "panel",
    "require",
    "shared_keys",
    "summarize",
    "text_key",
    "top_k",
    "top_k_per_group",
    "translate_keys",
    "unmatched",
    "unmatched_outer",
]

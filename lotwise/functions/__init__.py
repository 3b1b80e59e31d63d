"""Column helpers shared by the operators."""

from lotwise.functions.numeric import (
    as_int,
    cap,
    code_label,
    concat_strict,
    gross_margin_pct,
    higher_or_first,
    id_label,
    margin_decay_discount,
    round2,
    round_half_even,
    safe_divide,
    snap_down,
    snap_nearest,
)
from lotwise.functions.time import (
    date_lit,
    ensure_utc,
    local_date_of_epoch,
    local_date_of_timestamp,
    utc_date_of_epoch,
    whole_days_until,
)

__all__ = [
    "as_int", "cap", "code_label", "concat_strict", "gross_margin_pct", "higher_or_first",
    "id_label", "margin_decay_discount", "round2", "round_half_even", "safe_divide",
    "snap_down", "snap_nearest", "date_lit", "ensure_utc", "local_date_of_epoch",
    "local_date_of_timestamp", "utc_date_of_epoch", "whole_days_until",
]

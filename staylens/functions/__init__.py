"""Column expressions with semantics of their own (money, ratios, dates, labels)."""

from staylens.functions.dates import clamp_date, date_spine, local_date
from staylens.functions.expressions import (
    lakhs,
    lenient_number,
    net_value,
    nightly_share,
    percent_ratio,
    plain_number_text,
    rate_key,
    ratio,
    strict_sum,
)

__all__ = [
    "clamp_date", "date_spine", "local_date", "lakhs", "lenient_number",
    "net_value", "nightly_share", "percent_ratio", "plain_number_text", "rate_key",
    "ratio", "strict_sum",
]

"""Column expressions used by the funnel plans."""

from loanfunnel.functions.columns import (
    code_flag,
    code_segment,
    date_key,
    elapsed_days,
    happened_after,
    in_codes,
    key_to_date,
    kill_date,
    maturity_flag,
    month_key,
    norm_code,
    ratio,
    reason_if_killed,
    second_of_day,
    seconds_between,
    seconds_to_convert,
    ts_literal,
)

__all__ = [
    "code_flag", "code_segment", "date_key", "elapsed_days", "happened_after", "in_codes",
    "key_to_date", "kill_date", "maturity_flag", "month_key", "norm_code", "ratio",
    "reason_if_killed", "second_of_day", "seconds_between", "seconds_to_convert", "ts_literal",
]

"""Declared schemas of the warehouse tables: the twelve that the funnels read, and two extracts.

Timestamps carry no zone (``timestamp_ntz``); the warehouse records local
wall-clock times and every duration is computed on those.
"""

from __future__ import annotations

from pyspark.sql import types as T

_L = T.LongType()
_I = T.IntegerType()
_S = T.StringType()
_TS = T.TimestampNTZType()
_D = T.DateType()
_DBL = T.DoubleType()


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


SCHEMAS: dict[str, T.StructType] = {
    "milestone_fact": _schema(
        ("loan_sk", _L), ("milestone_sk", _L), ("event_ts", _TS), ("event_date_key", _I),
        ("group_rank", _I), ("banker_key", _L), ("employee_id", _L), ("load_ts", _TS),
    ),
    "reason_fact": _schema(
        ("loan_sk", _L), ("milestone_sk", _L), ("bridge_sk", _I), ("event_date_key", _I),
        ("event_time_key", _I), ("load_ts", _TS),
    ),
    "loan_dim": _schema(
        ("loan_sk", _L), ("loan_number", _S), ("is_current", _I),
        ("effective_from_ts", _TS), ("effective_to_ts", _TS),
    ),
    "milestone_dim": _schema(
        ("milestone_sk", _L), ("group_id", _I), ("group_name", _S), ("event_name", _S),
    ),
    "banker_dim": _schema(("banker_key", _L), ("common_id", _L), ("team_name", _S)),
    "team_member_dim": _schema(
        ("team_member_sk", _L), ("employee_id", _L), ("common_id", _L), ("is_current", _I),
        ("job_title", _S), ("effective_from_ts", _TS), ("effective_to_ts", _TS),
    ),
    "leads": _schema(
        ("lead_id", _L), ("jacket_number", _S), ("web_code_id", _L), ("purpose_id", _I),
        ("lead_created_ts", _TS),
    ),
    "web_code_dim": _schema(
        ("web_code_id", _L), ("web_code", _S), ("is_lead_type", _I), ("code_desc", _S),
    ),
    "loan_channel": _schema(("loan_sk", _L), ("channel_name", _S)),
    "loan_status": _schema(
        ("loan_number", _S), ("closing_ts", _TS), ("withdrawn_ts", _TS), ("denied_ts", _TS),
        ("is_excluded", _I), ("updated_ts", _TS),
    ),
    "date_dim": _schema(
        ("date_key", _I), ("full_date", _D), ("month_key", _I), ("month_name", _S),
        ("day_of_week", _I), ("is_business_day", _I),
    ),
    "reason_bridge": _schema(
        ("bridge_sk", _I), ("reason_sk", _I), ("reason", _S), ("subreason_sk", _I),
        ("subreason", _S),
    ),
}

# The tables of the funnels; further extracts follow below.
TABLES: tuple[str, ...] = tuple(SCHEMAS)

SCHEMAS |= {
    "status_txn_fact": _schema(
        ("loan_number", _S), ("txn_ts", _TS), ("event_type_id", _I), ("status_id", _I),
        ("is_deleted", _I), ("is_rolled_back", _I), ("bridge_sk", _I),
    ),
    "loan_profile": _schema(
        ("loan_number", _S), ("captured_ts", _TS), ("credit_score", _I), ("debt_ratio_pct", _I),
        ("property_value", _I), ("loan_amount", _I), ("quoted_rate_pct", _DBL), ("reserve_months", _I),
        ("days_to_target_close", _I), ("first_week_contacts", _I), ("is_self_employed", _I),
        ("property_type", _S),
    ),
}

# Dimensions whose row count does not grow with the number of loans; the
# planner may broadcast them once their measured size is under the limit.
FIXED_DIMENSIONS = ("milestone_dim", "banker_dim", "team_member_dim", "web_code_dim",
                    "date_dim", "reason_bridge")

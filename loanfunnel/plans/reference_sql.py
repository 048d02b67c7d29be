"""Reference SQL of the funnel queries, for checking them against DuckDB.

Each ``<QUERY>_SQL`` constant states, in plain SQL over views named after
the warehouse tables, what the query of that name returns with the standard
parameters (as_of 2026-12-28 08:00:00, so the allocation window ends on
20261227, the folder window on 20261123 and allocations before 20261029 are
mature).  The tests run the Spark query and the SQL on the same tables and
compare the rows.  The constants are built from a few shared common table
expressions, so each stage is written once.
"""

from __future__ import annotations

AS_OF = "TIMESTAMP '2026-12-28 08:00:00'"

# Marketing codes that never count as organic leads: live-chat, Spanish-web
# and idle-campaign codes, compared upper-cased without trailing spaces.
EXCLUDED_CODES = ", ".join(
    [f"'CHATLIVE{i:02d}'" for i in range(1, 25)]
    + [f"'ESPWEB{i:02d}'" for i in range(1, 21)]
    + ["'DIGIDLE1'", "'DIGIDLE2'"])
# Peer-referral codes, and the two of them reported as a sub-segment.
REFERRAL_CODES = ", ".join(f"'PEERREF{i:02d}'" for i in range(1, 11))
SUBSEGMENT_CODES = "'PEERREF03', 'PEERREF08'"


def _norm(col: str) -> str:
    return f"upper(rtrim({col}, ' '))"


def _seconds(start: str, end: str) -> str:
    """Whole seconds from start to end, counting second boundaries crossed."""
    return (f"((CAST({end} AS DATE) - CAST({start} AS DATE)) * 86400"
            f" + (hour({end}) * 3600 + minute({end}) * 60 + second({end}))"
            f" - (hour({start}) * 3600 + minute({start}) * 60 + second({start})))")


def _cohort(group: int, end_key: int, owner: str) -> str:
    if owner == "banker":
        owner_join = "JOIN banker_dim o ON o.banker_key = f.banker_key"
    else:
        owner_join = ("JOIN team_member_dim o ON o.employee_id = f.employee_id"
                      " AND o.is_current = 1")
    return f"""
  SELECT l.loan_number, f.loan_sk, f.event_ts, m.group_name, o.common_id,
         f.event_date_key, m.group_id, f.group_rank
  FROM milestone_fact f
  JOIN loan_dim l ON l.loan_sk = f.loan_sk AND l.is_current = 1 AND l.loan_number IS NOT NULL
  JOIN milestone_dim m ON m.milestone_sk = f.milestone_sk AND m.group_id = {group}
  {owner_join}
  WHERE f.group_rank = 1 AND f.event_date_key BETWEEN 20230401 AND {end_key}"""


ENRICHED = """
  SELECT c.*, ld.lead_id, w.web_code, ch.channel_name, s.closing_ts, s.withdrawn_ts,
         s.denied_ts, s.is_excluded, ld.purpose_id, d.month_key
  FROM cohort c
  JOIN leads ld ON ld.jacket_number = c.loan_number
  LEFT JOIN web_code_dim w ON w.web_code_id = ld.web_code_id AND w.is_lead_type = 1
  LEFT JOIN loan_channel ch ON ch.loan_sk = c.loan_sk
  LEFT JOIN loan_status s ON s.loan_number = c.loan_number
  JOIN date_dim d ON d.date_key = c.event_date_key"""

RULES = f"""
  coalesce(is_excluded, 0) = 0
  AND {_norm('channel_name')} = 'CORE PURCHASE'
  AND purpose_id <> 7
  AND web_code IS NOT NULL
  AND {_norm('web_code')} NOT IN ({EXCLUDED_CODES})"""

ELIGIBLE_COLUMNS = ("loan_number, loan_sk, event_ts, group_name, common_id, event_date_key, "
                    "group_id, group_rank, lead_id, web_code, channel_name, closing_ts, "
                    "withdrawn_ts, denied_ts, month_key")

CREDIT = """
  SELECT loan_sk, first_credit_ts, credit_group FROM (
    SELECT f.loan_sk, f.event_ts AS first_credit_ts, m.group_id AS credit_group,
           row_number() OVER (PARTITION BY f.loan_sk
                              ORDER BY f.event_ts ASC NULLS FIRST, m.group_id) AS rn
    FROM milestone_fact f JOIN milestone_dim m ON m.milestone_sk = f.milestone_sk
    WHERE m.group_id IN (112, 1) AND f.group_rank = 1)
  WHERE rn = 1"""

ALLOCATION_CTES = f"""
cohort AS ({_cohort(7, 20261227, 'banker')}),
enriched AS ({ENRICHED}),
eligible AS (SELECT {ELIGIBLE_COLUMNS} FROM enriched WHERE {RULES}),
credit AS ({CREDIT}),
detail AS (
  SELECT e.*, 1 AS entered,
         CASE WHEN cr.first_credit_ts > e.event_ts THEN 1 ELSE 0 END AS credited,
         CASE WHEN e.closing_ts > e.event_ts THEN 1 ELSE 0 END AS closed,
         {_seconds('e.event_ts', 'e.closing_ts')} / 86400.0 AS days_to_close,
         CASE WHEN e.event_date_key < 20261029 THEN 1 ELSE 0 END AS is_mature,
         CASE WHEN {_norm('e.web_code')} IN ({REFERRAL_CODES}) THEN 1 ELSE 0 END AS is_referral,
         CASE WHEN {_norm('e.web_code')} IN ({REFERRAL_CODES}) THEN 'Referral'
              ELSE 'Non-Referral' END AS segment,
         CASE WHEN {_norm('e.web_code')} IN ({SUBSEGMENT_CODES}) THEN 1 ELSE 0 END
           AS is_subsegment
  FROM eligible e LEFT JOIN credit cr ON cr.loan_sk = e.loan_sk)"""

REASON_CANDIDATES = """
  SELECT r.loan_sk, m.event_name, r.event_date_key, r.event_time_key, b.reason_sk, b.reason,
         b.subreason_sk, b.subreason
  FROM reason_fact r
  JOIN milestone_dim m ON m.milestone_sk = r.milestone_sk AND m.group_id IN (13, 110)
  JOIN reason_bridge b ON b.bridge_sk = r.bridge_sk"""

LATEST_REASON = f"""
  SELECT loan_sk, event_date_key, event_time_key, reason_sk, reason, subreason_sk, subreason
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY loan_sk
      ORDER BY event_date_key DESC, event_time_key DESC NULLS LAST, reason_sk, subreason_sk,
               reason DESC, subreason DESC) AS rn
    FROM ({REASON_CANDIDATES}))
  WHERE rn = 1"""

FOLDER_CTES = f"""
cohort AS ({_cohort(3, 20261123, 'team_member')}),
enriched AS ({ENRICHED}),
eligible AS (SELECT {ELIGIBLE_COLUMNS} FROM enriched WHERE {RULES}),
latest AS ({LATEST_REASON}),
detail AS (
  SELECT e.*, 1 AS entered,
         CASE WHEN e.closing_ts > e.event_ts THEN 1 ELSE 0 END AS closed,
         CASE WHEN e.closing_ts > e.event_ts
              THEN CAST({_seconds('e.event_ts', 'e.closing_ts')} AS BIGINT) END
           AS seconds_to_close,
         CASE WHEN e.closing_ts > e.event_ts
              THEN {_seconds('e.event_ts', 'e.closing_ts')} / 86400.0 END AS days_to_close,
         CASE WHEN {_norm('e.web_code')} IN ({REFERRAL_CODES}) THEN 'Referral'
              ELSE 'Non-Referral' END AS segment,
         coalesce(e.withdrawn_ts, e.denied_ts) AS kill_ts,
         CASE WHEN coalesce(e.withdrawn_ts, e.denied_ts) IS NOT NULL THEN r.reason END
           AS kill_reason,
         CASE WHEN coalesce(e.withdrawn_ts, e.denied_ts) IS NOT NULL THEN r.subreason END
           AS kill_subreason
  FROM eligible e LEFT JOIN latest r ON r.loan_sk = e.loan_sk)"""

FOLDER_AFTER = """
  SELECT a.loan_sk, a.event_ts, min(f.event_ts) AS folder_ts
  FROM (SELECT DISTINCT loan_sk, event_ts FROM detail) a
  JOIN milestone_fact f ON f.loan_sk = a.loan_sk AND f.group_rank = 1
                        AND f.event_ts > a.event_ts
  JOIN milestone_dim m ON m.milestone_sk = f.milestone_sk AND m.group_id = 3
  GROUP BY a.loan_sk, a.event_ts"""

FOLDERED = f"""
  SELECT d.*, fa.folder_ts, CASE WHEN fa.folder_ts IS NOT NULL THEN 1 ELSE 0 END AS foldered
  FROM detail d LEFT JOIN ({FOLDER_AFTER}) fa
    ON fa.loan_sk = d.loan_sk AND fa.event_ts = d.event_ts"""


REPORT_CUT_OFFS_SQL = """
SELECT max(CASE WHEN date_key = 20230401 THEN date_key END) AS start_key,
       max(CASE WHEN date_key = 20261227 THEN date_key END) AS allocation_end_key,
       max(CASE WHEN date_key = 20261029 THEN date_key END) AS maturity_key,
       max(CASE WHEN date_key = 20261123 THEN date_key END) AS folder_end_key
FROM date_dim"""

FIRST_OCCURRENCE_EVENTS_SQL = """
SELECT f.loan_sk, f.milestone_sk, m.group_id, f.event_ts, f.event_date_key
FROM milestone_fact f JOIN milestone_dim m ON m.milestone_sk = f.milestone_sk
WHERE m.group_id IN (7, 3, 112, 1) AND f.group_rank = 1"""

CURRENT_LOAN_EVENTS_SQL = """
SELECT l.loan_number, f.loan_sk, f.milestone_sk, f.event_ts, f.event_date_key
FROM milestone_fact f
JOIN loan_dim l ON l.loan_sk = f.loan_sk AND l.is_current = 1 AND l.loan_number IS NOT NULL"""

EVENTS_WITH_BANKER_SQL = """
SELECT f.loan_sk, f.event_ts, b.banker_key, b.common_id
FROM milestone_fact f
JOIN milestone_dim m ON m.milestone_sk = f.milestone_sk AND m.group_id = 7
JOIN banker_dim b ON b.banker_key = f.banker_key"""

EVENTS_WITH_TEAM_MEMBER_SQL = """
SELECT f.loan_sk, f.event_ts, t.employee_id, t.team_member_sk, t.common_id
FROM milestone_fact f
JOIN milestone_dim m ON m.milestone_sk = f.milestone_sk AND m.group_id = 3
JOIN team_member_dim t ON t.employee_id = f.employee_id AND t.is_current = 1"""

ALLOCATION_COHORT_SQL = _cohort(7, 20261227, "banker")
STAGE_COHORT_BY_LOAN_SQL = ALLOCATION_COHORT_SQL
FOLDER_COHORT_SQL = _cohort(3, 20261123, "team_member")

LOAN_LEADS_SQL = """
SELECT l.loan_sk, l.loan_number, ld.lead_id, ld.web_code_id, ld.purpose_id
FROM loan_dim l JOIN leads ld ON ld.jacket_number = l.loan_number
WHERE l.is_current = 1 AND l.loan_number IS NOT NULL"""

LEAD_WEB_CODES_SQL = f"""
SELECT lead_id, web_code,
       CASE WHEN {_norm('web_code')} IN ({REFERRAL_CODES}) THEN 1 ELSE 0 END AS is_referral,
       CASE WHEN {_norm('web_code')} IN ({SUBSEGMENT_CODES}) THEN 1 ELSE 0 END AS is_subsegment,
       CASE WHEN {_norm('web_code')} IN ({EXCLUDED_CODES}) THEN 1 ELSE 0 END AS is_excluded_code,
       CASE WHEN {_norm('web_code')} IN ({REFERRAL_CODES}) THEN 'Referral'
            ELSE 'Non-Referral' END AS segment
FROM (SELECT ld.lead_id, w.web_code FROM leads ld
      LEFT JOIN web_code_dim w ON w.web_code_id = ld.web_code_id AND w.is_lead_type = 1)"""

CORE_PURCHASE_LOANS_SQL = f"""
SELECT l.loan_sk, l.loan_number, ch.channel_name
FROM loan_dim l JOIN loan_channel ch ON ch.loan_sk = l.loan_sk
WHERE l.is_current = 1 AND {_norm('ch.channel_name')} = 'CORE PURCHASE'"""

LOAN_OUTCOMES_SQL = """
SELECT l.loan_sk, l.loan_number, s.closing_ts, s.withdrawn_ts, s.denied_ts,
       coalesce(s.withdrawn_ts, s.denied_ts) AS kill_ts, s.is_excluded,
       CASE WHEN coalesce(s.is_excluded, 0) = 0 THEN 1 ELSE 0 END AS passes
FROM loan_dim l LEFT JOIN loan_status s ON s.loan_number = l.loan_number
WHERE l.is_current = 1 AND l.loan_number IS NOT NULL"""

ELIGIBLE_ALLOCATIONS_SQL = f"""
WITH cohort AS ({_cohort(7, 20261227, 'banker')}),
enriched AS ({ENRICHED})
SELECT {ELIGIBLE_COLUMNS} FROM enriched WHERE {RULES}"""

ELIGIBLE_FOLDERS_SQL = f"""
WITH cohort AS ({_cohort(3, 20261123, 'team_member')}),
enriched AS ({ENRICHED})
SELECT {ELIGIBLE_COLUMNS} FROM enriched WHERE {RULES}"""

ELIGIBILITY_ATTRITION_SQL = f"""
WITH cohort AS ({_cohort(7, 20261227, 'banker')}),
joined AS (
  SELECT c.*, ld.purpose_id, w.web_code, ch.channel_name, s.is_excluded
  FROM cohort c
  JOIN leads ld ON ld.jacket_number = c.loan_number
  LEFT JOIN web_code_dim w ON w.web_code_id = ld.web_code_id AND w.is_lead_type = 1
  LEFT JOIN loan_channel ch ON ch.loan_sk = c.loan_sk
  LEFT JOIN loan_status s ON s.loan_number = c.loan_number),
cal AS (SELECT j.* FROM joined j JOIN date_dim d ON d.date_key = j.event_date_key),
st AS (SELECT * FROM cal WHERE coalesce(is_excluded, 0) = 0),
chn AS (SELECT * FROM st WHERE {_norm('channel_name')} = 'CORE PURCHASE'),
pur AS (SELECT * FROM chn WHERE purpose_id <> 7),
cod AS (SELECT * FROM pur WHERE web_code IS NOT NULL
        AND {_norm('web_code')} NOT IN ({EXCLUDED_CODES}))
SELECT 1 AS step_no, 'cohort' AS step_name, (SELECT count(*) FROM cohort) AS rows_remaining
UNION ALL SELECT 2, 'joined', (SELECT count(*) FROM joined)
UNION ALL SELECT 3, 'calendar', (SELECT count(*) FROM cal)
UNION ALL SELECT 4, 'status', (SELECT count(*) FROM st)
UNION ALL SELECT 5, 'channel', (SELECT count(*) FROM chn)
UNION ALL SELECT 6, 'purpose', (SELECT count(*) FROM pur)
UNION ALL SELECT 7, 'code', (SELECT count(*) FROM cod)"""

CHANNEL_MIX_SQL = f"""
WITH cohort AS ({_cohort(7, 20261227, 'banker')})
SELECT d.month_key, {_norm('ch.channel_name')} AS channel, count(*) AS allocations
FROM cohort c
LEFT JOIN loan_channel ch ON ch.loan_sk = c.loan_sk
JOIN date_dim d ON d.date_key = c.event_date_key
GROUP BY 1, 2"""

EARLIEST_CREDIT_PULL_SQL = CREDIT

ALLOCATION_DETAIL_SQL = f"WITH {ALLOCATION_CTES}\nSELECT * FROM detail"

ALLOCATION_REPORT_SQL = f"""
WITH {ALLOCATION_CTES}
SELECT month_key, is_mature, is_subsegment, segment, count(*) AS allocations,
       CAST(sum(closed) AS BIGINT) AS closed, CAST(sum(credited) AS BIGINT) AS credited,
       CAST(sum(closed) AS DOUBLE) / count(*) AS close_rate, {AS_OF} AS refresh_ts
FROM detail GROUP BY month_key, is_mature, is_subsegment, segment"""

ALLOCATION_REPORT_TOTALS_SQL = f"""
WITH {ALLOCATION_CTES},
g AS (
  SELECT 'detail' AS level, month_key, is_mature, is_subsegment, segment,
         count(*) AS n, sum(closed) AS c, sum(credited) AS k
  FROM detail GROUP BY month_key, is_mature, is_subsegment, segment
  UNION ALL
  SELECT 'month', month_key, NULL, NULL, NULL, count(*), sum(closed), sum(credited)
  FROM detail GROUP BY month_key
  UNION ALL
  SELECT 'all', NULL, NULL, NULL, NULL, count(*), sum(closed), sum(credited) FROM detail)
SELECT level, month_key, is_mature, is_subsegment, segment, n AS allocations,
       CAST(c AS BIGINT) AS closed, CAST(k AS BIGINT) AS credited,
       CAST(c AS DOUBLE) / n AS close_rate, {AS_OF} AS refresh_ts
FROM g WHERE n > 0"""

ALLOCATION_CREDIT_RATE_SQL = f"""
WITH {ALLOCATION_CTES}
SELECT month_key, segment, count(*) AS allocations, CAST(sum(credited) AS BIGINT) AS credited,
       CAST(sum(credited) AS DOUBLE) / count(*) AS credit_rate
FROM detail GROUP BY month_key, segment"""

ALLOCATION_TO_FOLDER_CONVERSION_SQL = f"""
WITH {ALLOCATION_CTES}, fd AS ({FOLDERED})
SELECT month_key, segment, count(*) AS allocations, CAST(sum(foldered) AS BIGINT) AS foldered,
       CAST(sum(foldered) AS DOUBLE) / count(*) AS folder_rate
FROM fd GROUP BY month_key, segment"""

ALLOCATION_TO_FOLDER_DAYS_SQL = f"""
WITH {ALLOCATION_CTES}, fd AS ({FOLDERED})
SELECT month_key, count(*) AS foldered,
       CAST(sum({_seconds('event_ts', 'folder_ts')}) AS DOUBLE) / (86400.0 * count(*))
         AS avg_days_to_folder
FROM fd WHERE foldered = 1 GROUP BY month_key"""

MONTHLY_FUNNEL_STAGES_SQL = f"""
WITH {ALLOCATION_CTES}, fd AS ({FOLDERED})
SELECT month_key, count(*) AS allocations, CAST(sum(credited) AS BIGINT) AS credited,
       CAST(sum(foldered) AS BIGINT) AS foldered, CAST(sum(closed) AS BIGINT) AS closed
FROM fd GROUP BY month_key"""

CREDIT_TIMING_SPLIT_SQL = f"""
WITH {ALLOCATION_CTES}
SELECT d.month_key, count(*) AS allocations,
       count(*) FILTER (WHERE cr.first_credit_ts > d.event_ts) AS credit_after,
       count(*) FILTER (WHERE cr.first_credit_ts <= d.event_ts) AS credit_not_after,
       count(*) FILTER (WHERE cr.first_credit_ts IS NULL OR d.event_ts IS NULL) AS credit_unknown
FROM detail d LEFT JOIN credit cr ON cr.loan_sk = d.loan_sk
GROUP BY d.month_key"""

CLOSE_MATURITY_CURVE_SQL = f"""
WITH {ALLOCATION_CTES},
months AS (SELECT month_key, count(*) AS allocations FROM detail GROUP BY month_key),
grid AS (SELECT m.month_key, m.allocations, CAST(g.d AS INTEGER) AS days
         FROM months m, range(0, 121) g(d))
SELECT g.month_key, g.days, g.allocations,
       (SELECT count(*) FROM detail x WHERE x.month_key = g.month_key AND x.closed = 1
          AND x.days_to_close <= g.days) AS closed_within,
       CAST((SELECT count(*) FROM detail x WHERE x.month_key = g.month_key AND x.closed = 1
          AND x.days_to_close <= g.days) AS DOUBLE) / g.allocations AS closed_share
FROM grid g"""

WEB_CODE_FUNNEL_SQL = f"""
WITH {ALLOCATION_CTES}
SELECT {_norm('web_code')} AS code, count(*) AS allocations,
       CAST(sum(credited) AS BIGINT) AS credited, CAST(sum(closed) AS BIGINT) AS closed,
       CAST(sum(closed) AS DOUBLE) / count(*) AS close_rate, max(is_referral) AS is_referral
FROM detail GROUP BY 1"""

BANKER_FUNNEL_SQL = f"""
WITH {ALLOCATION_CTES}
SELECT common_id, count(*) AS allocations, CAST(sum(credited) AS BIGINT) AS credited,
       CAST(sum(closed) AS BIGINT) AS closed, CAST(sum(closed) AS DOUBLE) / count(*) AS close_rate
FROM detail GROUP BY common_id"""

BANKER_TOP_CLOSERS_SQL = f"""
WITH {ALLOCATION_CTES},
g AS (SELECT month_key, common_id, count(*) AS allocations,
             CAST(sum(closed) AS BIGINT) AS closed
      FROM detail WHERE common_id IS NOT NULL GROUP BY month_key, common_id),
r AS (SELECT *, row_number() OVER (PARTITION BY month_key
                                   ORDER BY closed DESC, allocations DESC, common_id) AS rk
      FROM g)
SELECT month_key, CAST(rk AS INTEGER) AS rank_in_month, common_id, allocations, closed
FROM r WHERE rk <= 10"""

BANKER_CLOSE_RATE_SHRUNK_SQL = f"""
WITH {ALLOCATION_CTES},
p AS (SELECT CAST(sum(closed) AS DOUBLE) / count(*) AS p FROM detail),
g AS (SELECT common_id, count(*) AS allocations, CAST(sum(closed) AS BIGINT) AS closed
      FROM detail WHERE common_id IS NOT NULL GROUP BY common_id)
SELECT g.common_id, g.allocations, g.closed,
       (g.closed + 20 * p.p) / (g.allocations + 20) AS shrunk_rate
FROM g, p"""

REALLOCATION_RATE_SQL = f"""
WITH cohort AS ({_cohort(7, 20261227, 'banker')}),
again AS (SELECT DISTINCT f.loan_sk FROM milestone_fact f
          JOIN milestone_dim m ON m.milestone_sk = f.milestone_sk AND m.group_id = 7
          WHERE f.group_rank >= 2),
loans AS (SELECT DISTINCT d.month_key, c.loan_sk FROM cohort c
          JOIN date_dim d ON d.date_key = c.event_date_key)
SELECT l.month_key, count(*) AS loans, count(a.loan_sk) AS reallocated,
       CAST(count(a.loan_sk) AS DOUBLE) / count(*) AS share
FROM loans l LEFT JOIN again a ON a.loan_sk = l.loan_sk
GROUP BY l.month_key"""

REASON_EVENTS_EXPANDED_SQL = REASON_CANDIDATES
LATEST_LOSS_REASON_SQL = LATEST_REASON

FOLDER_DETAIL_SQL = f"WITH {FOLDER_CTES}\nSELECT * FROM detail"

FOLDER_REPORT_SQL = f"""
WITH {FOLDER_CTES}
SELECT segment, month_key, kill_reason, kill_subreason, count(*) AS folders,
       CAST(sum(closed) AS BIGINT) AS converted,
       CASE WHEN count(seconds_to_close) > 0
            THEN CAST(sum(seconds_to_close) AS DOUBLE) / (86400.0 * count(seconds_to_close))
       END AS avg_days_to_close
FROM detail GROUP BY segment, month_key, kill_reason, kill_subreason"""

KILL_OUTCOMES_BY_SEGMENT_SQL = f"""
WITH {FOLDER_CTES}
SELECT month_key, segment, count(*) AS folders,
       count(*) FILTER (WHERE withdrawn_ts IS NOT NULL) AS withdrawn,
       count(*) FILTER (WHERE withdrawn_ts IS NULL AND denied_ts IS NOT NULL) AS denied_only,
       count(*) FILTER (WHERE kill_ts IS NOT NULL AND closed = 1) AS killed_and_closed,
       count(*) FILTER (WHERE kill_reason IS NOT NULL) AS with_reason
FROM detail GROUP BY month_key, segment"""

LOSS_REASON_SHARE_SQL = f"""
WITH {FOLDER_CTES},
g AS (SELECT month_key, kill_reason, count(*) AS killed FROM detail
      WHERE kill_ts IS NOT NULL GROUP BY month_key, kill_reason)
SELECT month_key, kill_reason, killed,
       CAST(sum(killed) OVER (PARTITION BY month_key) AS BIGINT) AS month_killed,
       CAST(killed AS DOUBLE) / sum(killed) OVER (PARTITION BY month_key) AS share
FROM g"""

TOP_LOSS_REASONS_SQL = f"""
WITH {FOLDER_CTES},
g AS (SELECT month_key, kill_reason, kill_subreason, count(*) AS killed FROM detail
      WHERE kill_reason IS NOT NULL GROUP BY month_key, kill_reason, kill_subreason),
r AS (SELECT *, row_number() OVER (
        PARTITION BY month_key
        ORDER BY killed DESC, kill_reason COLLATE "binary", kill_subreason COLLATE "binary"
                 NULLS FIRST) AS rk
      FROM g)
SELECT month_key, CAST(rk AS INTEGER) AS rank_in_month, kill_reason, kill_subreason, killed
FROM r WHERE rk <= 3"""

TIME_TO_CLOSE_QUANTILES_SQL = f"""
WITH {FOLDER_CTES},
v AS (SELECT month_key, segment, days_to_close AS v FROM detail WHERE closed = 1),
c AS (SELECT month_key, segment, v,
             count(*) OVER (PARTITION BY month_key, segment ORDER BY v
                            RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
             count(*) OVER (PARTITION BY month_key, segment) AS tot
      FROM v)
SELECT month_key, segment, max(tot) AS converted,
       min(v) FILTER (WHERE cum * 2 >= tot) AS median_days,
       min(v) FILTER (WHERE cum * 10 >= tot * 9) AS p90_days
FROM c GROUP BY month_key, segment"""

CLOSE_SURVIVAL_CURVE_SQL = f"""
WITH {FOLDER_CTES},
s AS (SELECT segment,
             CASE WHEN closed = 1 THEN seconds_to_close
                  ELSE {_seconds('event_ts', AS_OF)} END AS t,
             closed AS e
      FROM detail WHERE event_ts IS NOT NULL),
u AS (SELECT segment, t, sum(e) AS ev FROM s GROUP BY segment, t HAVING sum(e) > 0),
f AS (SELECT u.segment, u.t, u.ev,
             (SELECT count(*) FROM s WHERE s.segment = u.segment AND s.t >= u.t) AS risk
      FROM u),
grid AS (SELECT DISTINCT segment, CAST(g.d AS INTEGER) AS days FROM s, range(0, 181) g(d))
SELECT g.segment, g.days,
       (SELECT count(*) FROM s WHERE s.segment = g.segment AND s.t >= 86400 * g.days) AS at_risk,
       (SELECT count(*) FROM s WHERE s.segment = g.segment AND s.e = 1
          AND s.t <= 86400 * g.days) AS closed_by,
       1 - coalesce((SELECT product(1 - f.ev / f.risk) FROM f
                     WHERE f.segment = g.segment AND f.t <= 86400 * g.days), 1.0) AS close_prob
FROM grid g"""


def _orphan(check: str, table: str, col: str, target: str, tcol: str) -> str:
    return (f"SELECT '{check}' AS check_name, count(*) AS rows_checked,"
            f" count(*) FILTER (WHERE hit IS NULL) AS orphan_rows"
            f" FROM (SELECT x.{col}, y.{tcol} AS hit FROM {table} x"
            f" LEFT JOIN (SELECT DISTINCT {tcol} FROM {target}) y ON y.{tcol} = x.{col}"
            f" WHERE x.{col} IS NOT NULL)")


ORPHAN_FACT_KEYS_SQL = "\nUNION ALL\n".join([
    _orphan("milestone_fact.loan_sk", "milestone_fact", "loan_sk", "loan_dim", "loan_sk"),
    _orphan("milestone_fact.milestone_sk", "milestone_fact", "milestone_sk", "milestone_dim",
            "milestone_sk"),
    _orphan("milestone_fact.banker_key", "milestone_fact", "banker_key", "banker_dim",
            "banker_key"),
    _orphan("milestone_fact.employee_id", "milestone_fact", "employee_id", "team_member_dim",
            "employee_id"),
    _orphan("milestone_fact.event_date_key", "milestone_fact", "event_date_key", "date_dim",
            "date_key"),
    _orphan("reason_fact.loan_sk", "reason_fact", "loan_sk", "loan_dim", "loan_sk"),
    _orphan("reason_fact.milestone_sk", "reason_fact", "milestone_sk", "milestone_dim",
            "milestone_sk"),
    _orphan("reason_fact.bridge_sk", "reason_fact", "bridge_sk", "reason_bridge", "bridge_sk"),
    _orphan("reason_fact.event_date_key", "reason_fact", "event_date_key", "date_dim",
            "date_key"),
    _orphan("leads.web_code_id", "leads", "web_code_id", "web_code_dim", "web_code_id"),
    _orphan("loan_channel.loan_sk", "loan_channel", "loan_sk", "loan_dim", "loan_sk"),
])


def _dupes(table: str) -> str:
    return (f"SELECT '{table}' AS table_name, CAST(sum(c) AS BIGINT) AS total_rows,"
            f" count(*) AS distinct_rows, CAST(sum(c) - count(*) AS BIGINT) AS repeated_rows,"
            f" max(c) AS max_copies FROM (SELECT count(*) AS c FROM {table} GROUP BY ALL_COLS)")


DUPLICATE_ROWS_AUDIT_SQL = "\nUNION ALL\n".join(
    _dupes(t).replace("GROUP BY ALL_COLS", "GROUP BY " + cols) for t, cols in [
        ("milestone_fact", "loan_sk, milestone_sk, event_ts, event_date_key, group_rank, "
                           "banker_key, employee_id, load_ts"),
        ("reason_fact", "loan_sk, milestone_sk, bridge_sk, event_date_key, event_time_key, "
                        "load_ts"),
        ("loan_status", "loan_number, closing_ts, withdrawn_ts, denied_ts, is_excluded, "
                        "updated_ts"),
        ("loan_channel", "loan_sk, channel_name")])

GROUP_RANK_AUDIT_SQL = """
WITH ev AS (
  SELECT f.loan_sk, f.event_ts, f.group_rank, m.group_id,
         dense_rank() OVER (PARTITION BY f.loan_sk, m.group_id
                            ORDER BY f.event_ts ASC NULLS LAST) AS expected
  FROM milestone_fact f JOIN milestone_dim m ON m.milestone_sk = f.milestone_sk
  WHERE f.loan_sk <> -1 AND m.group_id IS NOT NULL)
SELECT group_id, count(*) AS rows,
       count(*) FILTER (WHERE group_rank IS NULL) AS null_rank,
       count(*) FILTER (WHERE event_ts IS NULL) AS null_time,
       count(*) FILTER (WHERE group_rank IS NOT NULL AND event_ts IS NOT NULL
                        AND group_rank <> expected) AS mismatched
FROM ev GROUP BY group_id"""

DATE_KEY_CONSISTENCY_SQL = """
SELECT CAST(year(load_ts) * 100 + month(load_ts) AS INTEGER) AS load_month, count(*) AS rows,
       count(*) FILTER (WHERE event_ts IS NULL) AS null_time,
       count(*) FILTER (WHERE event_date_key = -1) AS unknown_key,
       count(*) FILTER (WHERE event_ts IS NOT NULL AND event_date_key <> -1
                        AND event_date_key <> CAST(strftime(event_ts, '%Y%m%d') AS INTEGER))
         AS mismatched
FROM milestone_fact GROUP BY 1"""

CURRENT_VERSION_CONFLICTS_SQL = """
SELECT 'loan' AS entity, loan_number AS entity_key, count(*) AS versions,
       count(*) FILTER (WHERE is_current = 1) AS current_versions
FROM loan_dim WHERE loan_number IS NOT NULL GROUP BY loan_number
HAVING count(*) FILTER (WHERE is_current = 1) <> 1
UNION ALL
SELECT 'employee', CAST(employee_id AS VARCHAR), count(*),
       count(*) FILTER (WHERE is_current = 1)
FROM team_member_dim GROUP BY employee_id
HAVING count(*) FILTER (WHERE is_current = 1) <> 1"""

FANOUT_AUDIT_SQL = """
SELECT * FROM (
  SELECT l.loan_sk, l.loan_number,
         (SELECT count(*) FROM leads x WHERE x.jacket_number = l.loan_number) AS leads,
         (SELECT count(*) FROM loan_status x WHERE x.loan_number = l.loan_number) AS statuses,
         (SELECT count(*) FROM loan_channel x WHERE x.loan_sk = l.loan_sk) AS channels
  FROM loan_dim l WHERE l.is_current = 1 AND l.loan_number IS NOT NULL)
WHERE leads <> 1 OR statuses <> 1 OR channels <> 1"""

_DECLARED = {
    "milestone_fact": "loan_sk milestone_sk event_ts event_date_key group_rank banker_key "
                      "employee_id load_ts",
    "reason_fact": "loan_sk milestone_sk bridge_sk event_date_key event_time_key load_ts",
    "loan_dim": "loan_sk loan_number is_current effective_from_ts effective_to_ts",
    "milestone_dim": "milestone_sk group_id group_name event_name",
    "banker_dim": "banker_key common_id team_name",
    "team_member_dim": "team_member_sk employee_id common_id is_current job_title "
                       "effective_from_ts effective_to_ts",
    "leads": "lead_id jacket_number web_code_id purpose_id lead_created_ts",
    "web_code_dim": "web_code_id web_code is_lead_type code_desc",
    "loan_channel": "loan_sk channel_name",
    "loan_status": "loan_number closing_ts withdrawn_ts denied_ts is_excluded updated_ts",
    "date_dim": "date_key full_date month_key month_name day_of_week is_business_day",
    "reason_bridge": "bridge_sk reason_sk reason subreason_sk subreason",
}

NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS rows,"
    f" count(*) FILTER (WHERE {c} IS NULL) AS nulls,"
    f" CAST(count(*) FILTER (WHERE {c} IS NULL) AS DOUBLE) / count(*) AS null_share FROM {t}"
    for t, cols in _DECLARED.items() for c in cols.split())

EXPIRED_VERSION_EVENTS_SQL = """
WITH v AS (SELECT loan_sk, max(CASE WHEN is_current = 0 THEN 1 ELSE 0 END) AS expired
           FROM loan_dim GROUP BY loan_sk)
SELECT d.month_key, count(*) AS events,
       count(*) FILTER (WHERE v.expired = 1) AS expired,
       count(*) FILTER (WHERE v.loan_sk IS NULL) AS unmatched
FROM milestone_fact f JOIN date_dim d ON d.date_key = f.event_date_key
LEFT JOIN v ON v.loan_sk = f.loan_sk
GROUP BY d.month_key"""

WEB_CODE_SPELLING_CONFLICTS_SQL = f"""
SELECT {_norm('web_code')} AS code, count(*) AS ids,
       count(*) FILTER (WHERE is_lead_type = 1) AS lead_type_ids,
       list_sort(list(DISTINCT web_code)) AS spellings
FROM web_code_dim WHERE web_code IS NOT NULL GROUP BY 1 HAVING count(*) >= 2"""

LATE_ARRIVAL_PROFILE_SQL = """
WITH ev AS (
  SELECT 'milestone_fact' AS table_name, event_ts AS ev, load_ts FROM milestone_fact
  WHERE event_ts IS NOT NULL
  UNION ALL
  SELECT 'reason_fact', CAST(strptime(CAST(event_date_key AS VARCHAR), '%Y%m%d') AS TIMESTAMP)
         + to_seconds(coalesce(event_time_key, 0)), load_ts
  FROM reason_fact WHERE event_date_key <> -1),
lag AS (SELECT table_name, CAST(year(ev) * 100 + month(ev) AS INTEGER) AS month_key,
               epoch_us(load_ts) - epoch_us(ev) AS us FROM ev)
SELECT table_name, month_key, count(*) AS rows,
       count(*) FILTER (WHERE us > 7 * 86400000000) AS late_rows,
       CAST(floor(max(us) / 86400000000) AS BIGINT) AS max_lag_days
FROM lag GROUP BY table_name, month_key"""

LOAD_SOURCES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count,"
    f" count(*) FILTER (WHERE {cols.split()[0]} IS NULL) AS null_key_rows,"
    f" count(*) - (SELECT count(*) FROM (SELECT DISTINCT {', '.join(cols.split())} FROM {t}))"
    f" AS repeated_rows FROM {t}"
    for t, cols in _DECLARED.items())

EVENTS_BY_MONTH_SQL = """
SELECT d.month_key, m.group_id, count(*) AS events, count(DISTINCT f.loan_sk) AS loans
FROM milestone_fact f JOIN date_dim d ON d.date_key = f.event_date_key
JOIN milestone_dim m ON m.milestone_sk = f.milestone_sk
GROUP BY d.month_key, m.group_id"""

LOAN_JOURNEY_SQL = """
WITH ev AS (
  SELECT f.loan_sk, l.loan_number, f.event_ts, m.group_id
  FROM milestone_fact f
  JOIN loan_dim l ON l.loan_sk = f.loan_sk AND l.is_current = 1 AND l.loan_number IS NOT NULL
  JOIN milestone_dim m ON m.milestone_sk = f.milestone_sk),
g AS (SELECT loan_sk, group_id, min(event_ts) AS first_ts FROM ev
      WHERE group_id IS NOT NULL AND event_ts IS NOT NULL GROUP BY loan_sk, group_id)
SELECT e.loan_sk, e.loan_number, count(*) AS n_events,
       coalesce((SELECT list(g.group_id ORDER BY g.first_ts, g.group_id) FROM g
                 WHERE g.loan_sk = e.loan_sk), []) AS journey,
       min(e.event_ts) AS first_event_ts, max(e.event_ts) AS last_event_ts
FROM ev e GROUP BY e.loan_sk, e.loan_number"""

GROUP_FIRSTS = """
  SELECT f.loan_sk, m.group_id, min(f.event_ts) AS first_ts
  FROM milestone_fact f JOIN milestone_dim m ON m.milestone_sk = f.milestone_sk
  WHERE f.loan_sk <> -1 AND m.group_id IS NOT NULL AND f.group_rank = 1
    AND f.event_ts IS NOT NULL
  GROUP BY f.loan_sk, m.group_id"""

MILESTONE_TRANSITION_COUNTS_SQL = f"""
WITH s AS (SELECT loan_sk, group_id,
                  lead(group_id) OVER (PARTITION BY loan_sk ORDER BY first_ts, group_id) AS nxt
           FROM ({GROUP_FIRSTS}))
SELECT group_id AS from_group, nxt AS to_group, count(*) AS transitions,
       count(DISTINCT loan_sk) AS loans
FROM s WHERE nxt IS NOT NULL GROUP BY 1, 2"""

LOAN_STATUS_LATEST_SQL = """
SELECT loan_number, closing_ts, withdrawn_ts, denied_ts, is_excluded, updated_ts FROM (
  SELECT *, row_number() OVER (
    PARTITION BY loan_number
    ORDER BY updated_ts DESC NULLS LAST, closing_ts DESC NULLS LAST,
             withdrawn_ts DESC NULLS LAST, denied_ts DESC NULLS LAST,
             is_excluded DESC NULLS LAST) AS rn
  FROM loan_status)
WHERE rn = 1"""

ALLOCATION_REPORT_INCREMENTAL_SQL = ALLOCATION_REPORT_SQL
FOLDER_REPORT_INCREMENTAL_SQL = FOLDER_REPORT_SQL

_BEFORE_MARK = "(SELECT * FROM milestone_fact WHERE load_ts <= TIMESTAMP '2026-12-01 00:00:00') f"

ALLOCATION_REPORT_RESTATEMENT_SQL = f"""
WITH b AS ({ALLOCATION_REPORT_SQL.replace("milestone_fact f", _BEFORE_MARK)}),
a AS ({ALLOCATION_REPORT_SQL}),
k AS (SELECT month_key, is_mature, is_subsegment, segment FROM b
      UNION SELECT month_key, is_mature, is_subsegment, segment FROM a)
SELECT k.month_key, k.is_mature, k.is_subsegment, k.segment,
       coalesce(b.allocations, 0) AS allocations_before,
       coalesce(a.allocations, 0) AS allocations_after,
       coalesce(b.closed, 0) AS closed_before, coalesce(a.closed, 0) AS closed_after,
       coalesce(b.credited, 0) AS credited_before, coalesce(a.credited, 0) AS credited_after,
       CASE WHEN coalesce(b.allocations, 0) <> coalesce(a.allocations, 0)
              OR coalesce(b.closed, 0) <> coalesce(a.closed, 0)
              OR coalesce(b.credited, 0) <> coalesce(a.credited, 0) THEN 1 ELSE 0 END AS changed
FROM k
LEFT JOIN b USING (month_key, is_mature, is_subsegment, segment)
LEFT JOIN a USING (month_key, is_mature, is_subsegment, segment)"""

FUNNEL_REFRESH_SQL = f"""
SELECT 'allocation_report' AS report_name,
       (SELECT count(*) FROM ({ALLOCATION_REPORT_SQL})) AS row_count, {AS_OF} AS refresh_ts
UNION ALL
SELECT 'folder_report', (SELECT count(*) FROM ({FOLDER_REPORT_SQL})), {AS_OF}"""

REFERRAL_SEGMENT_MIX_SQL = f"""
WITH a AS (WITH {ALLOCATION_CTES}
           SELECT month_key, count(*) AS n, sum(is_referral) AS r FROM detail GROUP BY 1),
f AS (WITH {FOLDER_CTES}
      SELECT month_key, count(*) AS n, count(*) FILTER (WHERE segment = 'Referral') AS r
      FROM detail GROUP BY 1)
SELECT month_key, coalesce(a.n, 0) AS allocations,
       CAST(coalesce(a.r, 0) AS BIGINT) AS referral_allocations,
       coalesce(f.n, 0) AS folders, CAST(coalesce(f.r, 0) AS BIGINT) AS referral_folders,
       CASE WHEN coalesce(a.n, 0) > 0 THEN CAST(a.r AS DOUBLE) / a.n END
         AS referral_allocation_share,
       CASE WHEN coalesce(f.n, 0) > 0 THEN CAST(f.r AS DOUBLE) / f.n END
         AS referral_folder_share
FROM a FULL OUTER JOIN f USING (month_key)"""

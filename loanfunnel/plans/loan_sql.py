"""Reference SQL of the queries about whole loans, for checking them against DuckDB.

As in ``reference_sql``, each ``<QUERY>_SQL`` constant states what the query of that name
returns with the standard parameters.
"""

from __future__ import annotations

from loanfunnel.plans.reference_sql import (
    ALLOCATION_CTES,
    FOLDER_COHORT_SQL,
    LOAN_STATUS_LATEST_SQL,
    REASON_EVENTS_EXPANDED_SQL,
)

MILESTONE_REPAIR_SQL = """
WITH rows AS (
  SELECT f.*, l.loan_number, m.group_id,
         CASE WHEN l.loan_number IS NULL THEN 'no loan' WHEN m.group_id IS NULL THEN 'no group'
              WHEN f.event_ts IS NULL THEN 'no time' END AS issue
  FROM (SELECT DISTINCT * FROM milestone_fact) f
  LEFT JOIN loan_dim l ON l.loan_sk = f.loan_sk
  LEFT JOIN milestone_dim m ON m.milestone_sk = f.milestone_sk)
SELECT loan_number, loan_sk, milestone_sk, group_id, event_ts,
       CASE WHEN issue IS NULL THEN CAST(strftime(event_ts, '%Y%m%d') AS INT) END AS day_key,
       CASE WHEN issue IS NULL THEN dense_rank() OVER (
         PARTITION BY issue, loan_number, group_id ORDER BY event_ts) END AS loan_rank,
       banker_key, employee_id, load_ts, issue
FROM rows"""

CLEAN_CTE = f"clean AS (SELECT * FROM ({MILESTONE_REPAIR_SQL}) WHERE issue IS NULL)"

LOAN_MASTER_SQL = f"""
WITH {CLEAN_CTE},
versions AS (SELECT loan_number, count(*) AS versions FROM loan_dim WHERE loan_number IS NOT NULL GROUP BY 1),
firsts AS (
  SELECT loan_number, min(event_ts) FILTER (group_id = 7) AS first_allocation_ts,
         min(event_ts) FILTER (group_id IN (1, 112)) AS first_credit_ts,
         min(event_ts) FILTER (group_id = 3) AS first_folder_ts, min(event_ts) FILTER (group_id = 8) AS first_funded_ts
  FROM clean GROUP BY 1),
lead AS (
  SELECT * FROM leads QUALIFY row_number() OVER (PARTITION BY jacket_number ORDER BY lead_created_ts, lead_id) = 1),
status AS ({LOAN_STATUS_LATEST_SQL}),
reasons AS (
  SELECT l.loan_number, r.reason, r.subreason FROM ({REASON_EVENTS_EXPANDED_SQL}) r JOIN loan_dim l USING (loan_sk)
  QUALIFY row_number() OVER (PARTITION BY l.loan_number ORDER BY event_date_key DESC, event_time_key DESC NULLS LAST,
                             reason_sk, subreason_sk, reason, subreason) = 1)
SELECT v.loan_number, v.versions, first_allocation_ts, first_credit_ts, first_folder_ts, first_funded_ts,
       lead.lead_id, lead.web_code_id, lead.purpose_id, s.closing_ts,
       coalesce(s.withdrawn_ts, s.denied_ts) AS kill_ts, r.reason, r.subreason
FROM versions v LEFT JOIN firsts USING (loan_number) LEFT JOIN lead ON lead.jacket_number = v.loan_number
LEFT JOIN status s USING (loan_number) LEFT JOIN reasons r USING (loan_number)"""

OPEN_LOANS_BY_DAY_SQL = f"""
WITH {CLEAN_CTE},
loans AS (
  SELECT loan_number, first_allocation_ts, first_folder_ts, least(closing_ts, kill_ts) AS ended_ts
  FROM ({LOAN_MASTER_SQL}) WHERE first_allocation_ts IS NOT NULL),
days AS (
  SELECT CAST(unnest(generate_series(DATE '2023-04-01', DATE '2026-12-27', INTERVAL 1 DAY)) AS DATE) AS day),
open_days AS (
  SELECT d.day, l.loan_number,
         CASE WHEN first_folder_ts < d.day + INTERVAL 1 DAY THEN 'folder' ELSE 'allocated' END AS stage
  FROM days d JOIN loans l ON l.first_allocation_ts < d.day + INTERVAL 1 DAY
   AND (l.ended_ts IS NULL OR l.ended_ts >= d.day + INTERVAL 1 DAY)),
active AS (
  SELECT DISTINCT e.loan_number, CAST(CAST(e.event_ts AS DATE) + CAST(i.n AS INT) AS DATE) AS day
  FROM (SELECT DISTINCT loan_number, CAST(event_ts AS DATE) AS event_ts FROM clean) e, range(60) i(n)),
counts AS (
  SELECT o.day, o.stage, count(*) AS open_loans, count(a.day) AS active_loans
  FROM open_days o LEFT JOIN active a ON a.loan_number = o.loan_number AND a.day = o.day GROUP BY 1, 2)
SELECT d.day, s.stage, coalesce(open_loans, 0) AS open_loans, coalesce(active_loans, 0) AS active_loans
FROM days d CROSS JOIN (VALUES ('allocated'), ('folder')) s(stage)
LEFT JOIN counts c ON c.day = d.day AND c.stage = s.stage"""

OUTCOME_RECONCILIATION_SQL = f"""
WITH {CLEAN_CTE},
snapshot AS (
  SELECT loan_number, CASE WHEN closing_ts IS NOT NULL THEN 'closed' WHEN withdrawn_ts IS NOT NULL THEN 'withdrawn'
                           WHEN denied_ts IS NOT NULL THEN 'denied' ELSE 'open' END AS snapshot
  FROM ({LOAN_STATUS_LATEST_SQL})),
flags AS (
  SELECT loan_number, CASE WHEN event_type_id = 2 AND is_deleted = 0 AND is_rolled_back = 0 THEN status_id END AS status_id
  FROM status_txn_fact),
ledger AS (
  SELECT loan_number, CASE WHEN count(*) FILTER (status_id = 98) > 0 THEN 'closed'
                           WHEN count(*) FILTER (status_id = 84) > 0 THEN 'withdrawn'
                           WHEN count(*) FILTER (status_id = 87) > 0 THEN 'denied' ELSE 'open' END AS ledger
  FROM flags GROUP BY 1),
milestones AS (
  SELECT loan_number, CASE WHEN count(*) FILTER (group_id = 8) > 0 THEN 'closed'
                           WHEN count(*) FILTER (group_id = 110) > 0 THEN 'withdrawn'
                           WHEN count(*) FILTER (group_id = 120) > 0 THEN 'denied' ELSE 'open' END AS milestones
  FROM clean GROUP BY 1)
SELECT loan_number, snapshot, ledger, milestones,
       CASE WHEN greatest(snapshot, ledger, milestones) = least(snapshot, ledger, milestones) THEN 1 ELSE 0 END AS agree
FROM snapshot FULL JOIN ledger USING (loan_number) FULL JOIN milestones USING (loan_number)"""

VERSION_HISTORY_REPAIR_SQL = """
WITH versions AS (
  SELECT 'loan' AS entity, loan_number AS entity_key, loan_sk AS version_sk, effective_from_ts AS valid_from,
         effective_to_ts AS stored_to, is_current AS stored_current FROM loan_dim
  UNION ALL
  SELECT 'employee', CAST(employee_id AS VARCHAR), team_member_sk, effective_from_ts, effective_to_ts, is_current
  FROM team_member_dim),
repaired AS (
  SELECT *, least(stored_to, lead(valid_from) OVER (PARTITION BY entity, entity_key ORDER BY valid_from, version_sk)) AS ends
  FROM versions WHERE entity_key IS NOT NULL)
SELECT entity, entity_key, version_sk, valid_from, ends AS valid_to, CASE WHEN ends IS NULL THEN 1 ELSE 0 END AS is_current,
       CASE WHEN ends IS DISTINCT FROM stored_to OR stored_current IS DISTINCT FROM CASE WHEN ends IS NULL THEN 1 ELSE 0 END
            THEN 1 ELSE 0 END AS changed
FROM repaired
UNION ALL
SELECT entity, entity_key, version_sk, valid_from, stored_to, stored_current, 0 FROM versions WHERE entity_key IS NULL"""

REFERRAL_LIFT_SQL = f"""
WITH {ALLOCATION_CTES},
mature AS (
  SELECT d.month_key, CASE WHEN segment = 'Referral' THEN 1 ELSE 0 END AS referral, credited, closed,
         CASE WHEN EXISTS (SELECT 1 FROM milestone_fact f JOIN milestone_dim m USING (milestone_sk)
                           WHERE f.loan_sk = d.loan_sk AND m.group_id = 3 AND f.group_rank = 1 AND f.event_ts > d.event_ts)
              THEN 1 ELSE 0 END AS foldered
  FROM detail d WHERE is_mature = 1),
long AS (UNPIVOT mature ON credited, foldered, closed INTO NAME outcome VALUE reached),
months AS (
  SELECT outcome, month_key, sum(referral) AS n1, sum(1 - referral) AS n0,
         sum(referral * reached) AS r1, sum((1 - referral) * reached) AS r0
  FROM long GROUP BY 1, 2 HAVING sum(referral) > 0 AND sum(1 - referral) > 0),
weighted AS (
  SELECT *, r1 / n1 AS p1, r0 / n0 AS p0, n1 * n0 / (n1 + n0) AS w
  FROM (SELECT outcome, CAST(n1 AS DOUBLE) AS n1, CAST(n0 AS DOUBLE) AS n0, r1, r0 FROM months)),
sums AS (
  SELECT outcome, sum(n1) AS n1, sum(n0) AS n0, sum(r1) / sum(n1) AS referral_rate, sum(r0) / sum(n0) AS other_rate,
         sum(w * (p1 - p0)) / sum(w) AS lift,
         sqrt(sum(w * w * (p1 * (1 - p1) / n1 + p0 * (1 - p0) / n0))) / sum(w) AS std_error
  FROM weighted GROUP BY 1)
SELECT o.outcome, CAST(coalesce(n1, 0) AS BIGINT) AS referrals, CAST(coalesce(n0, 0) AS BIGINT) AS others,
       referral_rate, other_rate, lift, std_error, lift - 1.96 * std_error AS low, lift + 1.96 * std_error AS high
FROM (VALUES ('credited'), ('foldered'), ('closed')) o(outcome) LEFT JOIN sums USING (outcome)"""

REFERRAL_MATCHED_LIFT_SQL = f"""
WITH {ALLOCATION_CTES},
profiles AS (
  SELECT loan_number, max(credit_score) AS score, max(debt_ratio_pct) AS debt, max(loan_amount) AS amount
  FROM loan_profile GROUP BY 1),
loans AS (
  SELECT loan_number, min(month_key) AS month_key, max(closed) AS closed, max(CASE WHEN segment = 'Referral' THEN 1 ELSE 0 END) AS referral,
         any_value(p.score) AS score, any_value(p.debt) AS debt, any_value(p.amount) AS amount
  FROM detail JOIN profiles p USING (loan_number)
  WHERE is_mature = 1 AND p.score IS NOT NULL AND p.debt IS NOT NULL AND p.amount IS NOT NULL GROUP BY 1),
pairs AS (
  SELECT r.loan_number, o.closed,
         2500 * abs(r.score - o.score) + 10000 * abs(r.debt - o.debt) + abs(r.amount - o.amount) AS distance
  FROM loans r JOIN loans o ON o.month_key = r.month_key AND o.referral = 0 WHERE r.referral = 1),
nearest AS (
  SELECT loan_number, avg(closed) AS match_rate, any_value(distance) AS distance
  FROM (SELECT * FROM pairs WHERE distance <= 100000 QUALIFY rank() OVER (PARTITION BY loan_number ORDER BY distance) = 1)
  GROUP BY 1)
SELECT month_key, count(*) AS referrals, count(distance) AS matched, avg(closed) FILTER (distance IS NOT NULL) AS referral_rate,
       avg(match_rate) AS match_rate, avg(distance) AS mean_distance
FROM loans LEFT JOIN nearest USING (loan_number) WHERE referral = 1 GROUP BY 1"""

LATEST_VALID_STATUS_CHANGE_SQL = f"""
WITH loans AS (SELECT DISTINCT loan_number, loan_sk FROM ({FOLDER_COHORT_SQL})),
valid AS (
  SELECT t.loan_number, t.txn_ts, t.status_id, b.reason_sk, b.reason, b.subreason_sk, b.subreason
  FROM status_txn_fact t LEFT JOIN reason_bridge b ON b.bridge_sk = t.bridge_sk
  WHERE t.event_type_id = 2 AND t.status_id IN (84, 87)
    AND coalesce(t.is_deleted, 0) = 0 AND coalesce(t.is_rolled_back, 0) = 0),
best AS (
  SELECT * FROM valid QUALIFY row_number() OVER (
    PARTITION BY loan_number
    ORDER BY txn_ts DESC NULLS LAST, reason_sk NULLS LAST, subreason_sk NULLS LAST, status_id DESC,
             reason DESC NULLS LAST, subreason DESC NULLS LAST) = 1)
SELECT l.loan_number, l.loan_sk, b.txn_ts, b.status_id, b.reason_sk, b.reason, b.subreason_sk, b.subreason
FROM loans l LEFT JOIN best b ON b.loan_number = l.loan_number"""

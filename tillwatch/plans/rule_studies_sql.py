"""DuckDB reference queries for the jobs in ``rule_studies``."""

from tillwatch.plans.shared_sql import (
    ANCHORED_WINDOWS,
    EVENT_TIME_WINDOW_ARGS,
    FLAGGED_HISTORY,
    FRAUD_LABELS,
    CLASSIFIED_HISTORY,
    ORDER_MINUTE,
    VERDICTS_TEMPLATE,
)

_WINDOWS_PER_LENGTH = ANCHORED_WINDOWS.format(
    name="placed",
    rows="per_length",
    seconds="window_seconds",
    **EVENT_TIME_WINDOW_ARGS | {"keys": "user_id, window_seconds"},
)

VELOCITY_LIMIT_SWEEP = f"""
with {FLAGGED_HISTORY},
per_length as (select *, unnest([30, 60, 300]) as window_seconds from allowed),
{_WINDOWS_PER_LENGTH},
choices as (select *, unnest([1, 3, 5, 10]) as order_limit from (select unnest([30, 60, 300]) as window_seconds))
select window_seconds, order_limit, count(*) filter (place <= order_limit) as approved_orders,
    count(*) filter (place > order_limit) as blocked_orders,
    count(distinct user_id) filter (place > order_limit) as blocked_users,
    round(sum(if(place > order_limit, amount, 0)), 2) as blocked_amount
from choices left join placed using (window_seconds) group by all"""

VELOCITY_VARIANT_COMPARISON = f"""
with {CLASSIFIED_HISTORY},
readings as (
    select user_id, amount, place > 3 as anchored_blocked,
        row_number() over (partition by user_id, {ORDER_MINUTE} order by ordered_at, seq) > 3 as calendar_blocked,
        (epoch_us(ordered_at) - lag(epoch_us(ordered_at), 3) over (partition by user_id order by ordered_at, seq)
            < 60000000) is true as sliding_blocked
    from judged where not is_risk
)
select anchored_blocked, calendar_blocked, sliding_blocked, count(*) as total_orders,
    count(distinct user_id) as distinct_users, round(sum(amount), 2) as total_amount
from readings group by all"""

RISK_LIST_WHAT_IF = f"""
with {CLASSIFIED_HISTORY},
scenarios as (
    select seq, user_id, country_code, ordered_at, status as baseline, reversed,
        is_risk <> (country_code = reversed) as is_risk
    from (select *, unnest((select list(distinct country_code) from order_events)) as reversed from judged)
),
{VERDICTS_TEMPLATE.format(name="replayed", rows="scenarios", **EVENT_TIME_WINDOW_ARGS | {"keys": "user_id, reversed"})},
effects as (
    select reversed, count(*) filter (status <> baseline and status = 'BLOCKED') as newly_blocked,
        count(*) filter (status <> baseline and status = 'APPROVED') as newly_approved,
        count(*) filter (status <> baseline and country_code <> reversed) as changed_elsewhere
    from replayed group by reversed
)
select reversed as country_code, r.is_risk is true as is_risk, newly_blocked, newly_approved, changed_elsewhere
from effects left join risk_countries r on r.country_code = reversed"""

RESEND_FALSE_BLOCKS = f"""
with {CLASSIFIED_HISTORY},
originals as (select * from flagged qualify row_number() over (partition by order_id order by seq) = 1),
{VERDICTS_TEMPLATE.format(name="alone", rows="originals", **EVENT_TIME_WINDOW_ARGS)}
select seq, j.order_id, j.user_id, j.amount, j.status as status_with_resends, a.status as status_without_resends
from judged j join alone a using (seq) where j.status <> a.status"""

RULE_EFFECTIVENESS = f"""
with {CLASSIFIED_HISTORY}, {FRAUD_LABELS},
counts as (
    select reason, count(*) as total_orders, count(is_fraud) as labelled_orders,
        count(*) filter (is_fraud) as fraud_orders
    from last_verdicts left join findings using (order_id) group by reason
)
select *, fraud_orders / nullif(labelled_orders, 0) as fraud_rate,
    fraud_orders / nullif(sum(fraud_orders) over (), 0) as share_of_fraud
from counts"""

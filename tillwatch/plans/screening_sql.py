"""DuckDB reference queries for the jobs in ``screening``."""

from tillwatch.plans.shared_sql import (
    EVENT_TIME_WINDOW_ARGS,
    FLAGGED_HISTORY,
    CLASSIFIED_HISTORY,
    ORDER_MINUTE,
    QUEUED_ORDERS,
    VALID_UPDATES,
    VERDICTS_TEMPLATE,
)

FRAUD_WORKER_STREAM = f"""
with {QUEUED_ORDERS}, {VALID_UPDATES},
flagged as (
    select q.*, coalesce(u.is_risk, q.country_code in ('CL', 'NI', 'PA', 'SV') or r.is_risk is true) as is_risk
    from queued q
    asof left join effective_updates u on q.country_code = u.country_code and q.sent_at >= u.changed_at
    left join risk_countries r on q.country_code = r.country_code
),
{VERDICTS_TEMPLATE.format(name="judged", rows="flagged", keys="user_id", order="message_id", time="sent_at")}
select message_id, order_id, user_id, country_code, product, amount, status, reason, sent_at as decided_at
from judged"""

VELOCITY_STATE_RESUME = f"""
with recursive {QUEUED_ORDERS},
counted as materialized (
    select user_id, epoch_us(sent_at) as sent, row_number() over (partition by user_id order by message_id) as turn
    from queued anti join (select * from risk_countries where is_risk) using (country_code)
),
saved as (
    select user_id, (state ->> 0)::bigint as used, round((state ->> 1)::double * 1e6)::bigint as opened
    from (select user_id, try_cast(state_json as json) as state from velocity_states)
    where json_array_length(state) = 2 and json_type(state, '$[0]') in ('UBIGINT', 'BIGINT')
        and json_type(state, '$[1]') in ('UBIGINT', 'BIGINT', 'DOUBLE')
),
steps as (
    select user_id, 0::bigint as turn, used, opened, null::boolean as approved, opened is not null as inherited
    from saved full join (select distinct user_id from counted) using (user_id)
    union all
    select user_id, turn, if(fresh, 1, if(used < 3, used + 1, used)), if(fresh, sent, opened),
        fresh or used < 3, inherited and not fresh
    from (
        select c.*, used, opened, inherited, coalesce(sent - opened >= 60000000, true) as fresh
        from steps s join counted c on c.user_id = s.user_id and c.turn = s.turn + 1
    )
)
select user_id, arg_max(used, turn) as window_count, make_timestamptz(arg_max(opened, turn)) as opened_at,
    count(*) filter (approved) as approved_orders, count(*) filter (not approved) as blocked_orders,
    count(*) filter (not approved and inherited) as blocked_in_saved_window
from steps group by user_id"""

CLASSIFY_ORDERS = f"""
with {CLASSIFIED_HISTORY}
select seq, order_id, user_id, country_code, product, amount, ordered_at, status, reason from judged"""

CLASSIFY_WITH_LIST_HISTORY = f"""
with {VALID_UPDATES},
flagged as (
    select e.*, update_id, coalesce(u.is_risk, r.is_risk, false) as is_risk
    from order_events e
    asof left join effective_updates u on e.country_code = u.country_code and e.ordered_at >= u.changed_at
    left join risk_countries r on e.country_code = r.country_code
),
{VERDICTS_TEMPLATE.format(name="judged", rows="flagged", **EVENT_TIME_WINDOW_ARGS)}
select seq, order_id, country_code, update_id, status, reason from judged"""

CLASSIFY_WITH_PRICE_RULE = f"""
with {CLASSIFIED_HISTORY}
select seq, order_id, amount, if(amount > 5000, 'BLOCKED', status) as status,
    if(reason = 'OK' and amount > 5000, 'SUSPICIOUS_PRICE', reason) as reason
from judged"""

VELOCITY_CALENDAR_MINUTE = f"""
with {FLAGGED_HISTORY},
placed as (
    select *, row_number() over (partition by user_id, is_risk, minute_start order by ordered_at, seq) as place
    from (select *, {ORDER_MINUTE} as minute_start from flagged)
)
select seq, order_id, user_id, minute_start, if(is_risk, null, place) as place_in_minute,
    if(is_risk or place > 3, 'BLOCKED', 'APPROVED') as status,
    case when is_risk then 'RISK_COUNTRY' when place > 3 then 'HIGH_VELOCITY' else 'OK' end as reason
from placed"""

VELOCITY_WINDOWS = f"""
with {CLASSIFIED_HISTORY}
select user_id, window_no, arg_min(seq, place) as opening_seq, opened_at, max(ordered_at) as last_order_at,
    least(count(*), 3) as approved_orders, greatest(count(*) - 3, 0) as blocked_orders,
    round(sum(if(place > 3, amount, 0)), 2) as blocked_amount
from judged where not is_risk group by user_id, window_no, opened_at"""

APPROVED_REVENUE_REPLAY = f"""
with {CLASSIFIED_HISTORY}
select country_code, count(*) as total_orders, count(*) filter (reason = 'OK') as approved_orders,
    round(sum(if(reason = 'OK', amount, 0)), 2) as total_revenue,
    round(sum(if(reason = 'RISK_COUNTRY', amount, 0)), 2) as risk_blocked_amount,
    round(sum(if(reason = 'HIGH_VELOCITY', amount, 0)), 2) as velocity_blocked_amount
from last_verdicts group by country_code"""

USER_RISK_PROFILE = f"""
with {CLASSIFIED_HISTORY},
spans as (
    select *, count(*) over (partition by user_id order by epoch_us(ordered_at)
        range between 59999999 preceding and current row) as in_span
    from judged
)
select user_id, count(*) as total_orders, count(*) filter (reason = 'RISK_COUNTRY') as risk_blocked,
    count(*) filter (reason = 'HIGH_VELOCITY') as velocity_blocked, count(distinct country_code) as countries,
    round(sum(if(reason = 'OK', amount, 0)), 2) as approved_amount, max(in_span) as peak_orders,
    max(ordered_at) as last_order_at
from spans group by user_id"""

"""DuckDB reference queries for the final results of the jobs in ``monitors``."""

from tillwatch.plans.shared_sql import (
    AMOUNT,
    DRAINED_TABLE,
    FLAGGED_HISTORY,
    ORDER_MINUTE,
    SNAPSHOT_TOTALS,
    PARSED_VERDICTS,
    VERDICTS_TEMPLATE,
)

STREAM_LIVE_SNAPSHOTS = f"with {DRAINED_TABLE}, {SNAPSHOT_TOTALS.format(rows='drained')} select * from totals"

STREAM_RECENT_ORDERS = f"""
with {DRAINED_TABLE},
newest as (
    select row_number() over (order by timestamp_text desc nulls last, order_id desc) as row_no, * exclude (message_id)
    from drained qualify row_no <= 10
)
select *, avg(amount) over () as average_ticket from newest"""

STREAM_ORDER_DEDUP = """
select * exclude (queued_at) from order_events qualify row_number() over (partition by order_id order by seq) = 1"""

STREAM_MINUTE_TRAFFIC = f"""
select country_code, {ORDER_MINUTE} as minute_start, count(*) as total_orders, round(sum(amount), 2) as total_amount,
    count(*) filter (delay > 60000000) as late_orders, max(delay) as max_delay_micros
from (select *, epoch_us(queued_at) - epoch_us(ordered_at) as delay from order_events) group by all"""

STREAM_LAST_HOUR_REVENUE = f"""
with {PARSED_VERDICTS},
sales as (
    select doc ->> 'country_code' as country_code, {AMOUNT} as amount, floor(epoch(sent_at) / 300)::bigint as step
    from verdict_objects
    where json_type(doc, '$.order_id') = 'VARCHAR' and json_type(doc, '$.country_code') = 'VARCHAR'
        and (doc ->> 'status') = 'APPROVED' and isfinite(amount)
    qualify row_number() over (partition by doc ->> 'order_id' order by message_id) = 1
)
select to_timestamp(start * 300) as window_start, to_timestamp(start * 300 + 3600) as window_end, country_code,
    count(*) as total_orders, round(sum(amount), 2) as total_revenue
from (select *, unnest(generate_series(step - 11, step)) as start from sales) group by all"""

STREAM_VERDICT_LATENCY = f"""
with {PARSED_VERDICTS}
select seq, message_id, order_id, doc ->> 'status' as status, epoch_us(sent_at) - epoch_us(queued_at) as latency_micros
from order_events join verdict_objects on order_id = (doc ->> 'order_id')
where json_type(doc, '$.order_id') = 'VARCHAR' and json_type(doc, '$.status') = 'VARCHAR'
    and latency_micros between 0 and 600000000"""

STREAM_MINUTE_LIMIT_ALERTS = f"""
with {FLAGGED_HISTORY}
select user_id, {ORDER_MINUTE} as minute_start, seq as trigger_seq, order_id as trigger_order_id,
    queued_at as alerted_at
from allowed qualify row_number() over (partition by user_id, minute_start order by seq) = 4"""

STREAM_BOT_BURSTS = """
with gaps as (
    select *,
        epoch_us(ordered_at) - lag(epoch_us(ordered_at)) over (partition by user_id order by ordered_at, seq) as gap
    from order_events
),
numbered as (
    select *, count(*) filter (gap >= 60000000) over (partition by user_id order by ordered_at, seq) as burst from gaps
)
select user_id, min(ordered_at) as started_at, max(ordered_at) as ended_at, count(*) as total_orders,
    round(sum(amount), 2) as total_amount
from numbered group by user_id, burst having count(*) >= 4"""

STREAM_VELOCITY_STATE_EXPIRY = f"""
with {FLAGGED_HISTORY},
{VERDICTS_TEMPLATE.format(name="judged", rows="allowed", keys="user_id", order="queued_at, seq", time="queued_at")}
select user_id, max(window_no) as counters_started, count(*) filter (status = 'APPROVED') as approved_orders,
    count(*) filter (status = 'BLOCKED') as blocked_orders, max(opened_at) as last_started_at,
    (select epoch_us(max(queued_at)) from order_events) - epoch_us(max(opened_at)) < 60000000 as is_live
from judged group by user_id"""

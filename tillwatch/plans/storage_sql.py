"""DuckDB SQL reference queries for the jobs in ``storage``."""

from tillwatch.plans.shared_sql import (
    ACCEPTED_REQUESTS,
    DRAINED_TABLE,
    CLASSIFIED_HISTORY,
    TIMESTAMPED_ORDERS,
    VALID_VERDICTS,
    VERDICTS_TEMPLATE,
)

VERDICT_DRAIN_STREAM = (
    f"with {DRAINED_TABLE} select * exclude (message_id) from drained"
)

DRAIN_APPROVED_ONLY = f"""
with {VALID_VERDICTS}
select * exclude (message_id, reason) from verdicts where status = 'APPROVED'
qualify row_number() over (partition by order_id order by message_id desc) = 1"""

UPSERT_CHANGE_FEED = f"""
with {VALID_VERDICTS}
select order_id, message_id, case
    when s.order_id is null then 'insert'
    when (s.user_id, s.country_code, s.product, s.amount, s.status, s.timestamp_text)
        is not distinct from (v.user_id, v.country_code, v.product, v.amount, v.status, v.timestamp_text)
    then 'unchanged' else 'update' end as change_type,
    s.status as old_status, v.status as new_status,
    round(if(v.status = 'APPROVED' and isfinite(v.amount), v.amount, 0)
        - if(s.status = 'APPROVED' and isfinite(s.amount), s.amount, 0), 2) as revenue_change
from newest_verdicts v left join stored_orders s using (order_id)"""

VERDICT_REVERSALS = f"""
with {VALID_VERDICTS},
steps as (
    select message_id, order_id, lag(message_id) over in_turn as previous_message_id,
        lag(status) over in_turn as old_status, status as new_status, reason
    from verdicts where status in ('APPROVED', 'BLOCKED')
    window in_turn as (partition by order_id order by message_id)
)
select *, row_number() over (partition by order_id order by message_id) as reversal_no
from steps where old_status <> new_status"""

ORDER_STORE_COMPACTION = f"""
with {DRAINED_TABLE},
surplus as (
    select order_id, count(*) - 1 as versions_removed
    from (select order_id from stored_orders union all select order_id from verdicts) group by order_id
)
select * exclude (timestamp_text) from drained join surplus using (order_id)"""

ORDER_STORE_TYPED_MIGRATION = f"""
with {TIMESTAMPED_ORDERS} select * exclude (timestamp_text) from timed where columns(*) is not null"""

RECLASSIFY_BACKFILL = f"""
with {CLASSIFIED_HISTORY}
select order_id, case
    when s.order_id is null then 'inserted'
    when r.order_id is not null and s.status is distinct from r.status then 'corrected'
    else 'kept' end as merge_action,
    s.status as old_status, coalesce(r.status, s.status) as status, if(s.order_id is null, r.amount, s.amount) as amount
from stored_orders s full join last_verdicts r using (order_id)"""

ORDERS_END_TO_END = f"""
with {ACCEPTED_REQUESTS},
flagged as (
    select a.*, country_code in ('CL', 'NI', 'PA', 'SV') or r.is_risk is true as is_risk
    from accepted a left join risk_countries r using (country_code)
),
{VERDICTS_TEMPLATE.format(name="judged", rows="flagged", keys="user_id", order="request_id", time="received_at")},
kept as (select * from judged qualify row_number() over (partition by order_id order by request_id desc) = 1)
select country_code, status, count(*) as total_orders, round(sum(amount), 2) as total_amount from kept group by all"""

DRAIN_BATCH_LOG = f"""
with {VALID_VERDICTS},
batched as (
    select message_id, order_id, (row_number() over (order by message_id) + 49) // 50 as batch_no
    from verdict_messages join verdicts using (message_id)
),
marked as (
    select *, batch_no = min(batch_no) over (partition by order_id)
        and order_id not in (select order_id from stored_orders) as is_new
    from batched
),
batches as (
    select batch_no, count(*) as messages, min(message_id) as first_message_id, max(message_id) as last_message_id,
        count(distinct order_id) filter (is_new) as inserted_orders,
        count(distinct order_id) filter (not is_new) as updated_orders
    from marked group by batch_no
)
select *, ((select count(*) from stored_orders) + sum(inserted_orders) over (order by batch_no))::bigint as table_orders
from batches"""

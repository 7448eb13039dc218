"""DuckDB reference queries for the jobs in ``audits``."""

from tillwatch.plans.shared_sql import (
    DECIDED_AT,
    SNAPSHOT_TOTALS,
    VALID_VERDICTS,
    PARSED_VERDICTS,
)

CHECK_VERDICT_REASONS = f"""
with {PARSED_VERDICTS}
select status, reason,
    (status || '/' || reason in ('APPROVED/OK', 'BLOCKED/RISK_COUNTRY', 'BLOCKED/HIGH_VELOCITY')) is true as is_allowed,
    count(*) as messages, min(message_id) as first_message_id
from (select message_id, doc ->> 'status' as status, doc ->> 'reason' as reason from verdict_objects)
group by status, reason"""

CHECK_STORE_INTEGRITY = f"""
with outcomes as (
    select order_id, map {{
        'duplicate_key': count(*) over (partition by order_id) = 1,
        'not_approved': status = 'APPROVED',
        'unknown_status': status in ('APPROVED', 'BLOCKED'),
        'missing_user': user_id <> '',
        'missing_product': product <> '',
        'bad_country': length(country_code) = 2,
        'bad_amount': isfinite(amount) and amount > 0,
        'bad_timestamp': {DECIDED_AT} is not null}} as holds
    from stored_orders
),
checks as (
    select unnest(['duplicate_key', 'not_approved', 'unknown_status', 'missing_user', 'missing_product',
        'bad_country', 'bad_amount', 'bad_timestamp']) as check_name
)
select check_name, count(order_id) as violations, violations = 0 as passed, min(order_id) as first_order_id
from checks left join outcomes on holds[check_name] is not true group by check_name"""

CHECK_DASHBOARD_TOTALS = f"""
with {SNAPSHOT_TOTALS.format(rows="stored_orders")},
expected as (
    select unnest(['analytics_by_country', 'analytics_by_product']) as snapshot_name, 0.01 as tolerance,
        coalesce(round(sum(amount), 2), 0) as table_total, sum(abs(amount) * 1e-11) as noise
    from stored_orders where status = 'APPROVED'
    union all select 'analytics_by_status', 0, count(*), 0 from stored_orders
)
select snapshot_name, count(total_orders) as entries,
    coalesce(round(sum(if(tolerance = 0, total_orders, total_revenue)), 2), 0) as snapshot_total, table_total,
    isfinite(snapshot_total - table_total)
        and abs(snapshot_total - table_total) <= greatest(tolerance * entries, noise) as passed
from expected left join totals using (snapshot_name) group by snapshot_name, tolerance, table_total, noise"""

PARTITION_COVERAGE = """
with deliveries as (
    select 'order_messages' as queue_name, * from order_messages
    union all select 'verdict_messages', * from verdict_messages
),
marked as (
    select *, count(distinct partition_no) over (partition by queue_name, msg_key) as homes,
        count(distinct message_id) over (partition by queue_name, partition_no, msg_key) as key_messages,
        count(distinct message_id) over (partition by queue_name) as queue_messages
    from deliveries
)
select queue_name, partition_no, count(distinct message_id) as messages, count(*) - messages as redeliveries,
    messages / max(queue_messages) as message_share,
    count(distinct message_id) filter (msg_key is null) as keyless_messages, count(distinct msg_key) as countries,
    count(distinct msg_key) filter (homes > 1) as split_countries,
    first(msg_key order by key_messages desc, msg_key) filter (msg_key is not null) as top_country
from marked group by queue_name, partition_no"""

LOST_ORDER_RECONCILIATION = f"""
with {VALID_VERDICTS},
ids as (select order_id from order_events union select order_id from stored_orders union select order_id from verdicts),
facts as (
    select order_id, (select count(*) from order_events e where e.order_id = ids.order_id) as accepted_rows,
        order_id in (select order_id from stored_orders) as is_stored,
        order_id in (select order_id from verdicts) as is_pending,
        order_id in (select order_id from order_events
            join stored_orders using (order_id, user_id, country_code, product, amount)) as is_intact
    from ids
)
select order_id, case when accepted_rows = 0 then 'never_accepted' when is_stored then 'altered'
    when is_pending then 'undrained' else 'lost' end as finding, accepted_rows, is_stored, is_pending
from facts where not is_intact"""

REPEATED_ORDER_AUDIT = """
select order_id, count(*) as copies, count(distinct user_id) as accounts,
    count(distinct (user_id, country_code, product, amount)) as payloads, min(seq) as first_seq, max(seq) as last_seq,
    case when accounts > 1 then 'clash' when payloads > 1 then 'changed' else 'resend' end as repeat_kind,
    round(list_sum(list(amount order by seq)[:-2]), 2) as overwritten_amount
from order_events group by order_id having copies > 1"""

"""DuckDB reference queries for the jobs in ``intake``."""

from tillwatch.operators.validation import ERROR_MESSAGES
from tillwatch.plans.shared_sql import (
    ACCEPTED_REQUESTS,
    AMOUNT,
    AMOUNT_IS_NUMBER,
    DECIDED_AT,
    MESSAGE_OBJECT,
    TEXT_FIELDS_ARE_STRINGS,
    VALID_VERDICTS,
)

ORDER_INTAKE = f"""
with {ACCEPTED_REQUESTS}
select request_id, if(order_id is null, 422, 202) as http_status, if(order_id is null, 'rejected', 'queued') as status,
    order_id, user_id, country_code, product, amount
from order_requests left join accepted using (request_id)"""

INTAKE_VALIDATION_ERRORS = f"""
with {ACCEPTED_REQUESTS},
fields as (
    select request_id, field_name, json_type(doc, '$.' || field_name) as kind,
        length(doc ->> 'country_code') as code_length, {AMOUNT} as amount
    from (select *, unnest(['order_id', 'user_id', 'country_code', 'product', 'amount']) as field_name from requests)
    where doc is not null
),
faults as (
    select request_id, field_name, case
        when kind is null then 'missing'
        when field_name = 'amount' then case
            when amount is null then if(kind = 'VARCHAR', 'float_parsing', 'float_type')
            when isnan(amount) or amount <= 0 then 'greater_than'
            when isinf(amount) then 'finite_number' end
        when kind <> 'VARCHAR' then 'string_type'
        when field_name = 'country_code' and code_length < 2 then 'string_too_short'
        when field_name = 'country_code' and code_length > 2 then 'string_too_long' end as error_type
    from fields
    union all
    select request_id, 'body', 'json_invalid' from requests where doc is null
)
select *, (map {ERROR_MESSAGES})[error_type] as message from faults where error_type is not null"""

VERDICT_NORMALIZE = (
    f"with {VALID_VERDICTS} select *, {DECIDED_AT} as decided_at from verdicts"
)

MESSAGE_QUARANTINE = f"""
with messages as (
    select *, {MESSAGE_OBJECT} as doc, coalesce(octet_length(msg_value), 0) as value_bytes
    from (select 'screen' as stage, * from order_messages union select 'drain', * from verdict_messages)
)
select stage, message_id, case
    when value_bytes = 0 then 'empty'
    when try(decode(msg_value)) is null then 'not_utf8'
    when doc is null then 'not_object'
    when (doc ->> 'order_id') is null then 'no_order_id'
    when stage = 'drain' then if(json_type(doc, '$.amount') is not null and {AMOUNT} is null, 'bad_amount', null)
    when ({AMOUNT_IS_NUMBER}) is not true then 'bad_amount'
    when ({TEXT_FIELDS_ARE_STRINGS}) is not true then 'bad_field' end as error_type, sent_at, value_bytes
from messages where error_type is not null"""

COUNTRY_ORDER_RESTORE = """
with messages as (
    select 'order_messages' as queue_name, message_id, msg_key, sent_at from order_messages
    union select 'verdict_messages', message_id, msg_key, sent_at from verdict_messages
)
select *, row_number() over arrival as arrival_position,
    row_number() over (partition by queue_name, msg_key order by sent_at, message_id) as restored_position,
    epoch_us(max(sent_at) over arrival) - epoch_us(sent_at) as behind_micros
from messages window arrival as (partition by queue_name, msg_key order by message_id)"""

# DuckDB has no CRC-32, so compute it bit by bit, LSB first within each byte. 3988292384 is the reflected polynomial.
ORDER_DELIVERY_REPORT = f"""
with {ACCEPTED_REQUESTS},
homes as (
    select country_code, xor(4294967295, list_reduce(
        [4294967295] || [get_bit(bits, xor(place, 7)::int)::bigint for place in range(bit_length(bits))],
        lambda crc, next: xor(crc >> 1, (xor(crc, next) & 1) * 3988292384))) % 3 as partition_no
    from (select distinct country_code, encode(country_code)::bit as bits from accepted)
),
placed as (
    select *, row_number() over (partition by partition_no order by request_id nulls first, message_id) - 1
        as msg_offset
    from (
        select distinct message_id, partition_no, msg_key from order_messages
        union all by name
        select request_id, order_id, country_code as msg_key, received_at as sent_at, partition_no
        from accepted join homes using (country_code)
    )
)
select request_id, order_id, 'orders' as topic, msg_key, sent_at, partition_no, msg_offset,
    lag(msg_offset) over (partition by partition_no, msg_key order by msg_offset) as previous_offset
from placed qualify request_id is not null"""

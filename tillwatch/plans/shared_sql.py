"""DuckDB common table expressions (CTEs) shared by the reference queries in the ``*_sql`` modules.

They prioritize readability over performance and share no logic with the Spark jobs.
"""

# Parse ``{text}`` as JSON, returning null unless it is a valid JSON object.
JSON_OBJECT = "case when json_valid({text}) then case when json_type({text}) = 'OBJECT' then ({text})::json end end"
MESSAGE_OBJECT = JSON_OBJECT.format(text="try(decode(msg_value))")

AMOUNT_IS_NUMBER = "json_type(doc, '$.amount') in ('UBIGINT', 'BIGINT', 'DOUBLE')"
AMOUNT = rf"""case when {AMOUNT_IS_NUMBER}
    or (json_type(doc, '$.amount') = 'VARCHAR' and regexp_full_match(doc ->> 'amount', '-?\d+(\.\d+)?'))
    then (doc ->> 'amount')::double end"""
TEXT_FIELDS_ARE_STRINGS = " and ".join(
    f"json_type(doc, '$.{name}') = 'VARCHAR'"
    for name in ("order_id", "user_id", "country_code", "product")
)
ORDER_JSON_FIELDS = f"""doc ->> 'order_id' as order_id, doc ->> 'user_id' as user_id,
    doc ->> 'country_code' as country_code, doc ->> 'product' as product, {AMOUNT} as amount"""

DECIDED_AT = r"""case when regexp_full_match(timestamp_text,
        '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d|\+00:00Z)')
    then try_cast(replace(timestamp_text, '+00:00Z', 'Z') as timestamptz) end"""
ORDER_MINUTE = "to_timestamp(floor(epoch(ordered_at) / 60) * 60)"

ACCEPTED_REQUESTS = f"""
requests as (select *, {JSON_OBJECT.format(text="body")} as doc from order_requests),
accepted as (
    select * from (select request_id, received_at, {ORDER_JSON_FIELDS} from requests where {TEXT_FIELDS_ARE_STRINGS})
    where length(country_code) = 2 and isfinite(amount) and amount > 0
)"""

QUEUED_ORDERS = f"""
queued as (
    select message_id, sent_at, {ORDER_JSON_FIELDS}
    from (select *, {MESSAGE_OBJECT} as doc from order_messages)
    where {TEXT_FIELDS_ARE_STRINGS} and {AMOUNT_IS_NUMBER}
)"""

PARSED_VERDICTS = f"""
verdict_objects as (
    select * from (select distinct message_id, sent_at, {MESSAGE_OBJECT} as doc from verdict_messages)
    where doc is not null
)"""

VALID_VERDICTS = f"""{PARSED_VERDICTS},
verdicts as (
    select * from (
        select message_id, doc ->> 'order_id' as order_id, coalesce(doc ->> 'user_id', '') as user_id,
            coalesce(doc ->> 'country_code', '') as country_code, coalesce(doc ->> 'product', '') as product,
            case when json_type(doc, '$.amount') is null then 0 else {AMOUNT} end as amount,
            coalesce(doc ->> 'status', 'UNKNOWN') as status, doc ->> 'reason' as reason,
            coalesce(doc ->> 'timestamp', strftime(sent_at at time zone 'UTC', '%Y-%m-%dT%H:%M:%S.%f+00:00'))
                as timestamp_text
        from verdict_objects
    ) where order_id is not null and amount is not null
),
newest_verdicts as (
    select * from verdicts qualify row_number() over (partition by order_id order by message_id desc) = 1
)"""

DRAINED_TABLE = f"""{VALID_VERDICTS},
drained as (
    select * from stored_orders anti join newest_verdicts using (order_id)
    union all by name
    select * exclude (reason) from newest_verdicts
)"""

# CTE ``{name}``: assigns ``{rows}`` to anchored windows, adding ``window_no``, ``opened_at`` and position (``place``).
ANCHORED_WINDOWS = """
{name}_rows as materialized (select *, row_number() over (partition by {keys} order by {order}) as turn from {rows}),
{name}_openings as (
    select {keys}, unnest(openings, recursive := true), generate_subscripts(openings, 1) as window_no
    from (
        select {keys}, list_reduce(
            list([struct_pack(first_turn := turn, opened_at := {time})] order by turn),
            lambda kept, next: if(epoch_us(next[1].opened_at) - epoch_us(kept[-1].opened_at) >= {seconds} * 1000000,
                list_concat(kept, next), kept)) as openings
        from {name}_rows group by {keys}
    )
),
{name} as (
    select * exclude (turn, first_turn), turn - first_turn + 1 as place
    from {name}_rows asof join (select *, first_turn as turn from {name}_openings) using ({keys}, turn)
)"""

# CTE ``{name}``: adds ``status`` and ``reason`` to ``{rows}``, which must have an ``is_risk`` column.
VERDICTS_TEMPLATE = (
    ANCHORED_WINDOWS.format(
        name="{name}_placed",
        rows="{rows}",
        keys="{keys}, is_risk",
        order="{order}",
        time="{time}",
        seconds=60,
    )
    + """,
{name} as (
    select *, if(is_risk or place > 3, 'BLOCKED', 'APPROVED') as status,
        case when is_risk then 'RISK_COUNTRY' when place > 3 then 'HIGH_VELOCITY' else 'OK' end as reason
    from {name}_placed
)"""
)
EVENT_TIME_WINDOW_ARGS = {
    "keys": "user_id",
    "order": "ordered_at, seq",
    "time": "ordered_at",
}

FLAGGED_HISTORY = """
flagged as (
    select e.*, coalesce(r.is_risk, false) as is_risk
    from order_events e left join risk_countries r using (country_code)
),
allowed as (select * from flagged where not is_risk)"""

CLASSIFIED_HISTORY = f"""{FLAGGED_HISTORY}, {VERDICTS_TEMPLATE.format(name="judged", rows="flagged", **EVENT_TIME_WINDOW_ARGS)},
last_verdicts as (select * from judged qualify row_number() over (partition by order_id order by seq desc) = 1)"""

VALID_UPDATES = """
valid_updates as (select * from risk_updates where length(country_code) = 2 and is_risk is not null),
effective_updates as (
    select * from valid_updates
    qualify row_number() over (partition by country_code, changed_at order by update_id desc) = 1
)"""

FRAUD_LABELS = """
findings as (
    select order_id, is_fraud from order_reviews where is_fraud is not null
    qualify row_number() over (partition by order_id order by reviewed_at desc, review_id desc) = 1
)"""

TIMESTAMPED_ORDERS = f"""
timed as (select * from (select *, {DECIDED_AT} as decided_at from stored_orders) where decided_at is not null)"""

# CTE ``totals``: aggregates ``{rows}`` into the country, product and status snapshots.
SNAPSHOT_TOTALS = """
totals as (
    select 'analytics_by_country' as snapshot_name, country_code as item, count(*) as total_orders,
        round(sum(amount), 2) as total_revenue
    from {rows} where status = 'APPROVED' group by country_code
    union all
    select 'analytics_by_product', product, count(*), round(sum(amount), 2)
    from {rows} where status = 'APPROVED' group by product
    union all
    select 'analytics_by_status', status, count(*), null from {rows} group by status
)"""

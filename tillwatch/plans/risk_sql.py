"""DuckDB reference queries for the jobs in ``risk``."""

from tillwatch.plans.shared_sql import FLAGGED_HISTORY, VALID_UPDATES

RISK_LIST_SEED = """
with defaults as (
    select unnest(['AR', 'BR', 'CL', 'CO', 'CR', 'GT', 'HN', 'MX', 'NI', 'PA', 'PE', 'SV', 'US']) as country_code
)
select country_code, country_code in ('CL', 'NI', 'PA', 'SV') or r.is_risk is true as is_risk, r.is_risk as was_risk
from risk_countries r full join defaults using (country_code)"""

RISK_LIST_UPDATE = f"""
with {VALID_UPDATES},
winners as (
    select *, count(*) over (partition by country_code) as updates from valid_updates
    qualify row_number() over (partition by country_code order by changed_at desc, update_id desc) = 1
)
select country_code, coalesce(w.is_risk, r.is_risk) as is_risk, update_id, coalesce(updates, 0) as valid_updates
from risk_countries r full join winners w using (country_code)"""

RISK_UPDATE_ANSWERS = f"""
with {VALID_UPDATES},
reach as (
    select update_id, count(*) as orders
    from order_events e asof join effective_updates u on e.country_code = u.country_code and ordered_at >= changed_at
    group by update_id
)
select update_id, 'updated' as status, country_code, is_risk, null as field_name, null as error_type,
    coalesce(orders, 0) as governed_orders
from valid_updates left join reach using (update_id)
union all
select update_id, 'rejected', country_code, is_risk, 'country_code', case
    when country_code is null then 'missing' when length(country_code) < 2 then 'string_too_short'
    else 'string_too_long' end, 0
from risk_updates where length(country_code) is distinct from 2
union all
select update_id, 'rejected', country_code, is_risk, 'is_risk', 'missing', 0 from risk_updates where is_risk is null"""

RISK_COUNTRY_FLAGS = """
select seq, order_id, country_code, r.is_risk is not null as is_listed, r.is_risk is true as is_risk
from order_events left join risk_countries r using (country_code)"""

RISK_PERIOD_IMPACT = f"""
with {VALID_UPDATES},
entries as (
    select country_code, changed_at, is_risk from effective_updates
    union all select country_code, null, is_risk from risk_countries
),
flips as (
    select * from entries
    qualify is_risk <> lag(is_risk, 1, false) over (partition by country_code order by changed_at nulls first)
),
periods as (
    select country_code, (row_number() over in_time + 1) // 2 as period_no,
        changed_at as listed_from, lead(changed_at) over in_time as listed_until
    from flips window in_time as (partition by country_code order by changed_at nulls first) qualify is_risk
)
select p.*, count(seq) as blocked_orders, count(distinct user_id) as blocked_users,
    coalesce(round(sum(amount), 2), 0) as blocked_amount
from periods p left join order_events e on e.country_code = p.country_code
    and ordered_at >= coalesce(listed_from, '-infinity') and ordered_at < coalesce(listed_until, 'infinity')
group by all"""

RISK_COUNTRY_EVASION = f"""
with {FLAGGED_HISTORY}
select a.seq, user_id, a.country_code, r.seq as risky_seq, r.country_code as risky_country,
    epoch_us(a.ordered_at) - epoch_us(r.ordered_at) as gap_micros
from allowed a join flagged r using (user_id)
where r.is_risk and (r.ordered_at, r.seq) < (a.ordered_at, a.seq) and gap_micros <= 600000000
qualify row_number() over (partition by a.seq order by r.ordered_at desc, r.seq desc) = 1"""

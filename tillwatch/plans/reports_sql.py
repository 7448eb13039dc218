"""DuckDB reference queries for the jobs in ``reports``."""

from tillwatch.plans.shared_sql import TIMESTAMPED_ORDERS

ADHOC_SALES_REPORT = """
with revenue as (
    select 'by_country' as report, country_code as group_value, round(sum(amount), 2) as total_revenue
    from stored_orders group by country_code
    union all
    select 'by_product', product, round(sum(amount), 2) from stored_orders group by product
)
select *, null as total_orders, row_number() over (
    partition by report order by total_revenue desc nulls last, group_value nulls last) as revenue_rank
from revenue
union all
select 'by_status', status, null, count(*), null from stored_orders group by status"""

REVENUE_BY_COUNTRY = """
select country_code, case country_code
        when 'AR' then 'Argentina' when 'BR' then 'Brasil' when 'CO' then 'Colombia' when 'CR' then 'Costa Rica'
        when 'GT' then 'Guatemala' when 'HN' then 'Honduras' when 'MX' then 'México' when 'PE' then 'Perú'
        when 'US' then 'USA' else country_code end as country_label,
    round(sum(amount), 2) as total_revenue,
    row_number() over (order by total_revenue desc nulls last, country_code nulls last) as revenue_rank
from stored_orders where status = 'APPROVED' group by country_code"""

REVENUE_BY_PRODUCT = """
select product, round(sum(amount), 2) as total_revenue,
    row_number() over (order by total_revenue desc nulls last, product nulls last) as revenue_rank
from stored_orders where status = 'APPROVED' group by product"""

TOP_FIVE_PRODUCTS = f"select revenue_rank, product, total_revenue from ({REVENUE_BY_PRODUCT}) where revenue_rank <= 5"

TOP_PRODUCTS_PER_COUNTRY = """
with totals as (
    select country_code, product, count(*) as total_orders, round(sum(amount), 2) as total_revenue
    from stored_orders where status = 'APPROVED' group by all
)
select country_code, row_number() over (
        partition by country_code order by total_revenue desc nulls last, product nulls last) as revenue_rank,
    product, total_orders, total_revenue
from totals qualify revenue_rank <= 5"""

STATUS_SHARE = """
select status,
    case status when 'APPROVED' then 'Aprobada' when 'BLOCKED' then 'Fraude Bloqueado' else status end as status_label,
    count(*) as total_orders, 100 * count(*) / sum(count(*)) over () as share_percent
from stored_orders group by status"""

ZONE_PRICE_BANDS = """
select case when country_code in ('US', 'CA') then 'us-ca' when country_code in ('ES', 'FR') then 'es-fr'
        else 'rest' end as zone_name,
    case when amount is null or isnan(amount) then 'none' when amount >= 500 then 'red'
        when amount >= 100 then 'yellow' else 'green' end as amount_band,
    count(*) as total_orders, count(*) filter (status = 'BLOCKED') as blocked_orders,
    round(sum(if(status = 'APPROVED' and isfinite(amount), amount, 0)), 2) as approved_revenue
from stored_orders group by all"""

DAILY_RUNNING_REVENUE = f"""
with {TIMESTAMPED_ORDERS},
days as (
    select country_code, (decided_at at time zone 'UTC')::date as order_day, count(*) as total_orders,
        sum(if(isfinite(amount), amount, 0)) as revenue
    from timed where status = 'APPROVED' group by all
)
select country_code, order_day, total_orders, round(revenue, 2) as day_revenue,
    round(sum(revenue) over (partition by country_code order by order_day), 2) as running_revenue
from days"""

BLOCK_RATE_HOURLY = f"""
with {TIMESTAMPED_ORDERS}
select country_code, to_timestamp(floor(epoch(decided_at) / 3600) * 3600) as hour_start, count(*) as total_orders,
    count(*) filter (status = 'APPROVED') as approved_orders, count(*) filter (status = 'BLOCKED') as blocked_orders,
    blocked_orders / nullif(approved_orders + blocked_orders, 0) as block_rate,
    round(sum(if(status = 'BLOCKED' and isfinite(amount), amount, 0)), 2) as blocked_amount
from timed group by country_code, hour_start"""

REVENUE_FORECAST = """
with kept as (
    select country_code, floor(epoch(ordered_at) / 86400)::bigint as day, amount from order_events
    qualify row_number() over (partition by order_id order by seq desc) = 1 and isfinite(amount)
),
calendar as (
    select country_code, unnest((select generate_series(min(day), max(day)) from kept)) as day
    from (select distinct country_code from kept) where (select max(day) - min(day) from kept) >= 13
),
history as (
    select country_code, day, coalesce(sum(amount), 0) as sales
    from calendar left join kept using (country_code, day) group by all
),
centred as (
    select *, avg(day) over weekday as mean_day, avg(sales) over weekday as mean_sales
    from history window weekday as (partition by country_code, (day % 7 + 7) % 7)
),
fitted as (
    select *, regr_slope(sales - mean_sales, day - mean_day) over (partition by country_code) as daily_trend
    from centred qualify day > max(day) over () - 7
)
select country_code, date '1970-01-01' + (day + 7)::int as forecast_day,
    mean_sales + daily_trend * (day + 7 - mean_day) as forecast_amount, daily_trend
from fitted"""

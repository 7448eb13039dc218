"""DuckDB reference queries for the jobs in ``dashboard``."""

from tillwatch.plans.shared_sql import SNAPSHOT_TOTALS, TIMESTAMPED_ORDERS

_SNAPSHOTS = f"""{SNAPSHOT_TOTALS.format(rows="stored_orders")},
recent as (
    select row_number() over (order by timestamp_text desc nulls last, order_id desc) as row_no, *
    from stored_orders qualify row_no <= 10
)"""

SNAPSHOT_REFRESH = f"""
with {_SNAPSHOTS}
select snapshot_name, item,
    row_number() over (partition by snapshot_name order by total_revenue desc nulls last, item nulls last) as row_no,
    total_revenue as amount, null as total_orders
from totals where snapshot_name <> 'analytics_by_status'
union all select snapshot_name, item, null, null, total_orders from totals where snapshot_name = 'analytics_by_status'
union all select 'recent_orders', order_id, row_no, amount, null from recent"""

DASHBOARD_KPIS = f"""
with {_SNAPSHOTS},
figures as (
    select round(sum(total_revenue) filter (snapshot_name = 'analytics_by_country'), 2) as total_revenue,
        (select count(*) from stored_orders) as total_orders,
        count(*) filter (snapshot_name = 'analytics_by_country') as countries,
        count(*) filter (snapshot_name = 'analytics_by_product') as products,
        (select count(*) from recent) as recent_count, (select avg(amount) from recent) as average_ticket
    from totals
)
select *, if(total_revenue >= 50000 and total_revenue < 80000, 'yellow', 'green') as revenue_colour,
    if(total_orders >= 500 and total_orders < 1000, 'yellow', 'green') as orders_colour,
    if(average_ticket >= 50 and average_ticket < 80, 'yellow', 'green') as ticket_colour
from figures"""

RECENT_ORDERS_PANEL = f"""
with {_SNAPSHOTS}
select *,
    case status when 'APPROVED' then 'APROBADO' when 'BLOCKED' then 'FRAUDE BLOQUEADO' else status end as status_label,
    case when isnan(amount) then null when amount >= 500 then 'red' when amount >= 100 then 'yellow'
        when amount < 100 then 'green' end as amount_band,
    count(*) over () as rows_shown
from recent"""

DASHBOARD_FILTERED_ORDERS = f"""
with {TIMESTAMPED_ORDERS}
select * exclude (timestamp_text) from timed
where country_code in ('BR', 'MX', 'US') and status = 'APPROVED'
    and decided_at between '2026-03-24 20:00:00+00' and '2026-03-24 21:00:00+00'"""

REVENUE_BY_TIME_RANGE = f"""
with {TIMESTAMPED_ORDERS},
ranges(time_range, minutes) as (
    values ('5m', 5), ('15m', 15), ('1h', 60), ('6h', 360), ('12h', 720), ('24h', 1440), ('2d', 2880), ('7d', 10080)
)
select time_range, country_code, count(*) as total_orders, round(sum(amount), 2) as total_revenue
from timed join ranges on decided_at >= timestamptz '2026-03-24 21:00:00+00' - to_minutes(minutes)
where status = 'APPROVED' and decided_at <= '2026-03-24 21:00:00+00' group by all"""

DASHBOARD_FILTER_TOTALS = """
select grouping(country_code) = 1 as all_countries, grouping(status) = 1 as all_statuses,
    grouping(product) = 1 as all_products, country_code, status, product,
    count(*) as total_orders, round(sum(amount), 2) as total_revenue
from stored_orders group by cube (country_code, status, product) having count(*) > 0"""

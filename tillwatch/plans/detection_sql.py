"""DuckDB reference queries for the jobs in ``detection`` that have exact results."""

from tillwatch.plans.shared_sql import FRAUD_LABELS

_LINKS = """
links as materialized (
    select distinct a.user_id, b.user_id as neighbour
    from order_events a join order_events b using (order_id) where a.user_id <> b.user_id
)"""

_PRICED = """
priced as materialized (
    select *, count(*) over (partition by product) as all_orders from order_events
    where isfinite(amount) and amount > 0 qualify all_orders >= 20
)"""

LINKED_ACCOUNT_RINGS = f"""
with recursive {_LINKS},
reachable as (
    select user_id, user_id as origin from links
    union select neighbour, origin from reachable join links using (user_id)
),
rings as (select user_id, min(origin) as ring_id from reachable group by user_id)
select user_id, ring_id, count(*) over ring as ring_accounts, (sum(placed) over ring)::bigint as ring_orders
from rings join (select user_id, count(*) as placed from order_events group by user_id) using (user_id)
window ring as (partition by ring_id)"""

FRAUD_PROXIMITY = f"""
with recursive {_LINKS}, {FRAUD_LABELS},
found(user_id, hops, nearest_source) using key (user_id) as (
    select distinct user_id, 0::bigint, user_id from order_events join findings using (order_id) where is_fraud
    union all
    select neighbour, min(hops) + 1, min(nearest_source) from found join links using (user_id)
    where neighbour not in (select user_id from recurring.found) group by neighbour
)
select * from found"""

PRICE_OUTLIERS = f"""
with {_PRICED},
medians as (
    select product, amount as usual_amount from priced
    qualify row_number() over (partition by product order by amount) = ceil(all_orders / 2)
)
select seq, order_id, product, amount, usual_amount, if(amount > usual_amount, 'high', 'low') as direction
from priced join medians using (product) where amount > 4 * usual_amount or amount < usual_amount / 4"""

PRICE_BAND_CLIPPING = f"""
with recursive {_PRICED},
remaining as (
    select product, all_orders, 0::bigint as rounds, list(amount) as amounts from priced group by all
    union all
    select product, all_orders, rounds + 1, kept from (
        select *, list_filter(amounts, lambda x: x between mean - margin and mean + margin) as kept
        from (select *, list_avg(amounts) as mean, 3 * list_stddev_samp(amounts) + 0.005 as margin from remaining)
    ) where len(kept) < len(amounts)
)
select product, rounds, len(amounts) as kept_orders, all_orders - len(amounts) as dropped_orders,
    list_avg(amounts) as mean_amount, mean_amount - 3 * list_stddev_samp(amounts) - 0.005 as low_amount,
    mean_amount + 3 * list_stddev_samp(amounts) + 0.005 as high_amount
from remaining qualify rounds = max(rounds) over (partition by product)"""

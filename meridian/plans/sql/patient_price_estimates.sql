with o as (
  select t.id as order_id, t.product, t.created_on::date as d, (select arg_max(payer_id, id) from claims c where c.order_id = t.id) as payer_id
  from test_orders t where t.bill_type = 'insurance' and t.id in (select order_id from claims)),
b as (select o.order_id, o.product, o.payer_id, i.issued_at::date as issued, i.amount
      from o join invoices i on i.order_id = o.order_id where i.type = 'Customer' and i.amount > 0),
n as (
  select o.order_id, count(b.amount) as all_n, sum(b.amount) as all_sum,
         count(b.amount) filter (b.payer_id = o.payer_id) as payer_n, sum(b.amount) filter (b.payer_id = o.payer_id) as payer_sum
  from o left join b on b.product = o.product and b.order_id <> o.order_id and b.issued between o.d - 180 and o.d - 1
  group by o.order_id)
select o.order_id, o.payer_id, o.product, case when payer_n > 3 then 'payer' when all_n > 3 then 'product' end as level,
       case when payer_n > 3 then payer_n when all_n > 3 then all_n else 0 end as bills,
       case when payer_n > 3 then floor((payer_sum * 200 + payer_n)::hugeint // (2 * payer_n))::decimal(18,2) / 100
            when all_n > 3 then floor((all_sum * 200 + all_n)::hugeint // (2 * all_n))::decimal(18,2) / 100 end::decimal(18,2) as estimate,
       (select sum(amount) from invoices i where i.order_id = o.order_id and i.type = 'Customer')::decimal(18,2) as billed
from o join n using (order_id)

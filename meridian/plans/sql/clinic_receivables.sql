with bills as (select id, clinic_id, date_trunc('month', issued_at)::date as month, amount from invoices where type = 'Physician'),
moves as (
  select clinic_id, month, amount as billed, 0 as received, 0 as comps from bills
  union all
  select b.clinic_id, date_trunc('month', p.paid_at)::date, 0, case when p.method <> 'comp' then p.amount else 0 end,
         case when p.method = 'comp' then p.amount else 0 end
  from payments p join bills b on b.id = p.invoice_id where p.voided_by is null),
months as (
  select clinic_id, unnest(generate_series(min(month)::timestamp, timestamp '2024-12-01', interval 1 month))::date as month
  from moves where month <= date '2024-12-01' group by clinic_id),
sums as (
  select s.clinic_id, s.month,
         coalesce((select sum(billed - received - comps) from moves m where m.clinic_id = s.clinic_id and m.month < s.month), 0) as opening,
         coalesce((select sum(billed) from moves m where m.clinic_id = s.clinic_id and m.month = s.month), 0) as billed,
         coalesce((select sum(received) from moves m where m.clinic_id = s.clinic_id and m.month = s.month), 0) as received,
         coalesce((select sum(comps) from moves m where m.clinic_id = s.clinic_id and m.month = s.month), 0) as comps
  from months s)
select clinic_id, month, opening::decimal(18,2) as opening, billed::decimal(18,2) as billed, received::decimal(18,2) as received,
       comps::decimal(18,2) as comps, (opening + billed - received - comps)::decimal(18,2) as closing
from sums

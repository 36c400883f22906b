with recursive asked as (
  select request_id, lower(database_name) as db, requested_at as t from db_requests where kind = 'restore'
),
history as (select *, lower(database_name) as db from backup_history),
fulls as (
  select a.request_id, a.db, a.t, h.backup_id, h.first_lsn, h.last_lsn, h.backup_finish
  from asked a join history h on h.db = a.db and h.backup_type = 1 and h.backup_finish <= a.t
  qualify row_number() over (partition by a.request_id order by h.backup_finish desc, h.backup_id) = 1
),
differentials as (
  select f.request_id, f.db, f.t, h.backup_id, h.last_lsn, h.backup_finish
  from fulls f join history h
    on h.db = f.db and h.backup_type = 5 and h.differential_base_lsn = f.first_lsn and h.backup_finish <= f.t
  qualify row_number() over (partition by f.request_id order by h.backup_finish desc, h.backup_id) = 1
),
steps as (
  select request_id, db, t, 2 as step, backup_id, last_lsn, backup_finish from differentials
  union all
  select request_id, db, t, 1, backup_id, last_lsn, backup_finish from fulls
  where request_id not in (select request_id from differentials)
  union all
  (
    select s.request_id, s.db, s.t, s.step + 1, h.backup_id, h.last_lsn, h.backup_finish
    from steps s join history h
      on h.db = s.db and h.backup_type = 2 and h.first_lsn <= s.last_lsn and h.last_lsn > s.last_lsn
    where s.backup_finish < s.t
    qualify row_number() over (partition by s.request_id order by h.last_lsn desc, h.backup_id) = 1
  )
),
chain as (
  select request_id, t, step, backup_id, backup_finish from steps
  union all
  select request_id, t, 1, backup_id, backup_finish from fulls
  where request_id in (select request_id from differentials)
)
select c.request_id, c.step, c.backup_id, h.backup_type, h.media_path,
  last_value(c.backup_finish >= c.t) over (
    partition by c.request_id order by c.step rows between unbounded preceding and unbounded following) as reached
from chain c join history h using (backup_id)
union all
select request_id, 0, null, null, null, false from asked where request_id not in (select request_id from fulls)

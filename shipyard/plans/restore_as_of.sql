-- Newest full backup finished by each restore request.
with c as (
  select r.request_id, r.requested_at, arg_max((s.backup_finish, s.set_id), (s.backup_finish, s.set_id)) as best
  from db_requests r left join backup_sets s
    on lower(s.database_name) = lower(r.database_name) and s.backup_type = 1 and s.backup_finish <= r.requested_at
  where r.kind = 'restore' group by r.request_id, r.requested_at
)
select request_id, best[2] as set_id, best[1] as backup_finish,
       ((epoch_us(requested_at) - epoch_us(best[1])) // 1000000)::bigint as lag_seconds
from c

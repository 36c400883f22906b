-- One row per set on each medium.
with kept as (
  select lower(media_path) as media, position, min(set_id) as set_id from backup_sets group by all
), f as (
  select set_id, count(distinct file_id) as files, sum(size_bytes) as bytes
  from (select distinct * from backup_files) group by set_id
)
select k.media, k.position, k.set_id, s.database_name, s.backup_type, s.backup_finish,
       coalesce(f.files, 0)::bigint, coalesce(f.bytes, 0)::decimal(30,0)
from kept k join backup_sets s on s.set_id = k.set_id left join f on f.set_id = k.set_id

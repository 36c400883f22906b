-- Monthly full backups per database, repeated header reads once.
with once as (
  select database_name, lower(media_path) as m, position, any_value(backup_start) as backup_start, any_value(backup_size) as backup_size
  from backup_sets where backup_type = 1 group by all
)
select database_name, date_trunc('month', backup_start)::date as month, count(*) as backups,
       sum(backup_size)::decimal(30,0) as total_size, max(backup_size) as max_size
from once group by all

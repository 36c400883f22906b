-- Last full and last backup per database.
select database_name,
       max(backup_finish) filter (where backup_type = 1) as last_full,
       max(backup_finish) as last_any,
       count(distinct (lower(media_path), position)) filter (where backup_type = 1) as full_sets,
       last_full is null or last_full < timestamp '2027-01-01 00:00:00' - interval 7 day as stale
from backup_sets group by database_name

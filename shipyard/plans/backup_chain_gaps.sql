-- Gaps, overwrites and repeated headers per medium.
select lower(media_path) as media, count(distinct position) as sets, min(position), max(position),
       (max(position) - min(position) + 1 - count(distinct position))::bigint as missing,
       min(position) > 1 as overwritten, count(*) - count(distinct position) as repeated_headers
from backup_sets group by 1

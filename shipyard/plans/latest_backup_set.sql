-- The backup set each restore request uses.
with r as (
  select request_id, database_name, position,
         list_filter(list_transform(string_split(coalesce(media_path, ''), ','), lambda x: lower(trim(x))), lambda x: x <> '') as media
  from db_requests where kind = 'restore'
), c as (
  select r.request_id, s.set_id, s.position, s.backup_finish, s.media_path
  from r join backup_sets s on lower(s.database_name) = lower(r.database_name)
   and (len(r.media) = 0 or list_contains(r.media, lower(s.media_path)))
), t as (
  select r.request_id, coalesce(case when r.position >= 1 then r.position end, max(c.position)) as target
  from r left join c on c.request_id = r.request_id group by r.request_id, r.position
), best as (
  select c.request_id, arg_max((c.set_id, c.media_path, c.position), (c.backup_finish, c.set_id)) as b
  from c join t on t.request_id = c.request_id and c.position = t.target group by c.request_id
)
select r.request_id, r.database_name, r.position, b.b[3]::int, b.b[1], b.b[2]
from r left join best b on b.request_id = r.request_id

with known as (
  select lower(database_name) as db from catalog_objects union select lower(database_name) from db_settings
),
asked as (
  select *, lower(case when trim(media_path) <> '' then media_path else database_name || '.bak' end) as medium
  from db_requests where kind = 'backup' and lower(database_name) in (select db from known)
),
numbered as (
  select *, row_number() over (partition by medium order by requested_at, request_id) as n from asked
),
kept as (
  select *, n - coalesce((select max(o.n) from numbered o where o.medium = k.medium and o.overwrite), 1) + 1 as number
  from numbered k
),
versions as (
  select database_name,
    max(trim(value)) filter (where lower(rtrim(label)) = 'applicationversion') as app,
    max(trim(value)) filter (where lower(rtrim(label)) = 'databaseversion') as db
  from db_settings group by database_name
)
select medium, number as position, request_id, k.database_name,
  case when trim(backup_name) <> '' then backup_name || ' - ' else '' end
    || 'App (' || coalesce(app, 'unknown') || '); DB (' || coalesce(db, 'unknown') || ')' as name,
  case when trim(backup_description) <> '' then backup_description || ' - ' else '' end
    || 'Date (' || strftime(requested_at, '%Y-%m-%d %H:%M:%S.%g') || '); Server (' || server_name || ')' as description,
  (select count(*) from catalog_objects c where lower(c.database_name) = lower(k.database_name)) as objects,
  (select count(*) from db_settings s where lower(s.database_name) = lower(k.database_name)) as settings
from kept k left join versions v on v.database_name = k.database_name
where number >= 1

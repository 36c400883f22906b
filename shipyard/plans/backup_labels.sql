-- Labels of each backup request.
with v as (
  select database_name,
         max(trim(value)) filter (where lower(rtrim(label)) = 'applicationversion') as app,
         max(trim(value)) filter (where lower(rtrim(label)) = 'databaseversion') as db
  from db_settings group by database_name
), r as (
  select q.*, coalesce(v.app, 'unknown') as app, coalesce(v.db, 'unknown') as db
  from db_requests q left join v on v.database_name = q.database_name where q.kind = 'backup'
)
select request_id, database_name, app, db,
       case when backup_name is not null and rtrim(backup_name) <> '' then backup_name || ' - ' else '' end
         || 'App (' || app || '); DB (' || db || ')',
       case when backup_description is not null and rtrim(backup_description) <> '' then backup_description || ' - ' else '' end
         || 'Date (' || strftime(requested_at, '%Y-%m-%d %H:%M:%S.%g') || '); Server (' || server_name || ')'
from r

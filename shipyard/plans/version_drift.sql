-- Projects whose environments run different versions.
with v as (
  select database_name,
         max(trim(value)) filter (where lower(rtrim(label)) = 'applicationversion') as app_version,
         max(trim(value)) filter (where lower(rtrim(label)) = 'databaseversion') as db_version
  from db_settings group by database_name
), e as (
  select regexp_extract(database_name, '^(.*)_[^_]*$', 1) as project, * from v
  where regexp_extract(database_name, '_([^_]*)$', 1) in ('dev', 'qa', 'uat', 'prod')
)
select project, count(*) as databases, count(distinct app_version) as app_versions,
       count(distinct db_version) as db_versions,
       count(distinct app_version) > 1 or count(distinct db_version) > 1 as drift
from e where project <> '' group by project having count(*) >= 2

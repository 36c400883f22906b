-- Module names in the repository, the database, or both.
with r as (
  select distinct f.project, f.file_path, lower(replace(f.file_path, '/', '\')) as f, regexp_extract(f.file_path, '[^\\/]*$', 0) as name
  from repo_files f join projects p on p.project = f.project and p.default_branch = f.branch where f.file_path is not null
), k as (
  select project, name, case when f like '%database\post processing%' then 'sc' when f like '%database\triggers%' then 'sc'
         when f like '%database\stored procedures%' then 'p' when f like '%database\views%' then 'v'
         when f like '%database\functions%' then 'fn' end as t
  from r where contains(name, '.') and lower(regexp_extract(name, '\.([^.]*)$', 1)) = 'sql'
    and not regexp_matches(f, 'database\\(build|bootstrap|roles|scripts|tests|users)')
), repo as (
  select distinct project, lower(regexp_replace(regexp_replace(regexp_replace(name, '(?i)dbo\.', '', 'g'), '(?i)tsqlt\.', '', 'g'), '(?i)\.sql', '', 'g')) as name
  from k where t in ('p', 'fn', 'v')
), db as (
  select distinct project, lower(object_name) as name from catalog_objects where trim(type_code) in ('P', 'V', 'FN', 'IF', 'TF')
)
select coalesce(repo.project, db.project), coalesce(repo.name, db.name),
  case when repo.name is not null and db.name is not null then 'both' when repo.name is not null then 'repo_only' else 'db_only' end
from repo full join db on repo.project = db.project and repo.name = db.name

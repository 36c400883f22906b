with latest as (
  select f.* from repo_files f join projects p on p.project = f.project and p.default_branch = f.branch
  where f.file_path is not null
  qualify row_number() over (
    partition by f.project, f.branch, f.file_path order by f.committed_at desc, f.ingested_at desc, f.file_id desc) = 1
),
parts as (
  select project, file_path, content,
    regexp_extract(file_path, '[^\\/]*$') as name,
    lower(replace(regexp_extract(file_path, '^(.*)[\\/]', 1, 's'), '/', '\')) as folder
  from latest
),
picked as (
  select project, folder, file_path, regexp_replace(name, '\.[^.]*$', '') as test_class,
    lower(name) = 'tsqlt.class.sql' as is_framework
  from parts where content is not null and lower(name) like '%.sql'
)
select *, row_number() over (partition by project, folder order by not is_framework, file_path) as load_order from picked

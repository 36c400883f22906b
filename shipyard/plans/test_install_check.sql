-- Repository test classes against the loads of each project's latest run.
with r as (
  select distinct f.* from repo_files f join projects p on p.project = f.project and p.default_branch = f.branch
  where f.file_path is not null
),
w as (select *, row_number() over (partition by project, branch, file_path order by committed_at desc, ingested_at desc, file_id desc) as rn from r),
n as (
  select project, file_path, content, regexp_extract(file_path, '[^\\/]*$', 0) as name,
         rtrim(lower(replace(regexp_extract(file_path, '^(.*)[\\/]', 1), '/', '\')), '\') as dir
  from w where rn = 1
),
sel as (
  select distinct project, lower(regexp_replace(name, '\.[^.]*$', '')) as class from n
  where content is not null and suffix(dir, 'database\tests') and contains(name, '.')
    and lower(regexp_extract(name, '\.([^.]*)$', 1)) = 'sql' and lower(name) <> 'tsqlt.class.sql'
),
latest as (select project, arg_max(run_id, (started_at, run_id)) as run_id from test_runs group by project),
att as (
  select l.project, lower(l.test_class) as class, count(*) as attempts, count(*) filter (where ret_code = 0) as ok
  from load_runs l join latest on latest.project = l.project and latest.run_id = l.run_id group by all
)
select coalesce(sel.project, att.project), coalesce(sel.class, att.class),
  case when sel.class is null then 'not_in_repo' when att.class is null then 'not_loaded' when att.ok > 0 then 'loaded' else 'failed' end,
  coalesce(att.attempts, 0)::bigint
from sel full join att on sel.project = att.project and sel.class = att.class

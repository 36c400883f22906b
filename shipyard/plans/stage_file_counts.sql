-- Current default-branch scripts per project and stage.
with r as (
  select distinct f.* from repo_files f join projects p on p.project = f.project and p.default_branch = f.branch
  where f.file_path is not null
),
w as (select *, row_number() over (partition by project, branch, file_path order by committed_at desc, ingested_at desc, file_id desc) as rn from r),
n as (select *, lower(replace(file_path, '/', '\')) as f, regexp_extract(file_path, '[^\\/]*$', 0) as name from w where rn = 1),
k as (
  select *, case when f like '%database\post processing%' then 800 when f like '%database\triggers%' then 900
         when f like '%database\stored procedures%' then 700 when f like '%database\views%' then 600
         when f like '%database\functions%' then 500 when f like '%database\revisions%' then 400
         when f like '%database\static data%' then 200 end as sortby
  from n
  where contains(name, '.') and lower(regexp_extract(name, '\.([^.]*)$', 1)) = 'sql'
    and not regexp_matches(f, 'database\\(build|bootstrap|roles|scripts|tests|users)')
)
select project, sortby, case when sortby in (200, 400, 800, 900) then 'sc' when sortby = 500 then 'fn' when sortby = 600 then 'v' else 'p' end,
       count(*), coalesce(sum(size_bytes), 0)::bigint
from k where sortby is not null group by all

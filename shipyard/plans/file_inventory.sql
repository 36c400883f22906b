-- Current default-branch .sql files and their length.
with r as (
  select distinct f.* from repo_files f join projects p on p.project = f.project and p.default_branch = f.branch
  where f.file_path is not null
),
w as (select *, row_number() over (partition by project, branch, file_path order by committed_at desc, ingested_at desc, file_id desc) as rn from r),
n as (select *, regexp_extract(file_path, '[^\\/]*$', 0) as name from w where rn = 1)
select project, file_path, case when content is not null then size_bytes end
from n where contains(name, '.') and lower(regexp_extract(name, '\.([^.]*)$', 1)) = 'sql'

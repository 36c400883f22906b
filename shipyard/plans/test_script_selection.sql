-- Test class scripts per project in load order.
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
k as (
  select project, file_path, regexp_replace(name, '\.[^.]*$', '') as test_class from n
  where content is not null and suffix(dir, 'database\tests') and contains(name, '.')
    and lower(regexp_extract(name, '\.([^.]*)$', 1)) = 'sql' and lower(name) <> 'tsqlt.class.sql'
)
select project, file_path, test_class, (row_number() over (partition by project order by file_path))::int from k

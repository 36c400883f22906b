-- Do the loaded test scripts exist as files in the checkout?
with f as (
  select distinct f.project, rtrim(lower(replace(f.file_path, '/', '\')), '\') as k
  from repo_files f join projects p on p.project = f.project and p.default_branch = f.branch where f.file_path is not null
), parts as (select project, k, string_split(k, '\') as s from f),
d as (
  select distinct project, rtrim(array_to_string(s[1:i], '\'), '\') as k
  from parts, range(1, len(s)) t(i) where len(s) > 1
), e as (select distinct project, script_path as path from load_runs),
x as (
  select e.project, e.path, case when trim(e.path) <> '' then rtrim(lower(replace(e.path, '/', '\')), '\') end as k from e
)
select project, path, is_file, is_directory, case when k is null or not is_file then -1 else 0 end
from (
  select x.project, x.path, x.k,
    exists(select 1 from f where f.project = x.project and f.k = x.k) as is_file,
    exists(select 1 from d where d.project = x.project and d.k = x.k and d.k <> '') as is_directory
  from x
)

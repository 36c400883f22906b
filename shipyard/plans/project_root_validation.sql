-- Does each project's database script folder exist in its checkout?
with f as (
  select distinct f.project, rtrim(lower(replace(f.file_path, '/', '\')), '\') as k
  from repo_files f join projects p on p.project = f.project and p.default_branch = f.branch where f.file_path is not null
), parts as (select project, k, string_split(k, '\') as s from f),
d as (
  select distinct project, rtrim(array_to_string(s[1:i], '\'), '\') as k
  from parts, range(1, len(s)) t(i) where len(s) > 1
), b as (select project, rtrim(coalesce(repo_root, ''), '\/') || '\' as base from projects),
x as (
  select project, case when suffix(lower(rtrim(base, '\')), 'database') then base else base || 'database\' end as path from b
), y as (select *, case when trim(path) <> '' then rtrim(lower(replace(path, '/', '\')), '\') end as k from x)
select project, path, is_file, is_directory, case when k is not null and is_directory and not is_file then 0 else -1 end
from (
  select y.project, y.path, y.k,
    exists(select 1 from f where f.project = y.project and f.k = y.k) as is_file,
    exists(select 1 from d where d.project = y.project and d.k = y.k and d.k <> '') as is_directory
  from y
)

-- Directory, file name, extension and module name of each path.
with p as (select distinct file_path from repo_files where file_path is not null),
n as (select file_path, regexp_extract(file_path, '[^\\/]*$', 0) as file_name from p)
select file_path,
  case when regexp_matches(file_path, '[\\/]') then left(file_path, length(file_path) - length(file_name) - 1) else '' end,
  file_name, case when contains(file_name, '.') then regexp_extract(file_name, '\.([^.]*)$', 1) else '' end,
  regexp_replace(regexp_replace(regexp_replace(file_name, '(?i)dbo\.', '', 'g'), '(?i)tsqlt\.', '', 'g'), '(?i)\.sql', '', 'g')
from n

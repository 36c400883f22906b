-- Normalised checkout folder and database folder per project.
with n as (select project, repo_root, trim(coalesce(repo_root, ''), '\/') || '\' as normalized_root from projects)
select project, repo_root, normalized_root,
  case when suffix(lower(rtrim(normalized_root, '\')), 'database') then normalized_root else normalized_root || 'database\' end
from n

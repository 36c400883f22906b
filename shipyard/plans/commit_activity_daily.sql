-- Daily commit activity per project.
select project, committed_at::date as day, count(distinct commit_id), count(distinct file_id), count(distinct file_path)
from repo_files group by all

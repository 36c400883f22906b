-- Current version of each path per project and branch.
with r as (select distinct * from repo_files where file_path is not null),
v as (select project, branch, file_path, count(distinct file_id) as versions from r group by all),
w as (select *, row_number() over (partition by project, branch, file_path order by committed_at desc, ingested_at desc, file_id desc) as rn from r)
select w.project, w.branch, w.file_path, file_id, commit_id, committed_at, ingested_at, content, size_bytes, v.versions
from w join v using (project, branch, file_path) where rn = 1

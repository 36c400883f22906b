-- Versions that arrived after a newer version had arrived.
with r as (select distinct file_id, project, branch, file_path, committed_at, ingested_at from repo_files where file_path is not null)
select a.file_id, a.project, a.branch, a.file_path, a.committed_at, a.ingested_at, min(b.ingested_at) as newer_seen_at
from r a join r b on a.project = b.project and a.branch = b.branch and a.file_path = b.file_path
 and b.committed_at > a.committed_at and b.ingested_at < a.ingested_at
group by all

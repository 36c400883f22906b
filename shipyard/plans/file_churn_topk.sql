-- Ten most changed paths per project.
with v as (select project, file_path, count(distinct commit_id) as versions from repo_files where file_path is not null group by all),
r as (select *, row_number() over (partition by project order by versions desc, file_path) as rank from v)
select project, rank::int, file_path, versions from r where rank <= 10

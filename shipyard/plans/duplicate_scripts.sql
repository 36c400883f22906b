-- Contents shared by two or more current files.
with r as (select distinct * from repo_files where file_path is not null),
w as (select *, row_number() over (partition by project, branch, file_path order by committed_at desc, ingested_at desc, file_id desc) as rn from r),
c as (select * from w where rn = 1 and octet_length(content) > 0)
select sha256(content), count(*), count(distinct project), octet_length(content)::bigint
from c group by content having count(*) >= 2

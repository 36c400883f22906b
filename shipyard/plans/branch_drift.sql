-- Current files differing between the default branch and 'develop'.
with r as (
  select distinct f.*, p.default_branch from repo_files f join projects p on p.project = f.project
  where f.file_path is not null and p.default_branch <> 'develop' and (f.branch = p.default_branch or f.branch = 'develop')
),
w as (select *, row_number() over (partition by project, branch, file_path order by committed_at desc, ingested_at desc, file_id desc) as rn from r),
c as (select * from w where rn = 1),
d as (select project, file_path, content from c where branch = default_branch),
o as (select project, file_path, content from c where branch = 'develop')
select coalesce(d.project, o.project), coalesce(d.file_path, o.file_path),
  case when o.file_path is null then 'only_default' when d.file_path is null then 'only_other'
       when d.content is not distinct from o.content then 'same' else 'different' end
from d full join o on d.project = o.project and d.file_path = o.file_path

-- Stage and type by folder, last matching rule wins.
with p as (select distinct project, file_path, lower(replace(file_path, '/', '\')) as f from repo_files where file_path is not null),
c as (
  select project, file_path,
    case when f like '%database\post processing%' then 800 when f like '%database\triggers%' then 900
         when f like '%database\stored procedures%' then 700 when f like '%database\views%' then 600
         when f like '%database\functions%' then 500 when f like '%database\revisions%' then 400
         when f like '%database\static data%' then 200 end as sortby
  from p
)
select project, file_path, sortby, case sortby when 200 then 'sc' when 400 then 'sc' when 500 then 'fn' when 600 then 'v'
  when 700 then 'p' when 900 then 'sc' when 800 then 'sc' end
from c where sortby is not null

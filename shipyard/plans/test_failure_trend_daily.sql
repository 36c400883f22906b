-- Daily results and failure rate per project.
with res as (select distinct result_id, project, result, finished_at from test_results)
select project, finished_at::date as day, count(*) as results,
       count(*) filter (where result is not null and lower(rtrim(result)) <> 'success') as failures,
       failures / results as failure_rate
from res group by all

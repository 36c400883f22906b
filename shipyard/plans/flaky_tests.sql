-- Tests that both passed and failed.
with res as (select distinct result_id, project, test_class, test_name, result, finished_at from test_results)
select project, test_class, test_name,
       count(*) filter (where lower(rtrim(result)) = 'success') as passes,
       count(*) filter (where result is not null and lower(rtrim(result)) <> 'success') as failures,
       arg_max(result, (finished_at, result_id)) as last_result
from res group by all
having passes > 0 and failures > 0

-- Every failed result, each result id once.
select distinct result_id, run_id, project, test_class, test_name, result, message
from test_results
where result is not null and lower(rtrim(result)) <> 'success'

-- Promotion gate per project on its latest test run.
with latest as (
  select project, arg_max(run_id, (started_at, run_id)) as run_id from test_runs group by project
), res as (
  select distinct result_id, run_id, result from test_results
), outcome as (
  select run_id, count(*) as tests,
         count(*) filter (where result is not null and lower(rtrim(result)) <> 'success') as failures
  from res group by run_id
), loads as (
  select run_id, count(*) as load_failures from load_runs where ret_code <> 0 group by run_id
)
select p.project, l.run_id,
       coalesce(o.tests, 0)::bigint as tests, coalesce(o.failures, 0)::bigint as failures,
       coalesce(ld.load_failures, 0)::bigint as load_failures,
       coalesce(o.failures, 0) = 0 and coalesce(ld.load_failures, 0) = 0 as promote
from projects p
left join latest l on l.project = p.project
left join outcome o on o.run_id = l.run_id
left join loads ld on ld.run_id = l.run_id

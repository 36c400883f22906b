-- One line per test run.
with res as (select distinct result_id, run_id, result, duration_ms from test_results),
o as (
  select run_id, count(*) as tests,
         count(*) filter (where result is not null and lower(rtrim(result)) <> 'success') as failures,
         count(*) filter (where result is null) as unknown,
         sum(duration_ms) as duration_ms
  from res group by run_id
),
l as (select run_id, count(*) as attempts, count(*) filter (where ret_code <> 0) as failures from load_runs group by run_id)
select r.run_id, r.project, r.started_at, r.finished_at is not null as completed,
       coalesce(o.tests, 0)::bigint, coalesce(o.failures, 0)::bigint, coalesce(o.unknown, 0)::bigint,
       (coalesce(o.tests, 0) - coalesce(o.failures, 0) - coalesce(o.unknown, 0))::bigint,
       coalesce(o.duration_ms, 0)::bigint, coalesce(l.attempts, 0)::bigint, coalesce(l.failures, 0)::bigint
from test_runs r left join o on o.run_id = r.run_id left join l on l.run_id = r.run_id

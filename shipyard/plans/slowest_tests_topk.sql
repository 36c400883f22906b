-- Per project, the five slowest tests by average duration.
with res as (select distinct result_id, project, test_class, test_name, duration_ms from test_results where duration_ms is not null),
a as (select project, test_class, test_name, avg(duration_ms) as avg_ms, count(*) as runs from res group by all),
r as (select *, row_number() over (partition by project order by avg_ms desc, test_class, test_name) as rank from a)
select project, rank::int, test_class, test_name, avg_ms, runs from r where rank <= 5

-- The twenty tests with the most failures.
with res as (select distinct result_id, project, test_class, test_name from test_results
             where result is not null and lower(rtrim(result)) <> 'success'),
a as (select project, test_class, test_name, count(*) as failures from res group by all),
r as (select *, row_number() over (order by failures desc, project, test_class, test_name) as rank from a)
select rank::int, project, test_class, test_name, failures from r where rank <= 20

-- Settings with more than one distinct value.
select database_name, lower(rtrim(label)) as label, count(distinct trim(value)) as "values",
       max(trim(value)) as chosen, max(updated_at) as last_updated
from db_settings group by all
having count(distinct trim(value)) >= 2

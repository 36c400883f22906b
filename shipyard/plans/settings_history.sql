-- Value changes per database and label in updated_at order, with the replaced value.
with s as (
    select distinct database_name, lower(rtrim(label)) as label, updated_at, trim(value) as value
    from db_settings
), o as (
    select *,
           lag(value) over w as previous_value,
           row_number() over w = 1 as is_first
    from s
    window w as (partition by database_name, label order by updated_at asc nulls first, value asc nulls first)
)
select database_name, label, updated_at, value, previous_value, is_first
from o
where is_first or previous_value is distinct from value

-- Keys whose tables are not user tables of the project.
with u as (select project, object_id from catalog_objects where trim(type_code) = 'U'),
f as (
  select k.*, exists(select 1 from u where u.project = k.project and u.object_id = k.parent_object_id) as p,
         exists(select 1 from u where u.project = k.project and u.object_id = k.referenced_object_id) as r
  from foreign_keys k
)
select fk_id, project, fk_name, case when not p and not r then 'both' when not p then 'parent' else 'referenced' end
from f where not p or not r

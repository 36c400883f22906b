-- Direct and transitive dependents of each user table.
with recursive u as (select project, object_id from catalog_objects where trim(type_code) = 'U'),
e as (
  select distinct k.parent_object_id as src, k.referenced_object_id as dst from foreign_keys k
  join u a on a.project = k.project and a.object_id = k.parent_object_id
  join u b on b.project = k.project and b.object_id = k.referenced_object_id
  where k.parent_object_id <> k.referenced_object_id
),
reach(src, dst) as (select src, dst from e union select r.src, e.dst from reach r join e on e.src = r.dst)
select u.project, u.object_id,
  (select count(distinct src) from e where e.dst = u.object_id),
  (select count(distinct src) from reach where reach.dst = u.object_id and reach.src <> u.object_id)
from u

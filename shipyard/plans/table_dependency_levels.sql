-- Longest reference chain from each user table, capped at 30.
with recursive u as (select project, object_id, schema_name, object_name from catalog_objects where trim(type_code) = 'U'),
e as (
  select distinct k.parent_object_id as src, k.referenced_object_id as dst from foreign_keys k
  join u a on a.project = k.project and a.object_id = k.parent_object_id
  join u b on b.project = k.project and b.object_id = k.referenced_object_id
  where k.parent_object_id <> k.referenced_object_id
),
walk(start, node, depth) as (
  select object_id, object_id, 1 from u
  union
  select w.start, e.dst, w.depth + 1 from walk w join e on e.src = w.node where w.depth < 30
)
select u.project, u.object_id, u.schema_name, u.object_name, max(w.depth)::int
from u join walk w on w.start = u.object_id group by all

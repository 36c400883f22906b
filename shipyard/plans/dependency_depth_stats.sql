-- Shape of each project's table dependency graph.
with recursive u as (select project, object_id from catalog_objects where trim(type_code) = 'U'),
e as (
  select distinct k.project, k.parent_object_id as src, k.referenced_object_id as dst from foreign_keys k
  join u a on a.project = k.project and a.object_id = k.parent_object_id
  join u b on b.project = k.project and b.object_id = k.referenced_object_id
  where k.parent_object_id <> k.referenced_object_id
),
walk(start, node, depth) as (
  select object_id, object_id, 1 from u
  union
  select w.start, e.dst, w.depth + 1 from walk w join e on e.src = w.node where w.depth < 30
),
lv as (select start as object_id, max(depth) as level from walk group by start),
t as (
  select u.project, u.object_id, lv.level,
    exists(select 1 from e where e.src = u.object_id or e.dst = u.object_id) as linked
  from u join lv on lv.object_id = u.object_id
)
select project, count(*), max(level)::int, count(*) filter (where level = 30), count(*) filter (where not linked),
  (select count(*) from e where e.project = t.project)
from t group by project

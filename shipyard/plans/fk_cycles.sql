-- Tables in groups that reach each other through foreign keys.
with recursive u as (select project, object_id from catalog_objects where trim(type_code) = 'U'),
e as (
  select distinct k.parent_object_id as src, k.referenced_object_id as dst from foreign_keys k
  join u a on a.project = k.project and a.object_id = k.parent_object_id
  join u b on b.project = k.project and b.object_id = k.referenced_object_id
  where k.parent_object_id <> k.referenced_object_id
),
reach(src, dst) as (select src, dst from e union select r.src, e.dst from reach r join e on e.src = r.dst),
m as (select a.src as node, a.dst as other from reach a join reach b on a.src = b.dst and a.dst = b.src where a.src <> a.dst)
select u.project, m.node, least(min(m.other), m.node), (count(distinct m.other) + 1)::bigint
from m join u on u.object_id = m.node group by u.project, m.node

-- Names colliding when case is ignored.
select project, lower(object_name) as name, count(distinct object_name) as spellings, count(*) as objects
from catalog_objects group by all having count(distinct object_name) >= 2

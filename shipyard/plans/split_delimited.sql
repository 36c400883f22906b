-- Media lists split into numbered items; NULL gives one NULL item.
with l as (select request_id, coalesce(string_split(media_path, ','), [null]) as items from db_requests)
select request_id, i::int as item_number, items[i] as item
from l, range(1, len(items) + 1) t(i)

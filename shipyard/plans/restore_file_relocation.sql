-- New names and paths of the files of each request's chosen set.
with r as (
  select request_id, database_name, position,
         list_filter(list_transform(string_split(coalesce(media_path, ''), ','), lambda x: lower(trim(x))), lambda x: x <> '') as media,
         case when trim(new_name) <> '' then new_name else database_name end as target,
         case when trim(data_dir) <> '' then data_dir else default_data_dir end as d,
         case when trim(log_dir) <> '' then log_dir else default_log_dir end as l,
         case when trim(ft_dir) <> '' then ft_dir else default_log_dir end as ft
  from db_requests where kind = 'restore'
), c as (
  select r.request_id, s.set_id, s.position, s.backup_finish
  from r join backup_sets s on lower(s.database_name) = lower(r.database_name)
   and (len(r.media) = 0 or list_contains(r.media, lower(s.media_path)))
), t as (
  select r.request_id, coalesce(case when r.position >= 1 then r.position end, max(c.position)) as target
  from r left join c on c.request_id = r.request_id group by r.request_id, r.position
), chosen as (
  select c.request_id, arg_max(c.set_id, (c.backup_finish, c.set_id)) as set_id
  from c join t on t.request_id = c.request_id and c.position = t.target group by c.request_id
), f as (
  select r.request_id, r.target, r.d, r.l, r.ft, bf.*
  from chosen ch join r on r.request_id = ch.request_id join (select distinct * from backup_files) bf on bf.set_id = ch.set_id
), ruled as (
  select *,
    case
      when upper(file_type) = 'D' and lower(file_group_name) like '%temp_storage%' then 7
      when upper(file_type) = 'F' or coalesce(lower(file_group_name) like '%othertables%', false) or lower(logical_name) like 'ftrow\_%' escape '\' then 6
      when upper(file_type) = 'L' and file_group_id = 0 then 5
      when upper(file_type) = 'D' and lower(file_group_name) = 'data' then 4
      when upper(file_type) = 'D' and lower(file_group_name) = 'indexes' then 3
      when upper(file_type) = 'D' and lower(file_group_name) = 'audit' then 2
      when upper(file_type) = 'D' and lower(file_group_name) = 'primary' and file_id = 1 then 1
    end as rule
  from f
), named as (
  select request_id, file_id, logical_name,
    target || ['', '_audit', '_indexes', '_data', '_log', '_fulltext', '_temp_storage'][rule] as new_logical_name,
    rtrim(case when rule = 5 then l when rule = 6 then ft else d end, '\/') || '\'
      || target || ['', '_audit', '_indexes', '_data', '_log', '_fulltext', '_temp_storage'][rule]
      || ['.mdf', '.ndf', '.ndf', '.ndf', '.ldf', '.ndf', '.ndf'][rule] as new_path
  from ruled
)
select request_id, file_id, logical_name, new_logical_name, new_path,
  case when new_path is null then 'unmatched'
       when count(*) over (partition by request_id, lower(new_path)) > 1 then 'collision' end as error
from named

-- Server error numbers in failed class loads per project.
with lines as (
  select distinct r.project, r.load_id, o.ident, o.command_output
  from load_runs r join load_output o on o.load_id = r.load_id
  where r.ret_code <> 0 and o.command_output is not null
    and regexp_matches(o.command_output, '^Msg [0-9]+, Level [0-9]+')
)
select project,
       regexp_extract(command_output, '^Msg ([0-9]+)', 1)::int as error_number,
       count(*) as lines, count(distinct load_id) as loads,
       max(regexp_extract(command_output, '^Msg [0-9]+, Level ([0-9]+)', 1)::int) as max_level
from lines group by all

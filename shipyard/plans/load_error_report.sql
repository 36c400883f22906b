-- Non-NULL console lines of failed class loads.
select distinct r.project, r.load_id, r.test_class, r.ret_code, o.ident, o.command_output
from load_runs r join load_output o on o.load_id = r.load_id
where r.ret_code <> 0 and o.command_output is not null

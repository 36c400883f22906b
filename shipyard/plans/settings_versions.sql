-- Application and database version per database.
select database_name,
       max(trim(value)) filter (where lower(rtrim(label)) = 'applicationversion') as app_version,
       max(trim(value)) filter (where lower(rtrim(label)) = 'databaseversion') as db_version
from db_settings group by database_name

-- Current paths over 260 characters.
select distinct project, branch, file_path, length(file_path)::int from repo_files where length(file_path) > 260

-- Paths outside never-deployed folders.
select distinct project, file_path from repo_files
where file_path is not null and not regexp_matches(lower(replace(file_path, '/', '\')), 'database\\(build|bootstrap|roles|scripts|tests|users)')

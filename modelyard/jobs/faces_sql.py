"""DuckDB SQL for the only result of :mod:`modelyard.jobs.faces` that does not require image decoding."""

LIST_FACE_FILES = """
SELECT regexp_replace(path, '^file:', '') AS local_path, coalesce(string_split(local_path, '/')[-2], '') AS person,
       octet_length(content) AS n_bytes, count(*) OVER (PARTITION BY person) AS n_person_files,
       count(*) OVER () AS n_files
FROM face_files WHERE octet_length(content) > 0
"""

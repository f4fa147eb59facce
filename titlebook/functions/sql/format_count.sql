SELECT count_key, count_key || chr(9) || titles AS numbered, count_key || '  ' || titles AS named
FROM archive_titles

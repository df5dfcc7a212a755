SELECT * EXCLUDE (valid_from, valid_to, is_current) FROM row_versions
WHERE coalesce(valid_from <= '2024-03-14 12:00:00+00', true) AND coalesce(valid_to > '2024-03-14 12:00:00+00', true)
QUALIFY version_no = max(version_no) OVER (PARTITION BY row_seq)

SELECT * FROM row_versions

SELECT table_name, column_name, column_no, column_type, true AS nullable, folder_date AS declared_on
FROM declared
QUALIFY folder_date = max(folder_date) OVER (PARTITION BY lower(table_name))

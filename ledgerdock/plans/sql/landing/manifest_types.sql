SELECT folder_date, record_no, table_name, column_name, data_type, column_type FROM entries

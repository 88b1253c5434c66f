SELECT folder_date, record_no, problem FROM problems

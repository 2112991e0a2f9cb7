SELECT file_id, line_no, file_name, reason, line FROM {{judged_csv_lines}} WHERE reason IS NOT NULL

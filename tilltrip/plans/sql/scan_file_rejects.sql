SELECT line_no, file_name, raw_line, reason FROM csv_lines WHERE reason IS NOT NULL

SELECT file_path, sheet_id, received_at, line_no, cells FROM current_lines

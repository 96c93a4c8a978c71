-- needs: _classified_lines
SELECT line_id, file_path, line_no, line, reason FROM _classified_lines WHERE reason IS NOT NULL

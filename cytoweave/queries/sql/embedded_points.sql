SELECT cell_id, line_no, vec FROM points

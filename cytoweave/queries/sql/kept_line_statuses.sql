SELECT line_no, cell_id, cell_idx,
    CASE WHEN cell_idx IS NULL THEN 'unknown' WHEN line_no = first_line THEN 'kept' ELSE 'repeat' END AS status,
    CASE WHEN line_no = first_line THEN cell_pos END AS cell_pos
FROM listed_ids LEFT JOIN kept ON barcode = cell_id

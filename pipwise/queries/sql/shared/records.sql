(SELECT * EXCLUDE (line),
        list_transform(list_resize(@line_cells, len(header)),
                       lambda cell: CASE WHEN cell NOT IN @missing_markers THEN cell END) AS cells
 FROM (SELECT file_id, dataset_name, header, required, is_complete,
              unnest(lines[2:]) AS line, generate_subscripts(lines[2:], 1) AS record_number
       FROM @files))

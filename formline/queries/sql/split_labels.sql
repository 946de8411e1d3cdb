-- uses: finish_labels
SELECT entry_id, split, replace(target_type, 'target_', '') AS target_type, target
FROM (UNPIVOT finish_labels ON target_win, target_show, target_place INTO NAME target_type VALUE target)
